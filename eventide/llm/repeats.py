"""Periodic runs: stretches of words that repeat themselves at least three times in a row, of any period."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.texts import batch_rows, hashes, map_texts, saved, word_lists

#: A run has at least so many words, and at least so many periods.
SHORTEST, TIMES = 24, 3
#: Words compared at once at the edges of tiles.
WIDE = 500_000


@lru_cache(maxsize=4)
def least_factors(limit: int) -> np.ndarray:
    """The least prime factor of every number below ``limit``."""
    found = np.arange(limit)
    for n in range(2, int(limit**0.5) + 1):
        if found[n] == n:
            multiples = found[n * n :: n]
            multiples[multiples == np.arange(n * n, limit, n)] = n
    return found


def agreement(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """Boundary Z-function: how many words from ``at`` on, in direction ``step``, equal those one period behind; up to ``most``."""
    out = np.zeros(len(at), np.int64)
    for some in np.array_split(np.arange(len(at)), len(at) * most // WIDE + 1):
        i = at[some, None] + np.arange(most) * step
        j = i - step * period[some, None]
        inside = (np.minimum(i, j) >= 0) & (np.maximum(i, j) < len(words))
        equal = inside & (words[np.where(inside, i, 0)] == words[np.where(inside, j, 0)])
        out[some] = np.where(equal.all(1), most, equal.argmin(1))
    return out


def octave(words: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments (period, start, stop) of runs with periods from ``size`` up to twice that; the first octave takes all shorter ones.

    ``blocks`` holds a hash of the ``size`` words from each place on. Tiles stand ``size`` words apart. A run crosses the
    start of some tile with two periods still to come, so the words there agree with those one period on; each tile
    measures from its start how far that goes, as far as two octaves to either side. Tiles of one run overlap by a period.
    """
    n = len(words)
    grid = np.concatenate([blocks, np.zeros(-n % size, np.uint64)]).reshape(-1, size)
    tile, place = np.nonzero(grid[1:] == grid[:-1, :1])
    start, period = tile * size, place + size
    if size == SHORTEST // TIMES:
        for short in range(1, size):
            tile = np.flatnonzero(grid[:, short] == grid[:, 0])
            start, period = np.append(start, tile * size), np.append(period, np.full(len(tile), short))
    reach = np.maximum(period, size)

    def repeats(distance: np.ndarray) -> np.ndarray:
        """Whether ``reach`` words from the tile's start agree with those ``distance`` on: two blocks cover them."""
        return (blocks[start] == blocks[start + distance]) & (blocks[start + reach - size] == blocks[start + distance + reach - size])

    def only(chosen: np.ndarray) -> None:
        nonlocal start, period, reach
        start, period, reach = start[chosen], period[chosen], reach[chosen]

    only(start + period + reach <= n)
    only(repeats(period))
    if len(start):
        factors = least_factors(2 * size)
        rest, shorter = period.copy(), np.zeros(len(period), bool)
        while (rest > 1).any():
            factor = factors[rest]
            shorter |= (rest > 1) & repeats(period // factor)
            rest //= factor
        only(~shorter)
    stop = start + period + reach
    first = start - agreement(words, start - 1, period, -1, 2 * size)
    last = stop + agreement(words, stop, period, 1, 2 * size)
    whole = last - first >= np.maximum(SHORTEST, TIMES * period)
    return period[whole], first[whole], last[whole]


def fragments(texts: list[np.ndarray]) -> list[list[list[int]]]:
    """Per text, given as hashes of its words, fragments [period, start, stop] of its runs, found octave by octave."""
    out: list[list[list[int]]] = [[] for _ in texts]
    size, left = SHORTEST // TIMES, np.array([i for i, t in enumerate(texts) if len(t) >= SHORTEST], np.int64)
    if not len(left):
        return out
    ends = hashes([b" %d" % i for i in range(len(left))])  # no word holds a blank
    words = np.concatenate([x for i, end in zip(left, ends) for x in (texts[i], [end])])
    lengths, blocks, width = np.array([len(texts[i]) + 1 for i in left]), words, 1
    while len(left):
        while width < size:
            blocks = (blocks ^ (blocks >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(blocks, -width)
            width *= 2
        starts = np.cumsum(lengths) - lengths
        period, start, stop = octave(words, blocks, size)
        text = np.searchsorted(starts, start, "right") - 1
        for i, *part in zip(left[text].tolist(), period.tolist(), (start - starts[text]).tolist(), (stop - starts[text]).tolist()):
            out[i].append(part)
        size *= 2
        stays = lengths > TIMES * size
        if not stays.all():
            chosen = np.repeat(stays, lengths)
            words, blocks, left, lengths = words[chosen], blocks[chosen], left[stays], lengths[stays]
    return out


def collapsed(text: str, runs: list[tuple[int, int, int]]) -> bytes:
    """SHA-256 of the words outside all runs (start, length, period) and those of each run's first period, joined by a blank."""
    drops = sorted((start + period, start + length) for start, length, period in runs)
    digest, at, first = hashlib.sha256(), 0, True
    for words in word_lists(text.encode()):
        keep = np.ones(len(words), bool)
        for start, stop in drops:
            keep[max(0, start - at) : max(0, stop - at)] = False
        at += len(words)
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        if kept:
            digest.update(kept if first else b" " + kept)
            first = False
    return digest.digest()


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the greatest exact quotient of length and period; of equals the first, then the one of shorter period."""
    best = runs[0]
    for run in runs[1:]:
        more = run[1] * best[2] - best[1] * run[2]
        if more > 0 or (more == 0 and (run[0], run[2]) < (best[0], best[2])):
            best = run
    return best


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Maximal periodic runs of words in each text, and the text without their repetitions.

    A run is a stretch of at least 24 words and three periods, by its smallest period, that no neighbouring word extends.
    Returns per row doc_id, n_runs; start (word number), length, period and exponent_milli of the run with most periods;
    and as hex digests all runs (a line ``start,length,period`` each) and the words that stay when each run keeps its
    first period only. Texts without runs have nulls for the run; null texts have no words. Equal rows have equal
    results, and rows of one doc_id with different texts are judged each by itself. Texts may be of any length, other
    columns are ignored.

    Tiles of each octave of periods are searched by themselves; their fragments meet by document and period and are
    stitched where they overlap by a period or more. Only texts with runs are read a second time.
    """

    def prepare() -> object:
        def run(texts: list[str]) -> dict[str, list]:
            hashed, plain = [], []
            for text in texts:
                digest, found = hashlib.sha256(), []
                for words in word_lists(text.encode()):
                    digest.update(b" " * bool(found and words) + b" ".join(words))
                    found += [hashes(words)] if words else []
                hashed.append(np.concatenate(found) if found else np.zeros(0, np.uint64))
                plain.append(digest.hexdigest())
            parts = fragments(hashed)
            return {
                "name": [xxhash.xxh3_128_digest(words.tobytes()) if p else None for words, p in zip(hashed, parts)],
                "plain": plain, "parts": parts, "words": [t if p else None for t, p in zip(texts, parts)],
            }

        return run

    read = saved(map_texts(docs, "name binary, plain string, parts array<array<bigint>>, words string", prepare), "read")
    periodic = read.where("name is not null").withColumn("owner", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    key = ["owner", "name"]
    parts = periodic.select(*key, F.explode("parts").alias("p")).selectExpr(*key, "p[0] as period", "p[1] as start", "p[2] as stop").distinct()
    line = Window.partitionBy(*key, "period").orderBy("start", "stop")
    stitched = (
        parts.withColumn("before", F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("run", F.sum(F.when(F.col("start") + F.col("period") <= F.col("before"), 0).otherwise(1)).over(line))
        .groupBy(*key, "period", "run").agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
    )
    runs = stitched.groupBy(*key).agg(F.array_sort(F.collect_list(F.array("start", "period", "length"))).alias("runs"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text, runs = batch.column(1)[row].as_py(), [(start, length, period) for start, period, length in batch.column(2)[row].as_py()]
                start, length, period = strongest(runs)
                lines = "".join("%d,%d,%d\n" % r for r in runs)
                values = (len(runs), start, length, period, 1000 * length // period, hashlib.sha256(lines.encode()).hexdigest(), collapsed(text, runs).hex())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), *(pa.array([v]) for v in values)], names=names)

    fields = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
    names = ["doc_id", *(f.split()[0] for f in fields.split(", "))]
    none = hashlib.sha256().hexdigest()
    plain = read.where("name is null").selectExpr("doc_id", "0L as n_runs", *(f"cast(null as long) as {c}" for c in names[2:6]), f"'{none}' as runs_sha256", "plain as collapsed_sha256")
    doc_id = docs.select("doc_id").schema[0].dataType.simpleString()
    with batch_rows(docs.sparkSession, 1000):
        found = saved(periodic.join(runs, key).select("doc_id", "words", "runs").mapInArrow(describe, f"doc_id {doc_id}, {fields}"), "runs")
    return plain.union(found)
