"""Benchmark passages in training documents, found by spaced seeds and confirmed word by word."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import ALPHANUMERIC, Sieve, batch_rows, hashes, map_texts, saved, table

#: Word positions that a seed reads (1) and ignores (0), for passages of one to seven words: the number of words says which.
SHORT = ("1", "11", "111", "1111", "1111", "11011", "11011")
#: The same for all longer ones. Every overlap that counts, however its changed words lie, holds one of these: they were
#: chosen by going through all such overlaps.
LONG = ("11101001", "1100111", "11010000011")
MASKS = SHORT + LONG
#: An overlap counts if so many words agree, or this share of a shorter passage.
MIN_WORDS, MIN_SHARE = 10, 0.8
#: Agreeing words that outweigh one changed word within an overlap.
PER_CHANGE = 2


#: Marks and blanks beyond ASCII, and characters of scripts that put no blanks between words.
MARKS = re.compile("[" + re.escape("".join(c for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "PSZ")) + "]+")
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def words(text: str) -> np.ndarray:
    """Hashes of the words: runs of letters and digits in lower case; in scripts without blanks, every character."""
    text = text.lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", MARKS.sub(" ", text))
    return hashes(text.encode().translate(ALPHANUMERIC).split())


def masks(n: int) -> list[int]:
    """Numbers of the masks for a passage of ``n`` words."""
    return [n - 1] if 0 < n <= len(SHORT) else list(range(len(SHORT), len(MASKS)))


def seeds(found: np.ndarray, numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every seed in a text. Of one to four words, the first of equal seeds is enough: it is all of the passage."""
    keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number in numbers:
        mask = MASKS[number]
        n = len(found) - len(mask) + 1
        if n > 0:
            key, at = np.full(n, number, np.uint64), np.arange(n)
            for i in (i for i, c in enumerate(mask) if c == "1"):
                key = (key ^ (key >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + found[i : i + n]
            if number < 4:
                key, at = np.unique(key, return_index=True)
            keys.append(key)
            places.append(at)
    return np.concatenate(keys), np.concatenate(places)


def overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Best run of agreeing words when the passage starts at word ``shift`` of the document: start, length, agreeing."""
    start, stop = max(0, shift), min(len(doc), shift + len(item))
    same = doc[start:stop] == item[start - shift : stop - shift]
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -PER_CHANGE))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    begin = int(total[: end + 1].argmin())
    agree = int(same[begin:end].sum())
    return (start + begin, end - begin, agree) if agree >= min(MIN_WORDS, MIN_SHARE * len(item)) else None


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item whose words overlap, with single changed words allowed.

    Returns doc_id, item_id, ``start`` (word of the document), ``length`` and ``agreeing`` words of the longest
    overlap. Case and punctuation do not matter. Items of up to four words must occur whole. Null and empty texts match
    nothing. Repeated rows and items are reported once. Other columns are ignored.
    """
    spark = docs.sparkSession

    def item_seeds(texts: list[str]) -> dict[str, list]:
        found = [words(text) for text in texts]
        pairs = [seeds(f, masks(len(f))) for f in found]
        return {"words": [f.tobytes() for f in found], "seeds": [[{"key": k, "at": a} for k, a in zip(keys.view(np.int64).tolist(), at.tolist())] for keys, at in pairs]}

    items = saved(map_texts(benchmark.where("text is not null"), "words binary, seeds array<struct<key: bigint, at: bigint>>", lambda: item_seeds, keys=("item_id",)), "items")
    known = items.select("item_id", F.explode("seeds").alias("seed")).select("item_id", "seed.key", F.col("seed.at").alias("item_at"))
    lengths = items.select((F.octet_length("words") / 8).cast("int").alias("n")).where(f"n between 1 and {len(SHORT)}").distinct().collect()
    numbers = sorted({*masks(len(MASKS)), *(row.n - 1 for row in lengths)})
    sieve = spark.sparkContext.broadcast(Sieve(known.select("key")))

    def search(texts: list[str]) -> dict[str, list]:
        out = {"words": [], "hits": []}
        for text in texts:
            found = words(text)
            keys, at = seeds(found, numbers)
            hit = np.flatnonzero(sieve.value.passes(keys))
            out["words"].append(found.tobytes() if len(hit) else None)
            out["hits"].append([{"key": k, "at": a} for k, a in zip(keys[hit].view(np.int64).tolist(), at[hit].tolist())] if len(hit) else None)
        return out

    hit = saved(map_texts(docs.where("doc_id is not null"), "words binary, hits array<struct<key: bigint, at: bigint>>", lambda: search).where("hits is not null"), "hits")
    hits = hit.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.key", "hit.at")
    shifts = saved(hits.join(known, "key").select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "shifts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, item = ([np.frombuffer(w, np.uint64) for w in batch.column(c).to_pylist()] for c in ("doc_words", "item_words"))
            found = [overlap(*x) for x in zip(doc, item, batch.column("shift").to_pylist())]
            kept = pa.array([f is not None for f in found])
            numbers = [pa.array([f[i] for f in found if f], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(kept), batch.column("item_id").filter(kept), *numbers], names=["doc_id", "item_id", "start", "length", "agreeing"])

    rows = (
        shifts.join(hit.select("doc_id", F.col("words").alias("doc_words")), "doc_id")
        .join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
        .select("doc_id", "item_id", "shift", "doc_words", "item_words")
    )
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    with batch_rows(spark, 1000):
        found = saved(rows.mapInArrow(verify, f"doc_id {types['doc_id']}, item_id {types['item_id']}, start long, length long, agreeing long"), "leaks")
    best = F.max_by(F.struct("start", "length", "agreeing"), F.struct("agreeing", -F.col("start"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
