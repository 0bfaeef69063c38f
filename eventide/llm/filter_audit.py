"""How filters of documents interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import map_texts, saved, table, word_lists

#: A: short, B: repetitive, C: many capitals, D: holds symbols, E: copy of a text with a smaller doc_id.
FILTERS = "ABCDE"
WORDS, DISTINCT_PERCENT, CAPITAL_PERCENT, SYMBOLS = 50, 65, 5, "#$%&*|"
CAPITALS = bytes(range(65, 91))

COALITIONS = 1 << len(FILTERS)
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def failures(text: str) -> int:
    """One bit for each of the filters A to D that the text fails."""
    data, n, distinct = text.encode(), 0, set()
    for words in word_lists(data):
        n += len(words)
        distinct.update(words)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (n < WORDS, 100 * len(distinct) < DISTINCT_PERCENT * n, 100 * capitals > CAPITAL_PERCENT * len(text), any(s in text for s in SYMBOLS))
    return sum(1 << i for i, f in enumerate(failed) if f)


def coalition_sums(fails: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each set of filters, how many documents it removes; ``counts`` belong to the sets of ``fails`` that fail."""
    return np.array([counts[(fails & coalition) != 0].sum() for coalition in range(COALITIONS)], np.int64)


def potentials(removed: np.ndarray) -> list[int]:
    """Potential of the removal game and of each of its subgames, times the factorial of the number of players.

    The potential of a game is its value plus the potentials of the games with one player less, divided by the number
    of players. A player's Shapley value is the potential of the game minus that of the game without this player.
    """
    found = [0] * COALITIONS
    for coalition in range(1, COALITIONS):
        players = [1 << i for i in range(len(FILTERS)) if coalition >> i & 1]
        found[coalition] = factorial(len(players) - 1) * int(removed[coalition]) + sum(found[coalition ^ p] for p in players)
    return found


def steps(fails: np.ndarray, docs: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> dict[str, list]:
    """All steps of all orders of the filters, from the number of documents per set of failed filters."""
    removed, good_lost, toxic_lost = (coalition_sums(fails, x) for x in (docs, good, toxic))
    potential, every, total = potentials(removed), COALITIONS - 1, int(docs.sum())
    out: dict[str, list] = {name: [] for name in ("filter_order", "step", *COUNTS)}
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, player in enumerate(order, 1):
            own = 1 << player
            after = before | own
            row = (
                total - removed[after], removed[after] - removed[before], removed[own] + removed[before] - removed[after],
                removed[every] - removed[every ^ own], good_lost[after] - good_lost[before], toxic_lost[after] - toxic_lost[before],
                potential[every] - len(FILTERS) * potential[every ^ own],
            )
            out["filter_order"].append("".join(FILTERS[i] for i in order))
            out["step"].append(step)
            for name, value in zip(COUNTS, row):
                out[name].append(int(value))
            before = after
    return out


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Effects of the five filters in all 120 orders, for each value of the column ``part`` of the documents.

    Per part, filter_order and step: documents kept after the step, removed by it, failing its filter but removed
    earlier (redundant), failing no other filter (unique_fails), removed ones labelled good or toxic, and the filter's
    removals summed over all orders (shapley). A null part counts as the empty string, a null text as empty. Rows that
    repeat a doc_id count each; with equal texts they are no copies of each other, and rows without doc_id are copies of
    nothing. A document is good or toxic if any of its labels says so. Texts may be of any length; other columns are
    ignored. An empty table has no parts, so the result is empty.
    """

    def prepare() -> object:
        return lambda texts: {"fails": [failures(t) for t in texts], "digest": [xxhash.xxh3_128_digest(t.encode()) for t in texts]}

    source = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    read = saved(map_texts(source, "fails int, digest binary", prepare, keys=("doc_id", "part")), "read")
    firsts = saved(read.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "firsts")
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    copy = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    cells = (
        read.join(firsts, "digest", "left").join(marks, "doc_id", "left")
        .groupBy("part", F.col("fails").bitwiseOR(copy).alias("fails"))
        .agg(F.count("*").alias("docs"), *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")))
    )
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, cells in zip(batch.column(0), batch.column(1)):
                out = steps(*(cells.values.field(i).to_numpy() for i in range(4)))
                n = len(out["step"])
                yield pa.RecordBatch.from_pydict({"part": pa.repeat(name, n), **out, "step": pa.array(out["step"], pa.int32())})

    return parts.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interaction of the filters over all documents, by source."""
    return audit(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
