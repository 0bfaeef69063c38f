"""SimHash near-duplicates: fingerprints few bits apart are found by walking pairs of nodes of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.texts import batch_rows, map_texts, saved, table, word_lists

SEED = 42
#: Levels of the trie between two looks at the sizes of its nodes.
STEP = 4
#: Fingerprints below the two nodes of a pair that one call compares.
ROOM = 1 << 15
#: Pairs of nodes walked at once, and pairs of fingerprints at which a pair of nodes is compared outright.
FRONT, FEW = 1 << 15, 32


def fingerprint(text: str, size: int = 3) -> int:
    """64 bits, each set if it is set in over half the XXH64 values of the runs of ``size`` words, repeats included.

    A text of fewer words counts as one run; without words the result is 0. A-Z count as a-z.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words in word_lists(text.encode().lower(), size - 1):
        runs = zip(*(words[i:] for i in range(size)))
        found = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64)
        ones += np.unpackbits(found.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(found)
    if words and not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


class Trie:
    """The binary trie over sorted distinct fingerprints: a node is the range of those that begin with its bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.parts: dict[int, np.ndarray] = {}

    def middles(self, bit: int, starts: np.ndarray) -> np.ndarray:
        """For nodes whose prints agree above ``bit``, where those with that bit set begin."""
        if bit not in self.parts:
            prefix = self.prints >> np.uint64(bit)
            nodes = np.flatnonzero(np.concatenate([[True], prefix[1:] >> np.uint64(1) != prefix[:-1] >> np.uint64(1)]))
            self.parts[bit] = np.zeros(len(prefix), np.int64)
            self.parts[bit][nodes] = np.searchsorted(prefix, prefix[nodes] | np.uint64(1))
        return self.parts[bit][starts]


def close_pairs(one: Trie, other: Trie, depth: int, errors: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of prints at most ``budget`` bits apart, below two nodes of ``depth`` that differ in ``errors`` bits.

    Both nodes are replaced by their children together; a pair of children that differ costs one error, and pairs
    beyond the budget are left. With ``one`` and ``other`` the same trie, each pair comes once.
    """
    same = one is other
    stack = [(63 - depth, np.array([[0], [len(one.prints)], [0], [len(other.prints)], [errors]]))]
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONT:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, :half]), (bit, nodes[:, half:])]
            continue
        n_one, n_other = nodes[1] - nodes[0], nodes[3] - nodes[2]
        few = (n_one * n_other <= FEW) | (bit < 0)
        if few.any():
            counts = (n_one * n_other)[few]
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            width = np.repeat(n_other[few], counts)
            i, j = np.repeat(nodes[0, few], counts) + place // width, np.repeat(nodes[2, few], counts) + place % width
            near = np.bitwise_count(one.prints[i] ^ other.prints[j]) <= budget
            if same:
                near &= i < j
            yield i[near], j[near]
        a, a_end, b, b_end, spent = nodes[:, ~few]
        if len(a):
            a_mid, b_mid = one.middles(bit, a), other.middles(bit, b)
            crossed = spent + 1
            twice = np.where(a == b, budget + 1, crossed) if same else crossed
            below = np.concatenate([
                [a, a_mid, b, b_mid, spent], [a_mid, a_end, b_mid, b_end, spent],
                [a, a_mid, b_mid, b_end, crossed], [a_mid, a_end, b, b_mid, twice],
            ], axis=1)
            below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]
            if below.shape[1]:
                stack.append((bit - 1, below))


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``labels`` names for each item the least item it is joined with; returns them with items i and j joined too."""
    while True:
        a, b = labels[i], labels[j]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(one: np.ndarray, other: np.ndarray | None, depth: int, errors: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is close below a pair of nodes: at most one per fingerprint."""
    first = Trie(one)
    second = first if other is None else Trie(other)
    every, shift = (one, 0) if other is None else (np.concatenate([one, other]), len(one))
    labels = np.arange(len(every))
    for i, j in close_pairs(first, second, depth, errors, budget):
        labels = join_labels(labels, i, j + shift)
    moved = labels != np.arange(len(labels))
    return every[moved], every[labels[moved]]


def close_links(prints: DataFrame, budget: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column print) at most ``budget`` bits apart.

    The upper levels of the trie are walked as a table of node pairs: pairs with more than ROOM fingerprints below them
    go on to their children, the others are compared as a whole, each by one task.
    """
    spark = prints.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(m.bit_count()).alias("more")) for m in range(1 << STEP) if m.bit_count() <= budget))
    found, pairs, depth = None, spark.range(1).selectExpr("id as a", "id as b", "0 as errors"), 0
    while True:
        depth += STEP
        placed = prints.withColumn("node", F.shiftrightunsigned("print", 64 - depth))
        nodes = saved(placed.groupBy("node").agg(F.count("*").alias("n")), "nodes")
        pairs = (
            nodes.select(F.col("node").alias("one"), F.col("n").alias("n_one"), F.shiftrightunsigned("node", STEP).alias("a"))
            .join(pairs, "a").select("*", F.explode(masks).alias("m")).where(F.col("errors") + F.col("m.more") <= budget)
            .select("a", "b", "one", "n_one", F.shiftleft("b", STEP).bitwiseOR(F.col("one").bitwiseAND((1 << STEP) - 1).bitwiseXOR(F.col("m.mask"))).alias("other"), (F.col("errors") + F.col("m.more")).alias("errors"))
            .where("a != b or one <= other")
            .join(nodes.selectExpr("node as other", "n as n_other"), "other")
            .select(F.col("one").alias("a"), F.col("other").alias("b"), "errors", (F.col("n_one") + F.col("n_other")).alias("n"))
        )
        pairs = saved(pairs.where("a != b or n > 2"), "node-pairs")
        small = pairs.where(F.lit(depth == 64) | (F.col("n") <= ROOM))
        wanted = small.selectExpr("a as node").union(small.selectExpr("b as node")).distinct()
        below = saved(placed.join(wanted, "node").groupBy("node").agg(F.sort_array(F.collect_list("print")).alias("prints")), "below")
        compared = (
            small.join(below.selectExpr("node as a", "prints as one"), "a")
            .join(below.selectExpr("node as b", "prints as other"), "b")
            .select("a", "b", "errors", "one", "other").repartition(tasks, "a", "b")
        )

        def compare(batches: Iterator[pa.RecordBatch], depth: int = depth) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    a, b, errors = (batch.column(c)[row].as_py() for c in range(3))
                    one, other = (batch.column(c)[row].values.to_numpy().view(np.uint64) for c in (3, 4))
                    links = _links(one, None if a == b else other, depth, errors, budget)
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["a", "b"])

        with batch_rows(spark, 64):
            links = saved(compared.mapInArrow(compare, "a long, b long"), "close")
        found = links if found is None else found.union(links)
        pairs = pairs.where(F.lit(depth < 64) & (F.col("n") > ROOM))
        if pairs.isEmpty():
            return found
        prints = saved(placed.join(pairs.selectExpr("a as node").union(pairs.selectExpr("b as node")).distinct(), "node").select("print"), "prints")


def fingerprint_groups(docs: DataFrame, size: int = 3, budget: int = 2) -> DataFrame:
    """Groups of documents linked by fingerprints at most ``budget`` bits apart.

    Returns per row doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links,
    itself included. Texts without words, null ones included, have fingerprint 0 and are linked like any other. Rows that
    repeat a doc_id count as copies; a row without doc_id joins its group, and has no component_id if all ids there are
    null. Texts may be of any length. Other columns are ignored.
    """

    def prepare() -> object:
        return lambda texts: {"print": np.array([fingerprint(text, size) for text in texts], np.uint64).view(np.int64)}

    printed = saved(map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "print long", prepare), "printed")
    firsts = saved(printed.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")), "firsts")
    joined = saved(components(close_links(firsts.select("print"), budget)).withColumnRenamed("id", "print"), "joined")
    linked = firsts.join(joined, "print")
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    alone = firsts.where("rows > 1").join(joined, "print", "left_anti").select("print", F.col("first").alias("component_id"))
    changed = saved(joined.join(least, "component").select("print", "component_id").union(alone), "changed")
    return printed.join(changed, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints and their groups for all documents."""
    return fingerprint_groups(table(spark, sf_dir, "documents"))
