"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.texts import Sieve, batch_rows, hashes, map_texts, saved, table

#: A pair with similarity 0.8 shares no band with probability (1 - 0.8 ** ROWS) ** BANDS = 3e-6.
BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
#: Registers hold floor(1 - log_BASE(x)), x the least of exponential variates of rate RATE, within 0 and LEVELS.
BASE, RATE, LEVELS = 1.001, 20.0, 2**16 - 1
#: A pair is given up unread only if its registers are exp(18) times likelier under another similarity.
DOUBT = 18.0
#: Rows of each side that one task compares with each other.
BLOCK = 128

_random = np.random.default_rng(20)
_MASKS = _random.integers(0, 2**64, REGISTERS, np.uint64)[:, None]
_FACTORS = _random.integers(0, 2**64, REGISTERS, np.uint64)[:, None] | np.uint64(1)


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of a shorter text, one for its whole sequence.

    Words are runs of characters other than ASCII blanks, with A-Z in lower case.
    """
    words = hashes(text.encode().lower().split())
    n = max(min(len(words), 1), len(words) - size + 1)
    found = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        found = (found ^ (found >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return np.unique(found)


def registers(found: np.ndarray) -> np.ndarray:
    """SetSketch of a set. The sketch of a union is the larger value of each register."""
    low = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for start in range(0, len(found), 1024):
        np.minimum(low, ((found[None, start : start + 1024] ^ _MASKS) * _FACTORS).min(1), out=low)
    least = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, LEVELS).astype(np.uint16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One key per band of registers, different for different bands."""
    raw = sketch.tobytes()
    step = 2 * ROWS
    return np.array([xxhash.xxh3_64_intdigest(raw[i * step : (i + 1) * step], i) for i in range(BANDS)], np.uint64).view(np.int64)


def plausible(one: np.ndarray, n_one: np.ndarray, other: np.ndarray, n_other: np.ndarray, percent: int) -> np.ndarray:
    """Whether the registers of pairs allow a similarity of ``percent``, by their joint likelihood given the set sizes."""
    u = n_one / (n_one + n_other)
    v = 1 - u
    above, below = (one > other).sum(1), (one < other).sum(1)
    most = np.minimum(u / v, v / u)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = (np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1) for x in (u - v * j, v - u * j))
        return above * np.log(p) + below * np.log(q) + (REGISTERS - above - below) * np.log(np.clip(1 - p - q, 1e-12, 1))

    target = percent / 100
    best = np.max([likelihood(most * share) for share in np.linspace(0, 1, 33)], 0)
    return (most >= target - 1e-9) & (np.max([likelihood(target + (most - target) * s) for s in (0, 0.25, 0.5, 0.75, 1)], 0) >= best - DOUBT)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Exact test on full sets."""
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.struct("n", "sketch", "shingles").alias(f"set_{x}")) for x in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = ([s.field(i) for i in range(3)] for s in (batch.column(2), batch.column(3)))
            maybe = plausible(_sketches(one[1]), one[0].to_numpy(), _sketches(other[1]), other[0].to_numpy(), percent)
            kept = [
                bool(m) and similar(np.frombuffer(one[2][i].as_py(), np.uint64), np.frombuffer(other[2][i].as_py(), np.uint64), percent)
                for i, m in enumerate(maybe)
            ]
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept)) for c in batch.columns[:2]], names=["a", "b"])

    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(run, "a long, b long")


def across(groups: DataFrame, joined: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one group (columns center, doc_id) that ``joined`` (id, component) leaves apart.

    Per group, the documents outside its largest component are compared with all of it, in blocks of BLOCK by BLOCK
    documents that any task can take. Only links are returned, one per document, component and block.
    """
    labelled = saved(
        groups.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("center", "doc_id", F.coalesce("component", "doc_id").alias("component")), "labelled",
    )
    parts = labelled.groupBy("center", "component").agg(F.count("*").alias("n"))
    mixed = saved(
        parts.groupBy("center").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("outside"))
        .where("outside > 0 and size > 2"), "mixed",
    )
    blocks = {"whole": f"cast(ceil(size / {BLOCK}) as int)", "rest": f"cast(ceil(outside / {BLOCK}) as int)"}
    rows = saved(labelled.join(mixed, "center").selectExpr("*", *(f"{e} as n_{k}" for k, e in blocks.items())), "compared")
    spread = "explode(sequence(0, {} - 1)) as {}"
    whole = rows.selectExpr("center", "doc_id", "component", "cast(pmod(xxhash64(doc_id), n_whole) as int) as i", spread.format("n_rest", "j"))
    rest = rows.where("component != main").selectExpr("center", "doc_id", "component", "cast(pmod(xxhash64(doc_id, 1), n_rest) as int) as j", spread.format("n_whole", "i"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links = []
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            ids, labels, sizes = (left[c].to_numpy() for c in ("doc_id", "component", "n"))
            sketches, full = _sketches(left["sketch"]), [np.frombuffer(s, np.uint64) for s in left["shingles"].to_pylist()]
            for doc, label, n, sketch, own in zip(*(right[c].to_pylist() for c in ("doc_id", "component", "n", "sketch", "shingles"))):
                other, own = labels != label, np.frombuffer(own, np.uint64)
                other[other] = plausible(sketches[other], sizes[other], np.frombuffer(sketch, np.uint16)[None], np.array([n]), percent)
                done = set()
                for k in np.flatnonzero(other).tolist():
                    if labels[k] not in done and similar(full[k], own, percent):
                        done.add(labels[k])
                        links.append((doc, int(ids[k])))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    names = ["doc_id", "center", "component", "i", "j", "n", "sketch", "shingles"]  # renamed, so that the sides differ
    sides = [x.join(sets, "doc_id").select(*names).toDF(*names).groupBy("center", "i", "j") for x in (whole, rest)]
    return sides[0].cogroup(sides[1]).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of ``size``-word shingles.

    Two documents are linked if the intersection of their sets is at least ``percent`` of the union. Returns per row
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links, itself included) and kept (doc_id is
    component_id). Texts without words, null ones included, have no shingles and are linked with nothing. Rows that
    repeat a doc_id count as copies. Other columns are ignored.

    Equal texts are first reduced to one document. Documents that share a band of registers are then compared with the
    smallest id among them, which joins all but the outliers of a group; only these are compared with the whole of it.
    """
    spark = docs.sparkSession

    def sign() -> object:
        def run(texts: list[str]) -> dict[str, list]:
            out = {"n": [], "copy": [], "bands": []}
            for text in texts:
                found = shingles(text, size)
                out["n"].append(len(found))
                out["copy"].append(xxhash.xxh3_128_digest(b" ".join(text.encode().lower().split())) if len(found) else None)
                out["bands"].append(bands(registers(found)) if len(found) else None)
            return out

        return run

    signed = saved(map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), "n long, copy binary, bands array<bigint>", sign), "signed")
    copies = saved(signed.where("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"), "copies")
    firsts = signed.join(copies.select(F.col("copy"), "first"), "copy", "left").select("doc_id", "n", "bands", F.coalesce("first", "doc_id").alias("first"))
    firsts = saved(firsts, "firsts")

    keys = firsts.where("doc_id = first and bands is not null").select("doc_id", F.explode("bands").alias("band"))
    shared = saved(keys.groupBy("band").agg(F.min("doc_id").alias("center"), F.max("doc_id").alias("last")).where("center < last").drop("last"), "bands")
    pairs = saved(keys.join(shared, "band").where("doc_id != center").select("doc_id", "center").distinct(), "pairs")

    wanted = spark.sparkContext.broadcast(Sieve(pairs.selectExpr("explode(array(doc_id, center)) as id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.passes(batch.column(0).to_numpy())))
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [shingles(text, size) for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(f) for f in found], pa.int64()), pa.array([registers(f).tobytes() for f in found], pa.binary()), pa.array([f.tobytes() for f in found], pa.binary())],
                    names=["doc_id", "n", "sketch", "shingles"],
                )

    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    sets = saved(texts.mapInArrow(read, "doc_id long, n long, sketch binary, shingles binary").where("n > 0"), "sets")
    with batch_rows(spark, 1000):
        links = saved(confirmed(pairs.selectExpr("doc_id as a", "center as b"), sets, percent), "confirmed")
        joined = saved(components(links), "joined")
        groups = pairs.union(pairs.selectExpr("center as doc_id", "center").distinct())
        more = saved(across(groups, joined, sets, percent), "across")
    if not more.isEmpty():
        joined = saved(components(links.union(more)), "joined")
    return (
        firsts.join(joined.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their word pairs."""
    return near_duplicates(table(spark, sf_dir, "documents"), size=2)
