"""Shared plumbing: tables by name, Arrow-batched text functions, word splitting, intermediate tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.session import ensure_checkpoint_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Characters handed to a text function at once; a longer text goes alone.
SLICE_CHARS = 2_000_000

#: Bytes of a text whose words are in memory at the same time.
PIECE = 4_000_000
_BLANK = re.compile(rb"[\x20\x09-\x0d]")

#: ASCII letters in lower case, everything else in ASCII as a blank; other bytes stay.
LETTERS_ONLY = bytes(
    (c | 32) if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
ALPHANUMERIC = bytes(c if 48 <= c <= 57 else LETTERS_ONLY[c] for c in range(256))


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back: lineage ends at files all executors see."""
    spark = frame.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Consecutive (start, length) ranges of about SLICE_CHARS bytes each."""
    start = size = 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + (n or 0) > SLICE_CHARS:
            yield start, i - start
            start, size = i, 0
        size += n or 0
    if len(texts) > start:
        yield start, len(texts) - start


def map_texts(
    docs: DataFrame,
    fields: str,
    prepare: Callable[[], Callable[[list[str]], dict[str, list]]],
    keys: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Key columns plus ``fields`` (a DDL list) computed from the texts, in Arrow batches without a shuffle.

    ``prepare`` runs once per task and returns the function for its texts. That takes a list of whole texts (null as
    the empty string) and returns one list per field.
    """
    spark = docs.sparkSession
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")  # Spark's default is meant for short rows; a value of the session's own stays
    source = docs.select(*keys, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    added = T.StructType.fromDDL(fields)
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in batches:
            texts = batch.column(len(keys))
            for start, length in slices(texts):
                found = function(texts.slice(start, length).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, length) for i in range(len(keys))]
                    + [pa.array(found[f.name], type=f.type) for f in arrow],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def word_lists(data: bytes, carry: int = 0) -> Iterator[list[bytes]]:
    """The words of a text (runs of anything but ASCII blanks), in lists of bounded size.

    Every list but the first begins with the last ``carry`` words of the one before.
    """
    start, words = 0, []
    while start < len(data):
        blank = _BLANK.search(data, start + PIECE)
        stop = blank.start() if blank else len(data)
        words = words[max(0, len(words) - carry) :] + data[start:stop].split()
        yield words
        start = stop


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def without(docs: DataFrame, ids: DataFrame, key: Column) -> DataFrame:
    """Documents whose ``key`` is no doc_id of ``ids``; saving the ids first lets Spark size them before it picks the join."""
    dropped = saved(ids.select(F.col("doc_id").alias("__dropped")).distinct(), "dropped")
    return docs.join(dropped, key == F.col("__dropped"), "left_anti")


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Smaller Arrow batches for jobs that run inside the block, where single rows are large."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


class Sieve:
    """A Bloom filter of fixed size: 8 MB whatever it holds, so it can go to every task.

    It says "no" for certain and "yes" nearly so; what passes still meets an exact join. With more entries more passes.
    """

    BITS = 26
    FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)

    def __init__(self, keys: DataFrame):
        """``keys``: one column of 64-bit integers, of any length and number."""
        schema = "slot long, bits long"

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(self.places(batch.column(0).drop_null().to_numpy(zero_copy_only=False)))
                if len(places):
                    slots, starts = np.unique(places >> np.uint64(6), return_index=True)
                    bits = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), starts)
                    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(bits.view(np.int64))], names=["slot", "bits"])

        found = keys.mapInArrow(run, schema).groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(1 << (self.BITS - 6), np.uint64)
        self.bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.int64, copy=False).view(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((mixed ^ (mixed >> np.uint64(29))) * self.FACTORS[:, None]) >> np.uint64(64 - self.BITS)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        places = self.places(keys)
        return ((self.bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(0)
