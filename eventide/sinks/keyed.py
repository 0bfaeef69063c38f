"""Tables that are kept current by updates, in hash buckets of their key.

An update reads and rewrites only the buckets that its rows fall into. No file is ever changed: the new content of
those buckets goes to a folder of its own, and a list written last says for every bucket which folder holds it. The
newest complete list (Spark's ``_SUCCESS`` marker) is the table, so a failed or repeated write leaves it readable.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import latest_per_key


def _folders(spark: SparkSession, root: str, name: str, complete: bool) -> list[int]:
    """Numbers n of the folders ``<name>=<n>`` under ``root``, ascending; ``complete`` leaves out unfinished writes."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith(f"{name}=")]
    done = [p for p in found if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=", 1)[1]) for p in done)


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the query of this checkpoint; a new checkpoint has another one."""
    line = spark.read.text(os.path.join(checkpoint_dir, "metadata")).first()[0]
    return json.loads(line)["id"]


class BucketTable:
    """A table split by a hash of ``by`` (columns or expressions over them) into at most ``buckets`` parts.

    An update may carry the name of the micro-batch behind it (stream and number together). A replayed one is then
    recognised, and the first batch of a new checkpoint is not mistaken for an old one.
    """

    def __init__(self, spark: SparkSession, root: str, by: Sequence[str | Column], buckets: int = 16):
        self.spark, self.root, self.by, self.buckets = spark, root, list(by), buckets

    def _newest(self) -> tuple[int, str, dict[int, int]]:
        """Number of the newest complete list, the batch that made it, and the folder of each bucket with rows."""
        lists = _folders(self.spark, self.root, "list", complete=True)
        if not lists:
            return -1, "", {}
        lines = dict(r[0].split(" ", 1) for r in self.spark.read.text(os.path.join(self.root, f"list={lists[-1]}")).collect())
        batch = lines.pop("batch")
        return lists[-1], batch, {int(b): int(n) for b, n in lines.items()}

    def _read(self, places: dict[int, int]) -> DataFrame | None:
        paths = [os.path.join(self.root, f"update={n}", f"_in={b}") for b, n in places.items()]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """The whole table, or nothing if it has no rows yet."""
        return self._read(self._newest()[2])

    def holds(self, batch: str) -> bool:
        return self._newest()[1] == batch

    def update(self, changes: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame], batch: str = "") -> None:
        """Replace the buckets that ``changes`` fall into by ``merge(stored, changes)``.

        Both frames have the columns of the table. The stored rows include other keys of those buckets, which must stay.
        """
        number, last, places = self._newest()
        if batch and batch == last:
            return
        bucket = F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int")
        changes = changes.persist()
        try:
            touched = {r[0] for r in changes.select(bucket).distinct().collect()}
            stored = self._read({b: n for b, n in places.items() if b in touched})
            rows = merge(changes.where("false") if stored is None else stored, changes)
            folder = os.path.join(self.root, f"update={number + 1}")
            if touched:
                (rows.withColumn("_in", bucket).repartition(len(touched), "_in")
                 .write.mode("overwrite").partitionBy("_in").parquet(folder))
        finally:
            changes.unpersist()
        places = {b: n for b, n in places.items() if b not in touched}
        places |= {b: number + 1 for b in _folders(self.spark, folder, "_in", complete=False)} if touched else {}
        lines = [f"batch {batch}", *(f"{b} {n}" for b, n in sorted(places.items()))]
        listed = self.spark.createDataFrame([(x,) for x in lines], "line string")
        listed.coalesce(1).write.mode("overwrite").text(os.path.join(self.root, f"list={number + 1}"))


class KeyedTable:
    """One row per ``key``: of all rows written for it, the one that comes last in ``order``."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str], buckets: int = 16):
        self.key, self.order = list(key), list(order)
        self.table = BucketTable(spark, root, key, buckets)

    def read(self) -> DataFrame | None:
        return self.table.read()

    def upsert(self, rows: DataFrame) -> None:
        self.table.update(rows, lambda old, new: latest_per_key(old.unionByName(new), self.key, self.order).select(*rows.columns))
