"""Stream form of the hourly product ranking, kept as tables keyed by (datetime_hour, rk).

Each micro-batch adds its click counts to a stored count table, re-ranks only
the hours it touched, and replaces those hours' rows in the ranking table.
Ranking only the batch's own rows would be wrong: a product's count spans
batches. Both tables know the last batch applied, so a batch replayed after a
restart is skipped, and rewrite only the buckets of the hours it touched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.clicks import click_counts_by_hour, rank_hourly
from eventide.sinks.keyed import BucketTable, stream_id


def _added(stored: DataFrame, clicks: DataFrame) -> DataFrame:
    return stored.unionByName(clicks).groupBy("datetime_hour", "product_id").agg(F.sum("user_cnt").alias("user_cnt"))


class HourlyRankingSink:
    def __init__(self, spark: SparkSession, root: str, n: int = 3):
        self.n = n
        self.counts = BucketTable(spark, os.path.join(root, "counts"), ["datetime_hour"])
        self.ranks = BucketTable(spark, os.path.join(root, "ranking"), ["datetime_hour"])

    def apply(self, messages: DataFrame, batch_id: int, stream: str = "") -> None:
        """``foreachBatch`` body: fold one micro-batch of raw messages into both tables.

        A crash can come between the two writes. The replay then finds the counts done and only ranks.
        """
        name = f"{stream}:{batch_id}"
        if self.ranks.holds(name):
            return
        clicks = click_counts_by_hour(messages)
        self.counts.update(clicks, _added, name)
        hours = clicks.select("datetime_hour").distinct()
        fresh = rank_hourly(self.counts.read().join(hours, "datetime_hour", "left_semi"), self.n)
        self.ranks.update(fresh, lambda old, new: old.join(hours, "datetime_hour", "left_anti").unionByName(new), name)

    def read(self) -> DataFrame | None:
        return self.ranks.read()


def run_hourly_ranking(spark: SparkSession, source_dir: str, schema, root: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> HourlyRankingSink:
    """Consume new message files with ``availableNow`` and keep the ranking tables under ``root`` current."""
    sink = HourlyRankingSink(spark, root)
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (s.select("value").writeStream.foreachBatch(lambda df, n: sink.apply(df, n, stream_id(spark, checkpoint_dir))).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return sink
