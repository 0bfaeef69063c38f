"""Stream form of per-event running counts: a table that equals the table form after every batch.

A row that arrives late changes the counts of later rows of its day. Each micro-batch is therefore stored by local day,
and the days it touches are computed again from all their stored rows and replaced in the output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import local_day
from eventide.plans.running import running_counts
from eventide.sinks.keyed import stream_id

INPUT = ["log_id", "game_id", "policy_id", "event_time", "score", "amount"]


def stream_policy_running_counts(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                                 checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Keep running counts of the actions arriving in ``source_dir``; ``read_policy_running_counts`` returns them.

    A replayed batch replaces its own rows and recomputes the same days, so a crash at any point is mended by the
    restart. Copies count once, however late they arrive. Rows without a time are kept as a day of their own.
    """
    rows_dir, counts_dir = (os.path.join(target_dir, n) for n in ("rows", "counts"))

    def apply(batch: DataFrame, number: int) -> None:
        own = os.path.join(rows_dir, f"stream={stream_id(spark, checkpoint_dir)}", f"batch={number}")
        day = F.coalesce(local_day("event_time").cast("string"), F.lit("none"))
        batch.select(*INPUT, day.alias("stored_day")).write.partitionBy("stored_day").mode("overwrite").parquet(own)
        stored = spark.read.schema(_schema(schema)).option("basePath", rows_dir).parquet(rows_dir)
        touched = spark.read.schema("stored_day string").parquet(own).distinct()
        counts = running_counts(stored.join(touched, "stored_day", "left_semi").select(*INPUT))
        (counts.withColumn("stored_day", F.coalesce(F.col("day").cast("string"), F.lit("none")))
         .write.partitionBy("stored_day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(counts_dir))

    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (s.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _schema(source: T.StructType) -> T.StructType:
    return T.StructType([*(source[c] for c in INPUT), T.StructField("stored_day", T.StringType())])


def read_policy_running_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(target_dir, "counts")).drop("stored_day")
