"""Stream form of the daily leaderboards, kept as a table keyed by (game_id, policy_id, day, rank).

A board never needs more than its top ``n`` rows, so the stored table is the boards themselves: each micro-batch is
ranked together with the stored entries of the buckets it touches. Copies of a battle (same ``log_id``) are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import local_day, norm_action
from eventide.operators.rank import top_n
from eventide.sinks.keyed import BucketTable, stream_id

GROUP = ["game_id", "policy_id", "day"]
ENTRY = ["log_id", "uin", "score", "event_time"]


class DailyBoardSink:
    def __init__(self, spark: SparkSession, root: str, n: int = 5):
        self.n = n
        self.boards = BucketTable(spark, root, GROUP)

    def ranked(self, entries: DataFrame) -> DataFrame:
        order = [F.col("score").desc(), F.col("event_time").desc(), F.col("log_id").desc()]
        best = top_n(entries.drop("rank").dropDuplicates(["log_id"]), GROUP, order, self.n)
        return best.select(*GROUP, F.col("rank").cast("int").alias("rank"), *ENTRY)

    def apply(self, actions: DataFrame, batch_id: int, stream: str = "") -> None:
        battles = actions.where((norm_action("action") == "battle_end") & F.col("score").isNotNull())
        entries = battles.select("game_id", "policy_id", local_day("event_time").alias("day"), *ENTRY)
        self.boards.update(self.ranked(entries), lambda old, new: self.ranked(old.unionByName(new)), f"{stream}:{batch_id}")

    def read(self) -> DataFrame | None:
        return self.boards.read()


def run_daily_boards(spark: SparkSession, source_dir: str, schema, root: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 1) -> DailyBoardSink:
    """Bring the boards under ``root`` up to date with the new files of ``source_dir``."""
    sink = DailyBoardSink(spark, root)
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (s.writeStream.foreachBatch(lambda df, n: sink.apply(df, n, stream_id(spark, checkpoint_dir)))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    return sink
