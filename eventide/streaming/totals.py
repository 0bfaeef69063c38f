"""Totals kept current by a stream that drops nothing, however late a row or a copy of it arrives.

Every value counts once: the state store holds one small entry per value, spread over all tasks by its hash, so neither
a busy key nor a long day grows one large state. What a micro-batch adds is summed per key and folded into a keyed table,
which can be read at any time, while a day or window is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import blank_to_null, bucket_start, local_day
from eventide.plans.load import READING, load_readings
from eventide.sinks.keyed import BucketTable, stream_id


def keep_totals(items: DataFrame, once: list[str], totals: dict[str, Column], table: BucketTable, keys: list[str], checkpoint_dir: str) -> None:
    """Add up ``totals`` (sums over rows) per ``keys`` for items not seen before; items equal in ``once`` are one.

    The run takes in what is there and stops; the next one goes on from the checkpoint.
    """
    spark = table.spark

    def added(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return stored.unionByName(fresh).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in totals))

    def apply(batch: DataFrame, number: int) -> None:
        fresh = batch.groupBy(*keys).agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in totals.items()))
        table.update(fresh, added, f"{stream_id(spark, checkpoint_dir)}:{number}")

    query = (items.dropDuplicates(once).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _files(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


KPI_KEYS = ["game_id", "day"]


def kpi_items(actions: DataFrame) -> DataFrame:
    """One row per action and figure it counts in, with the value that may count there only once a day."""
    values = {
        "actions": F.col("log_id").cast("string"),
        "players": F.col("uin").cast("string"),
        "devices": blank_to_null("device_id"),
        "ips": blank_to_null("client_ip"),
        "payers": F.when(F.col("amount") > 0, F.col("uin").cast("string")),
    }
    amount = F.coalesce("amount", F.lit(0))
    found = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value"), (amount if kind == "actions" else F.lit(0).cast("long")).alias("amount"))
                      for kind, value in values.items()))
    items = actions.select("game_id", local_day("event_time").alias("day"), F.explode(found).alias("item"))
    return items.select("game_id", "day", "item.*").where("value is not null")


def stream_daily_kpis(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1) -> BucketTable:
    """Actions, distinct players, devices, addresses and payers, and revenue per game and local day."""
    table = BucketTable(spark, target_dir, KPI_KEYS)
    totals = {kind: (F.col("kind") == kind).cast("long") for kind in ("actions", "players", "devices", "ips", "payers")}
    items = kpi_items(_files(spark, source_dir, schema, max_files_per_trigger))
    keep_totals(items, [*KPI_KEYS, "kind", "value"], {**totals, "revenue": F.col("amount")}, table, KPI_KEYS, checkpoint_dir)
    return table


def stream_minute_counts(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1) -> BucketTable:
    """Actions and purchase amount per game and one-minute event-time window."""
    keys = ["game_id", "window_start", "window_end"]
    table = BucketTable(spark, target_dir, [F.to_date("window_start")])
    start = bucket_start("event_time", 60)
    items = _files(spark, source_dir, schema, max_files_per_trigger).select(
        "log_id", "game_id", start.alias("window_start"), (start + F.expr("interval 1 minute")).alias("window_end"), "amount")
    keep_totals(items, ["log_id"], {"events": F.lit(1), "amount_sum": F.col("amount")}, table, keys, checkpoint_dir)
    return table


def stream_hourly_users(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 1) -> BucketTable:
    """Distinct players per game and hour of arrival, readable before an hour closes; counts only grow."""
    keys = ["game_id", "window_start"]
    table = BucketTable(spark, target_dir, [F.to_date("window_start")])
    items = _files(spark, source_dir, schema, max_files_per_trigger).select("game_id", bucket_start("recv_time", 3600).alias("window_start"), "uin")
    keep_totals(items, [*keys, "uin"], {"users": F.col("uin").isNotNull().cast("long")}, table, keys, checkpoint_dir)
    return table


def stream_server_load(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1) -> BucketTable:
    """Readings and their sum per game server and minute; a reading that was sent again counts once."""
    keys = ["id", "window_start", "window_end"]
    table = BucketTable(spark, target_dir, [F.to_date("window_start")])
    items = load_readings(_files(spark, source_dir, schema, max_files_per_trigger))
    keep_totals(items, READING, {"readings": F.lit(1), "vc_sum": F.col("vc")}, table, keys, checkpoint_dir)
    return table
