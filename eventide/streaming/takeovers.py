"""Warnings of hijacked accounts: a login from a new address, then purchases.

The stream keeps two kinds of facts and takes none back: the first row that a micro-batch holds of an account and
address, and purchases. Reading folds them, so the alerts can be read while the stream runs, and a late row that shows
an address to be known after all removes its alert. A repeated micro-batch overwrites its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import norm_action, not_blank
from eventide.operators.running import running
from eventide.sinks.keyed import stream_id

LAST_ID = 2**63 - 1


def stream_account_facts(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 1) -> None:
    """Take in new actions; ``read_takeover_alerts`` returns the alerts. Rows without an account are left out."""
    actions = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    rows = actions.where("uin is not null").select(
        "uin", "client_ip", F.struct("event_time", "log_id", (norm_action("action") == "login").alias("login")).alias("row"), "amount")

    def apply(batch: DataFrame, number: int) -> None:
        own = os.path.join(f"stream={stream_id(spark, checkpoint_dir)}", f"batch={number}")
        batch = batch.persist()
        first = batch.groupBy("uin", "client_ip").agg(F.min("row").alias("row"))
        first.write.mode("overwrite").parquet(os.path.join(target_dir, "first", own))
        bought = batch.where("amount > 0").select("uin", "row.event_time", "row.log_id", "amount").distinct()
        bought.write.mode("overwrite").parquet(os.path.join(target_dir, "purchases", own))
        batch.unpersist()

    query = (rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_takeover_alerts(spark: SparkSession, target_dir: str, within: int = 3600) -> DataFrame:
    """One row per login from an address new to a known account that purchases follow within ``within`` seconds.

    Purchases are added up along each account's time line, and an alert takes the difference between the end of its
    hour and the login. So the work doesn't grow with the number of logins that a purchase counts for, and a busy
    account is spread over tasks by hour.
    """
    def read(name: str) -> DataFrame:
        return spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(target_dir, name))

    first = read("first").groupBy("uin", "client_ip").agg(F.min("row").alias("row"))
    start = first.groupBy("uin").agg(F.min("row").alias("start"))
    logins = first.where(not_blank("client_ip") & F.col("row.login")).join(start, "uin").where("row > start")
    logins = logins.select("uin", "client_ip", F.col("row.log_id").alias("login_id"), F.col("row.event_time").alias("login_time"))

    none = F.lit(0).cast("long")
    begins, ends = (logins.select("*", (F.unix_micros("login_time") + F.lit(later * 1_000_000)).alias("t"), seq.alias("seq"),
                                  F.lit(sign).alias("sign"), none.alias("amount"))
                    for later, seq, sign in ((0, F.col("login_id"), -1), (within, F.lit(LAST_ID), 1)))
    bought = read("purchases").distinct().select("uin", F.unix_micros("event_time").alias("t"), F.col("log_id").alias("seq"), F.lit(0).alias("sign"), "amount")
    line = begins.unionByName(ends).unionByName(bought, allowMissingColumns=True)
    purchase = F.col("sign") == 0
    # a login that is a purchase itself comes before its own start, so it isn't counted
    sums = running(line, ["uin"], ["t", "seq", F.when(purchase, 0).otherwise(1)],
                   {"n": ("sum", purchase.cast("long")), "total": ("sum", F.col("amount"))}, slice_by=F.floor(F.col("t") / F.lit(3_600_000_000)))
    alerts = sums.where(~purchase).groupBy(F.col("login_id").alias("log_id"), "uin", "client_ip", "login_time").agg(
        F.sum(F.col("sign") * F.col("n")).alias("purchases"), F.sum(F.col("sign") * F.col("total")).alias("amount_sum"))
    return alerts.where("purchases > 0")
