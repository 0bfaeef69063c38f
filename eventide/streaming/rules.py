"""Actions with the rule set in force when they arrived, with actions and rule updates both read as streams.

The rule set in force is the newest one published up to the action's arrival. A rule set that is read late can only
replace an older one, so nothing written is taken back: each micro-batch judges its own actions by all rules known, and
adds a correction for every stored action that a new rule set claims. Reading takes the newest claim of each action.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import norm_action
from eventide.operators.joins import bounded_broadcast
from eventide.plans.quality import rule_intervals
from eventide.sinks.keyed import stream_id

RULE = ["feed_key", "data_id", "owner", "rules", "updated_at"]


def _claims(rows: DataFrame, rules: DataFrame, how: str) -> DataFrame:
    """Rows with the rule set whose interval holds their arrival, as a struct that orders by age."""
    versions = bounded_broadcast(rule_intervals(rules).withColumnRenamed("feed_key", "_feed"))
    inside = (F.col("recv_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("recv_time") < F.col("valid_to")))
    claim = F.when(F.col("valid_from").isNotNull(), F.struct(F.col("valid_from").alias("since"), "data_id"))
    rows = rows.select("log_id", "feed_key", "recv_time")
    return rows.join(versions, (F.col("feed_key") == F.col("_feed")) & inside, how).select("log_id", "feed_key", "recv_time", claim.alias("claim"))


def stream_feed_rules(spark: SparkSession, actions_dir: str, rules_dir: str, action_schema: T.StructType,
                      rule_schema: T.StructType, target_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Take in new actions and rule sets; ``read_feed_rules`` returns the table. Copies of a row count once."""

    def files(folder: str, schema: T.StructType) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)

    actions = files(actions_dir, action_schema).select(F.concat("game_id", F.lit("|"), norm_action("action")).alias("feed_key"), "log_id", "recv_time")
    both = actions.unionByName(files(rules_dir, rule_schema).select(*RULE), allowMissingColumns=True)

    def apply(batch: DataFrame, number: int) -> None:
        own = os.path.join(f"stream={stream_id(spark, checkpoint_dir)}", f"batch={number}")
        batch = batch.persist()
        batch.where("log_id is null").select(*RULE).write.mode("overwrite").parquet(os.path.join(target_dir, "rules", own))
        fresh = _claims(batch.where("log_id is not null"), _read(spark, target_dir, "rules"), "left")
        fresh.write.mode("overwrite").parquet(os.path.join(target_dir, "rows", own))
        published = spark.read.parquet(os.path.join(target_dir, "rules", own))
        if not published.isEmpty():
            late = _claims(_read(spark, target_dir, "rows"), published, "inner")
            late.select("log_id", "claim").write.mode("overwrite").parquet(os.path.join(target_dir, "corrections", own))
        batch.unpersist()

    query = (both.dropDuplicates(["log_id", "data_id"]).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(target_dir, name))


def read_feed_rules(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every action once, with data_id, owner and rules of its rule set; null where none was in force."""
    rows, rules = _read(spark, target_dir, "rows"), _read(spark, target_dir, "rules").select("data_id", "owner", "rules")
    if not rules.isEmpty():
        later = _read(spark, target_dir, "corrections").groupBy("log_id").agg(F.max("claim").alias("later"))
        rows = rows.join(later, "log_id", "left").withColumn("claim", F.greatest("claim", "later"))
    found = rows.select("log_id", "feed_key", F.col("claim.data_id").alias("data_id"))
    return found.join(bounded_broadcast(rules), "data_id", "left").select("log_id", "feed_key", "data_id", "owner", "rules")
