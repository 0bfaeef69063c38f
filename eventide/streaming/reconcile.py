"""Stream form of payment / receipt matching: two streams keyed by transaction id.

The n-th payment of a transaction (by ts, order_id) pairs with its n-th receipt (by ts, pay_channel), whichever arrives
first. No delay is assumed: the state keeps the few rows of each transaction, and a row that arrives late can change
earlier pairs. The pairs of a transaction are written again with a higher version whenever it gets a row, and readers
take the newest version of each. The result therefore does not depend on arrival order or batch boundaries, and pairs
appear as soon as both rows are there. A repeated micro-batch overwrites its own folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import latest_per_key
from eventide.sinks.keyed import stream_id


def match_streams(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Versions of pairs from a payment stream (tx_id, order_id, ts) and a receipt stream (tx_id, pay_channel, ts)."""
    p = payments.select("tx_id", F.struct(F.col("ts").alias("pay_ts"), "order_id").alias("pay"))
    r = receipts.select("tx_id", F.struct(F.col("ts").alias("receipt_ts"), "pay_channel").alias("receipt"))
    rows = p.unionByName(r, allowMissingColumns=True).where("tx_id != ''")
    found = rows.groupBy("tx_id").agg(F.array_sort(F.collect_list("pay")).alias("pays"), F.array_sort(F.collect_list("receipt")).alias("receipts"))
    both = F.slice(F.arrays_zip("pays", "receipts"), 1, F.least(F.size("pays"), F.size("receipts")))
    version = F.size("pays") + F.size("receipts")  # grows with every row of the transaction
    pairs = found.select("tx_id", version.cast("long").alias("version"), F.posexplode(both).alias("n", "pair"))
    return pairs.select("tx_id", "pair.pays.order_id", "pair.pays.pay_ts", "pair.receipts.receipt_ts", "pair.receipts.pay_channel",
                        F.col("n").cast("long").alias("n"), "version")


def run_reconcile(spark: SparkSession, orders_dir: str, receipts_dir: str, order_schema, receipt_schema,
                  target_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Match what is new in both folders; ``read_pairs`` returns the pairs."""
    orders = spark.readStream.schema(order_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(orders_dir)
    recs = spark.readStream.schema(receipt_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(receipts_dir)

    def apply(pairs: DataFrame, number: int) -> None:
        own = os.path.join(f"stream={stream_id(spark, checkpoint_dir)}", f"batch={number}")
        pairs.write.mode("overwrite").parquet(os.path.join(target_dir, own))

    q = (match_streams(orders.where(F.col("event_type") == "pay"), recs).writeStream.foreachBatch(apply).outputMode("update")
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_pairs(spark: SparkSession, target_dir: str) -> DataFrame:
    """Every pair once, as matched from all rows so far."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(target_dir)
    return latest_per_key(rows, ["tx_id", "n"], ["version"]).drop("n", "version")
