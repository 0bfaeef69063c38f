"""Streaming jobs that resume from their checkpoint without losing or repeating output.

Each job reads a folder of Parquet files as a stream, applies the same
column logic as its table form and writes to a file sink. The file sink and
the checkpoint together give exactly-once output: a restarted query resumes
after the last committed micro-batch. Jobs run with ``availableNow`` so a run
consumes what is there and stops; running again later picks up new files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import local_text
from eventide.plans.clicks import CLICK_SCHEMA
from eventide.sinks.keyed import stream_id
from eventide.sources.messages import decode_json_messages


def _run(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def ingest_unique(spark: SparkSession, source_dir: str, schema: T.StructType, key: list[str], target_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int = 1, horizon: tuple[str, str] | None = None) -> None:
    """Stream new files of ``source_dir`` into ``target_dir``, dropping rows whose key was already seen.

    Without ``horizon`` the keys of every batch are kept in the checkpoint for good, so a copy is dropped however late
    it comes. They stay on disk and a join finds them, so memory doesn't grow with their number; each batch reads all of
    them, so a few large batches cost less than many small ones. ``horizon=(time_col, delay)`` bounds the state instead:
    keys are forgotten once the watermark on ``time_col`` passes, for feeds whose copies are known to arrive within
    ``delay``.
    """
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    if horizon is not None:
        unique = s.withWatermark(horizon[0], horizon[1]).dropDuplicatesWithinWatermark(key)
        w = unique.writeStream.format("parquet").option("path", target_dir)
    else:
        w = s.writeStream.foreachBatch(lambda df, n: _append_unseen(spark, df, n, key, target_dir, checkpoint_dir))
    _run(w.option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())


def _append_unseen(spark: SparkSession, batch: DataFrame, number: int, key: list[str], target_dir: str, checkpoint_dir: str) -> None:
    """Write one row for each key that no earlier batch had. A replayed batch replaces its own rows and keys.

    The keys alone show which of them are repeated. All other rows are written as they come, without a shuffle.
    """
    seen_dir = os.path.join(checkpoint_dir, "seen")
    own = os.path.join(target_dir, f"stream={stream_id(spark, checkpoint_dir)}", f"batch={number}")
    whole = F.struct(*key).alias("_key")                       # unlike a bare column, it also matches on nulls
    rows = batch.select("*", whole)
    keys = rows.select("_key", F.lit(False).alias("seen"))
    if number:
        seen = spark.read.schema(batch.select(*key).schema).parquet(*(os.path.join(seen_dir, f"batch={n}") for n in range(number)))
        keys = keys.unionByName(seen.select(whole, F.lit(True).alias("seen")))
    repeated = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.max("seen").alias("seen")).where("n > 1").persist()
    try:
        repeated.count()                                       # once their size is known, few keys are joined by broadcast
        once = rows.join(repeated, "_key", "left_anti")
        copies = rows.join(repeated.where("not seen"), "_key", "left_semi").dropDuplicates(["_key"])
        once.unionByName(copies).drop("_key").write.mode("overwrite").parquet(own)
    finally:
        repeated.unpersist()
    written = spark.read.schema(batch.schema).parquet(own)
    written.select(*key).write.mode("overwrite").parquet(os.path.join(seen_dir, f"batch={number}"))


def decoded_clicks(messages: DataFrame) -> DataFrame:
    """Click messages that are JSON objects with a readable event time, with UTC+8 day, hour and minute."""
    d = decode_json_messages(messages, CLICK_SCHEMA)
    t = F.col("eventTime")
    wall = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    event_time = F.timestamp_micros(F.unix_micros(wall) - F.lit(8 * 3600 * 1_000_000))
    d = d.where(F.col("valid")).select(
        "partition", "offset", F.col("userID").alias("user_id"), F.col("eventType").alias("event_type"),
        F.col("productID").alias("product_id"), event_time.alias("event_time"))
    d = d.where(F.col("event_time").isNotNull())
    return d.select("*", local_text("event_time", "yyyy-MM-dd").alias("dt"), local_text("event_time", "HH").alias("h"),
                    local_text("event_time", "mm").alias("m"))


def archive_clicks(spark: SparkSession, source_dir: str, schema: T.StructType, target_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int = 1, fmt: str = "parquet") -> None:
    """Stream decoded click messages into ``target_dir`` partitioned by dt / h / m (UTC+8 wall time).

    ``fmt`` is the file format of the sink (``parquet`` or ``orc``). Rows of one minute go to one task, so a batch
    writes one file per folder. The number of tasks is stated, since Spark would merge a small batch into one.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (decoded_clicks(s).repartition(tasks, "dt", "h", "m").writeStream.format(fmt).partitionBy("dt", "h", "m").option("path", target_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(availableNow=True).start())
    _run(q)


def read_archive(spark: SparkSession, target_dir: str, fmt: str = "parquet") -> DataFrame:
    """The archive as a table; partition values keep their text form."""
    return (spark.read.option("basePath", target_dir)
            .schema("partition int, offset bigint, user_id string, event_type string, product_id string, "
                    "event_time timestamp, dt string, h string, m string")
            .format(fmt).load(target_dir))


def running_counts_by_key(spark: SparkSession, lines_dir: str, parse, keys: list[str], sink, checkpoint_dir: str,
                          max_files_per_trigger: int = 1) -> None:
    """Counts of parsed valid lines per ``keys`` as new text files arrive, published in ``update`` mode.

    ``parse`` maps a frame with a ``line`` column to typed columns with a
    ``valid`` flag. ``sink`` receives each batch of updated counts and should
    keep the newest count per key.
    """
    s = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(lines_dir)
    parsed = parse(s.select(F.col("value").alias("line")))
    counts = parsed.where("valid").groupBy(*keys).agg(F.count(F.lit(1)).alias("clicks"))
    q = (counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    _run(q)


def append_stream_to_jdbc(spark: SparkSession, source_dir: str, schema: T.StructType, url: str, table: str,
                          checkpoint_dir: str, max_files_per_trigger: int = 1) -> None:
    """Append each micro-batch of new rows to a database table, skipping batches of this stream recorded there."""
    from eventide.sinks.jdbc import append_jdbc_once
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    q = (s.writeStream.foreachBatch(lambda df, n: append_jdbc_once(df, stream_id(spark, checkpoint_dir), n, url, table))
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
