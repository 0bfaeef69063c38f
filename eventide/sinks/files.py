"""File sinks: delimited lines, topic-style key/value messages and day-partitioned catalog tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Column text for export: integers in decimal, timestamps as epoch microseconds, text unchanged."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")
    return c.cast("string")


def line_of(df: DataFrame, sep: str = "|", null_text: str = "null") -> Column:
    """All columns of ``df`` in order as one text, joined with ``sep``; null prints as ``null_text``."""
    return F.array_join(F.array(*(as_text(F.col(f.name), f.dataType) for f in df.schema.fields)), sep, null_text)


def delimited_lines(df: DataFrame, sep: str = "|", null_text: str = "null") -> DataFrame:
    """One line per row: all columns in order, joined with ``sep``; null prints as ``null_text``."""
    return df.select(line_of(df, sep, null_text).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("error").text(path)


def json_messages(df: DataFrame, key: Column) -> DataFrame:
    """``key`` / ``value`` messages: value is a JSON object of all columns, nulls omitted, timestamps as micros."""
    cols = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(key.cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def publish_messages(messages: DataFrame, path: str, fmt: str = "json") -> None:
    """Write key/value messages as files (with the Kafka connector installed, ``format('kafka')`` takes the same frame)."""
    messages.write.mode("error").format(fmt).save(path)


def save_partitioned_table(spark: SparkSession, df: DataFrame, name: str, path: str, partition_by: list[str]) -> None:
    """Save ``df`` as an external catalog table at ``path``, partitioned by ``partition_by``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("error").partitionBy(*partition_by).option("path", path).format("parquet").saveAsTable(name)
