"""Loading the event-log tables and removing re-delivered copies.

Feeds are delivered at least once, so several tables carry exact copies of a
row. Copies agree on every column, which lets de-duplication project first and
then drop equal rows: the shuffle carries only the columns a job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Wall-clock text and parsing in the jobs assume the UTC session zone, so it
    is pinned here (timestamps themselves are instants and do not change).
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def unique_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one row of each group of exact copies, over ``columns`` only.

    ``columns`` must include the record id, so two different records never
    collapse. Projecting before the distinct keeps the shuffle narrow, and the
    distinct is a hash aggregate with a map-side partial step.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def actions(spark: SparkSession, base_dir: str, columns: list[str] | None = None, dedup: bool = True) -> DataFrame:
    """The action log with re-delivered copies removed (one row per ``log_id``).

    With ``dedup=False`` copies are kept, for jobs that remove them later inside
    a shuffle they need anyway (see ``running(drop_copies=True)``).
    """
    raw = read_table(spark, base_dir, "action_log")
    if not dedup:
        return raw.select(*columns) if columns else raw
    return unique_rows(raw, columns)
