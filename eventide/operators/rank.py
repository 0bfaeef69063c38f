"""Sorting, limits and per-group top-N.

A ``row_number() <= n`` filter over a window is planned by Spark as a
``WindowGroupLimit`` below the shuffle, so each map task forwards at most
``n`` rows per group before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of each group by ``order_by`` (which must break ties), with a 1-based rank."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sort_limit(df: DataFrame, order_by: Sequence[Column], n: int, pos_col: str | None = None) -> DataFrame:
    """Global ``ORDER BY ... LIMIT n``; Spark runs it as a distributed top-K (TakeOrderedAndProject)."""
    out = df.orderBy(*order_by).limit(n)
    if pos_col:
        w = Window.orderBy(*order_by)
        out = out.withColumn(pos_col, F.row_number().over(w))
    return out
