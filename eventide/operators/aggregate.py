"""Grouped aggregations, written so that a hot key never lands whole in one task.

Spark's hash aggregates combine map-side before the shuffle, so counts, sums
and maxima are skew-safe as they are. Distinct counts and lists need care: a
distinct count is split by a hash bucket of the counted value first, so each
bucket of a hot key is deduplicated in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_distinct_count(df: DataFrame, keys: Sequence[str], value: Column, out: str, buckets: int = 64,
                         keep_empty_groups: bool = True) -> DataFrame:
    """Exact distinct count of ``value`` per ``keys`` in two steps.

    Step one deduplicates (keys, value) and counts per (keys, bucket) where
    ``bucket = pmod(xxhash64(value), buckets)``; step two adds the bucket
    counts. A key with a tenth of all rows is spread over ``buckets`` tasks.
    Rows whose value is null still make their group appear, with count 0.
    """
    v = df.select(*keys, value.alias("_v"))
    per_bucket = (v.withColumn("_b", F.pmod(F.xxhash64("_v"), F.lit(buckets)))
                  .distinct()
                  .groupBy(*keys, "_b").agg(F.count("_v").alias("_n")))
    totals = per_bucket.groupBy(*keys).agg(F.sum("_n").alias(out))
    return totals.withColumn(out, F.col(out).cast("long"))


def salted_sum(df: DataFrame, keys: Sequence[str], sums: dict[str, Column], salt_of: Column,
               buckets: int = 100, rows_col: str = "rows") -> DataFrame:
    """Two-level aggregation: partial sums per (keys, salt), then totals per keys.

    The salt is a hash of a row column (not a random number), so a rerun after
    a lost executor rebuilds the same partial groups. Spark already combines
    map-side; the explicit salt also spreads the final merge of a hot key.
    """
    d = df.select(*keys, *[e.alias(n) for n, e in sums.items()],
                  F.pmod(F.xxhash64(salt_of), F.lit(buckets)).alias("_salt"))
    partial = d.groupBy(*keys, "_salt").agg(
        *[F.sum(n).alias(n) for n in sums], F.count(F.lit(1)).alias("_rows"))
    return partial.groupBy(*keys).agg(
        F.sum("_rows").alias(rows_col), *[F.sum(n).alias(n) for n in sums])


def multiset(df: DataFrame, keys: Sequence[str], value: Column, out: str) -> DataFrame:
    """Each value with its multiplicity, as a map per group (``COLLECT`` in SQL)."""
    counted = df.groupBy(*keys, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_v", "_n"))).alias(out))


def first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """First and latest values of each group by ``order`` (which must break ties)."""
    o = F.struct(*order)
    aggs = []
    for name, expr in values.items():
        aggs.append(F.min_by(expr, o).alias(f"first_{name}"))
        aggs.append(F.max_by(expr, o).alias(f"last_{name}"))
    return df.groupBy(*keys).agg(*aggs)


def ordered_list(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, sep: str,
                 out: str) -> DataFrame:
    """Values of a group joined in ``order`` (duplicates kept), as ``listagg ... WITHIN GROUP``."""
    items = F.collect_list(F.struct(*[F.col(c) for c in order], value.alias("_v")))
    return df.groupBy(*keys).agg(F.array_join(F.transform(F.array_sort(items), lambda x: x["_v"]), sep).alias(out))
