"""Per-event running statistics: every input row comes out once, with statistics that include it.

The window ``W`` of a key is ordered by ``(ts, seq)`` and runs from the key's
first row to the current one. A plain window puts all of a key's rows in one
task, which breaks down when one key holds a large share of the data. The
operators here therefore run in two levels whenever a slice expression is
given:

1. rows are grouped by (key, slice), where the slice is monotone in the order
   (for example the minute of the event time), and a running value is computed
   inside each slice;
2. one total per (key, slice) is computed, the totals of earlier slices are
   combined by a small window over the totals table, and the offset is joined
   back on (key, slice).

Sums, counts, maxima and ``max_by`` (as a maximum of a struct) combine this way.
The second level costs one more read of the shuffled rows, so jobs leave it out
only where a key can't grow large.
Distinct counts become sums of first-seen flags. The join back is an equi-join
on non-null surrogate keys, so the big side keeps the partitioning produced by
its own window and only the totals table moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.columns import col

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def null_free(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add, per key, a null flag and a null-free value, so that equality on them treats null as a value."""
    names = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, T.DateType):
            default = F.date_from_unix_date(F.lit(0))
        elif isinstance(dtype, T.TimestampType):
            default = F.timestamp_seconds(F.lit(0))
        elif isinstance(dtype, T.BooleanType):
            default = F.lit(False)
        else:
            default = F.lit(0).cast(dtype)
        df = df.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), default))
        names += [f"_kn{i}", f"_kv{i}"]
    return df, names


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            aggs: dict[str, tuple[str, Column]], slice_by: Column | None = None,
            exclusive: bool = False, drop_copies: bool = False) -> DataFrame:
    """Append running aggregates over ``W`` to every row.

    ``aggs`` maps an output name to ``(kind, expr)`` with kind ``sum``, ``count``,
    ``max`` or ``min``. ``slice_by`` must be non-decreasing along ``order``
    within a key; when given, the two-level plan above is used. A sum of no
    values is 0; a max or min of no values is null. With ``exclusive`` the
    current row is left out (statistics of strictly earlier rows). ``keys`` may
    be empty for one running value over the whole input.

    ``drop_copies`` removes exact duplicate rows after the rows are
    hash-partitioned by (key, slice): copies agree on every column, so they
    meet in one partition and the de-duplication needs no shuffle of its own.
    """
    order_cols = [col(o) for o in order]
    end = -1 if exclusive else Window.currentRow
    if slice_by is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
        out = df.repartition(*keys).distinct() if drop_copies and keys else df.distinct() if drop_copies else df
        for name, (kind, expr) in aggs.items():
            v = _COMBINE[kind](expr).over(w)
            out = out.withColumn(name, F.coalesce(v, F.lit(0)) if kind in ("sum", "count") else v)
        return out

    d, sk = null_free(df.withColumn("_slice", slice_by), keys)
    part = sk + ["_slice"]
    if drop_copies:
        d = d.repartition(*part).distinct()
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end)
    local = d
    for name, (kind, expr) in aggs.items():
        local = local.withColumn(f"_l_{name}", _COMBINE[kind](expr).over(w))
    totals = d.groupBy(*part).agg(*[_COMBINE[kind](expr).alias(f"_t_{name}") for name, (kind, expr) in aggs.items()])
    prev = Window.partitionBy(*sk).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    combine_prev = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}
    offsets = totals.select(*part, *[combine_prev[kind](f"_t_{name}").over(prev).alias(f"_o_{name}")
                                     for name, (kind, _) in aggs.items()])
    joined = local.join(offsets, part, "inner")
    for name, (kind, _) in aggs.items():
        lv, ov = F.col(f"_l_{name}"), F.col(f"_o_{name}")
        if kind in ("sum", "count"):
            v = F.coalesce(lv, F.lit(0)) + F.coalesce(ov, F.lit(0))
        elif kind == "max":
            v = F.greatest(lv, ov)
        else:
            v = F.least(lv, ov)
        joined = joined.withColumn(name, v)
    drop = ["_slice"] + sk + [c for c in joined.columns if c.startswith(("_l_", "_o_"))]
    return joined.drop(*drop)


def first_seen(df: DataFrame, keys: Sequence[str], value: Column, order: Sequence[str | Column],
               flag: str) -> DataFrame:
    """Flag the first row of each (keys, value) in ``order``; rows whose value is null get ``False``.

    Summing the flag over ``W`` gives an exact running distinct count. Exact
    copies of a row tie in ``order`` and are all flagged alike, so copies may be
    removed before or after this step. Rows without a value need no rank and are spread over all tasks.
    """
    spread = F.when(value.isNull(), F.xxhash64(*[col(o) for o in order]))
    w = Window.partitionBy(*keys, value, spread).orderBy(*[col(o) for o in order])
    return df.withColumn(flag, value.isNotNull() & (F.rank().over(w) == 1))


def running_union(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: str, out: str,
                  slice_by: Column) -> DataFrame:
    """Append the sorted union of the arrays ``values`` over ``W`` as ``out``, in two levels like ``running``.

    A row holds no more than its own result: equal arrays are kept once, and earlier slices come as one set.
    """
    d, sk = null_free(df.withColumn("_slice", slice_by), keys)
    part = [*sk, "_slice"]
    w = Window.partitionBy(*part).orderBy(*[col(o) for o in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = d.select(*part, F.explode(values).alias("_v")).groupBy(*sk, "_v").agg(F.min("_slice").alias("_slice"))
    fresh = d.select(*part).distinct().join(seen.groupBy(*part).agg(F.collect_list("_v").alias("_new")), part, "left")
    before = Window.partitionBy(*sk).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = fresh.select(*part, F.flatten(F.collect_list("_new").over(before)).alias("_old"))
    both = d.withColumn("_own", F.flatten(F.collect_set(values).over(w))).join(earlier, part)
    return both.withColumn(out, F.array_sort(F.array_union("_own", "_old"))).drop(*part, "_own", "_old")


def minute_slice(ts: str | Column, minutes: int = 1) -> Column:
    """Slice number of a timestamp: whole ``minutes`` since the epoch (monotone in time)."""
    return F.coalesce(F.floor(F.unix_seconds(col(ts)) / F.lit(60 * minutes)), F.lit(0).cast("long"))


def running_sketch_estimates(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                             values: dict[str, Column], lg_k: int = 14, slice_by: Column | None = None) -> DataFrame:
    """Running approximate distinct counts with fixed-size HLL sketches (Apache DataSketches).

    Each sketch is bounded by ``2 ** lg_k`` registers whatever the number of
    values, and small sets are kept exactly. With ``slice_by``, sketches run
    within (key, slice) and are unioned with one sketch of all earlier slices,
    joined back like the offsets of ``running``; null values are not counted.
    """
    order_cols = [col(o) for o in order]
    if slice_by is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.hll_sketch_estimate(F.hll_sketch_agg(v, lg_k).over(w)).cast("double").alias(n)
                                for n, v in values.items()])
    d, sk = null_free(df.withColumn("_slice", slice_by), keys)
    part = sk + ["_slice"]
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select("*", *[F.hll_sketch_agg(v, lg_k).over(w).alias(f"_l_{n}") for n, v in values.items()])
    totals = d.groupBy(*part).agg(*[F.hll_sketch_agg(v, lg_k).alias(f"_t_{n}") for n, v in values.items()])
    prev = Window.partitionBy(*sk).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[F.hll_union_agg(f"_t_{n}").over(prev).alias(f"_o_{n}") for n in values])
    j = local.join(offsets, part, "inner")
    for n in values:
        both = F.hll_union(F.col(f"_l_{n}"), F.col(f"_o_{n}"), True)
        j = j.withColumn(n, F.hll_sketch_estimate(F.when(F.col(f"_o_{n}").isNull(), F.col(f"_l_{n}"))
                                                  .otherwise(both)).cast("double"))
    drop = ["_slice"] + sk + [c for c in j.columns if c.startswith(("_l_", "_o_"))]
    return j.drop(*drop)


def rows_frame(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], aggs: dict[str, tuple[str, Column]],
               preceding: int, slice_by: Column | None = None, bucket_rows: int = 100_000) -> DataFrame:
    """Aggregates over each row and the ``preceding`` rows before it in its key (a rows frame).

    Without ``slice_by`` this is one window. With it, a key's rows are first
    numbered in order by the two-level running count, then cut into buckets of
    ``bucket_rows`` consecutive rows; each bucket also receives a copy of the
    last ``preceding`` rows of the bucket before it, so every frame is complete
    inside one bucket and a hot key is spread over ``rows / bucket_rows`` tasks.
    A frame longer than a bucket is refused.
    """
    if slice_by is not None and preceding > bucket_rows:
        raise ValueError("preceding must not exceed bucket_rows")
    order_cols = [col(o) for o in order]
    if slice_by is None:
        w = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(-preceding, Window.currentRow)
        out = df
        for name, (kind, expr) in aggs.items():
            out = out.withColumn(name, _COMBINE[kind](expr).over(w))
        return out
    numbered = running(df, keys, order, {"_idx": ("count", F.lit(1))}, slice_by=slice_by)
    numbered = numbered.withColumn("_bucket", F.floor((F.col("_idx") - 1) / F.lit(bucket_rows)))
    own = numbered.withColumn("_own", F.lit(True))
    pos_in_bucket = (F.col("_idx") - 1) - F.col("_bucket") * F.lit(bucket_rows)
    halo = (numbered.where(pos_in_bucket >= F.lit(bucket_rows - preceding))
            .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    both, sk = null_free(own.unionByName(halo), keys)
    w = Window.partitionBy(*sk, "_bucket").orderBy("_idx").rowsBetween(-preceding, Window.currentRow)
    out = both
    for name, (kind, expr) in aggs.items():
        out = out.withColumn(name, _COMBINE[kind](expr).over(w))
    return out.where(F.col("_own")).drop("_idx", "_bucket", "_own", *sk)
