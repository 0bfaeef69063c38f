"""Trailing-lifetime statistics by a +1 / -1 sweep.

A row that lives for ``ttl`` adds +1 when it arrives and -1 when it expires.
The live count seen by a row is the running sum of all events up to it, with
expiries ordered before arrivals at the same instant. For distinct counts,
each value's overlapping lifetimes are first merged into islands, so a value
adds +1 once per island. The running sum is the two-level plan of
``eventide.operators.running``: nothing here is quadratic in a key's rows, and
a hot key is spread over time slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.running import running

EXPIRY, ARRIVAL, PROBE = 0, 1, 2
_INF = 2**62


def _sweep(events: DataFrame, keys: Sequence[str], slice_seconds: int) -> DataFrame:
    """Running sum of ``_w`` over (``_t`` micros, ``_kind``, ``_seq``) per key; keeps rows with ``_probe``."""
    slice_by = F.floor(F.col("_t") / F.lit(slice_seconds * 1_000_000))
    r = running(events, keys, ["_t", "_kind", "_seq"], {"_live": ("sum", F.col("_w"))}, slice_by=slice_by)
    return r.where(F.col("_probe"))


def trailing_count(df: DataFrame, keys: Sequence[str], ts: str, seq: str, ttl_seconds: int, out: str,
                   slice_seconds: int = 3600) -> DataFrame:
    """Rows of the key with time in ``(t - ttl, t]`` and not later in ``(ts, seq)`` order, per row."""
    t = F.unix_micros(ts)
    ttl = ttl_seconds * 1_000_000
    cols = df.columns
    arrivals = df.select(*cols, t.alias("_t"), F.lit(ARRIVAL).alias("_kind"), F.col(seq).alias("_seq"),
                         F.lit(1).alias("_w"), F.lit(True).alias("_probe"))
    expiries = df.select(*[F.col(k) for k in keys], (t + F.lit(ttl)).alias("_t"), F.lit(EXPIRY).alias("_kind"),
                         F.lit(0).cast(df.schema[seq].dataType).alias("_seq"), F.lit(-1).alias("_w"),
                         F.lit(False).alias("_probe"))
    ev = arrivals.unionByName(expiries, allowMissingColumns=True)
    out_df = _sweep(ev, keys, slice_seconds)
    return out_df.select(*cols, F.col("_live").cast("long").alias(out))


def trailing_distinct(df: DataFrame, keys: Sequence[str], value: Column, ts: str, seq: str, ttl_seconds: int,
                      out: str, slice_seconds: int = 3600) -> DataFrame:
    """Distinct non-null values among the key's rows in ``(t - ttl, t]`` not later in order, per row."""
    t = F.unix_micros(ts)
    ttl = ttl_seconds * 1_000_000
    cols = df.columns
    d = df.withColumn("_v", value).withColumn("_t", t).withColumn("_seq", F.col(seq))
    wv = Window.partitionBy(*keys, "_v").orderBy("_t", "_seq")
    d = (d.withColumn("_prev", F.lag("_t").over(wv)).withColumn("_next", F.lead("_t").over(wv)))
    has_v = F.col("_v").isNotNull()
    starts = has_v & (F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= F.lit(ttl)))
    lasts = has_v & (F.col("_next").isNull() | (F.col("_next") - F.col("_t") >= F.lit(ttl)))
    probes = d.select(*cols, "_t", F.lit(ARRIVAL).alias("_kind"), "_seq",
                      F.when(starts, 1).otherwise(0).alias("_w"), F.lit(True).alias("_probe"))
    expiries = d.where(lasts).select(*[F.col(k) for k in keys], (F.col("_t") + F.lit(ttl)).alias("_t"),
                                     F.lit(EXPIRY).alias("_kind"), F.lit(0).cast(d.schema["_seq"].dataType).alias("_seq"),
                                     F.lit(-1).alias("_w"), F.lit(False).alias("_probe"))
    ev = probes.unionByName(expiries, allowMissingColumns=True)
    return _sweep(ev, keys, slice_seconds).select(*cols, F.col("_live").cast("long").alias(out))


def live_intervals(df: DataFrame, keys: Sequence[str], start_s: str, duration_s: str, distinct_of: str,
                   count_out: str, distinct_out: str, slice_seconds: int = 86400) -> DataFrame:
    """At each row's start: rows of its key in force (``start <= t < start + duration``), and distinct ``distinct_of``.

    A null duration never expires. Rows starting at the same instant see each other.
    """
    cols = df.columns
    d = df.withColumn("_s", F.col(start_s) * F.lit(1_000_000))
    d = d.withColumn("_e", F.when(F.col(duration_s).isNull(), F.lit(_INF))
                     .otherwise(F.col("_s") + F.col(duration_s) * F.lit(1_000_000)))
    zero = F.lit(0).cast("long")
    probes = d.select(*cols, F.col("_s").alias("_t"), F.lit(PROBE).alias("_kind"), zero.alias("_seq"),
                      F.lit(0).alias("_w"), F.lit(0).alias("_wd"), F.lit(True).alias("_probe"))
    starts = d.select(*keys, F.col("_s").alias("_t"), F.lit(ARRIVAL).alias("_kind"), zero.alias("_seq"),
                      F.lit(1).alias("_w"), F.lit(0).alias("_wd"), F.lit(False).alias("_probe"))
    ends = d.where(F.col("_e") < F.lit(_INF)).select(
        *keys, F.col("_e").alias("_t"), F.lit(EXPIRY).alias("_kind"), zero.alias("_seq"), F.lit(-1).alias("_w"),
        F.lit(0).alias("_wd"), F.lit(False).alias("_probe"))
    # islands of overlapping lifetimes per (key, value): a new island starts when no earlier row is still in force
    wv = Window.partitionBy(*keys, distinct_of).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    i = d.where(F.col(distinct_of).isNotNull()).withColumn("_pmax", F.max("_e").over(wv))
    i = i.withColumn("_new", (F.col("_pmax").isNull() | (F.col("_s") >= F.col("_pmax"))).cast("int"))
    wi = Window.partitionBy(*keys, distinct_of).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    i = i.withColumn("_island", F.sum("_new").over(wi))
    isl = i.groupBy(*keys, distinct_of, "_island").agg(F.min("_s").alias("_is"), F.max("_e").alias("_ie"))
    dstart = isl.select(*keys, F.col("_is").alias("_t"), F.lit(ARRIVAL).alias("_kind"), zero.alias("_seq"),
                        F.lit(0).alias("_w"), F.lit(1).alias("_wd"), F.lit(False).alias("_probe"))
    dend = isl.where(F.col("_ie") < F.lit(_INF)).select(
        *keys, F.col("_ie").alias("_t"), F.lit(EXPIRY).alias("_kind"), zero.alias("_seq"), F.lit(0).alias("_w"),
        F.lit(-1).alias("_wd"), F.lit(False).alias("_probe"))
    ev = probes
    for part in (starts, ends, dstart, dend):
        ev = ev.unionByName(part, allowMissingColumns=True)
    slice_by = F.floor(F.col("_t") / F.lit(slice_seconds * 1_000_000))
    r = running(ev, keys, ["_t", "_kind", "_seq"], {"_live": ("sum", F.col("_w")), "_dlive": ("sum", F.col("_wd"))},
                slice_by=slice_by)
    r = r.where(F.col("_probe"))
    return r.select(*cols, F.col("_live").cast("long").alias(count_out), F.col("_dlive").cast("long").alias(distinct_out))
