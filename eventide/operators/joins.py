"""Join operators: bounded broadcasts, interval joins on time buckets, as-of joins and one-to-one matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.running import running

# Largest row count for which a side is broadcast; beyond it the join shuffles both sides.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to hold at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side is large; a large side is then joined by a shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: Column, right_ts: Column,
                  before: int, after: int, how: str = "inner") -> DataFrame:
    """Pairs with equal keys and ``right_ts - before <= left_ts <= right_ts + after`` (seconds, inclusive).

    Both sides are also bucketed by time (bucket width ``before + after``); each
    right row is copied to the buckets its range touches, so the equi-join key
    is (keys, bucket) and a key with many rows spread over time is spread over
    many tasks. ``left_ts`` / ``right_ts`` are epoch seconds.
    """
    width = max(before + after, 1)
    lb = F.floor(left_ts / F.lit(width))
    l2 = left.withColumn("_lts", left_ts).withColumn("_bucket", lb)
    r2 = right.withColumn("_rts", right_ts)
    lo, hi = F.floor((F.col("_rts") - F.lit(before)) / F.lit(width)), F.floor((F.col("_rts") + F.lit(after)) / F.lit(width))
    r2 = r2.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    cond = [l2[k] == r2[k] for k in keys] + [l2["_bucket"] == r2["_bucket"],
                                              l2["_lts"] >= r2["_rts"] - F.lit(before),
                                              l2["_lts"] <= r2["_rts"] + F.lit(after)]
    j = l2.join(r2, cond, how)
    return j


def asof_latest(events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str,
                payload: Sequence[str], slice_by_days: int = 1) -> DataFrame:
    """Attach to each event the newest version with ``version_time <= event_time`` of the same key.

    Both inputs are unioned and ordered by time, versions before events at
    equal times; the answer is the running maximum of ``(version_time,
    payload)``; ties among events need no order because only versions feed it.
    The running maximum is computed in two levels over day slices
    (see ``eventide.operators.running``), so a hot key is spread over tasks.
    Events keep all their columns; payload columns come back null when no
    version qualifies or the key is null. Events with a null key skip the
    computation (they can match nothing), so they never form one large group.
    """
    ev_cols = events.columns
    no_key = events.where(F.col(key).isNull()).select(
        *ev_cols, F.lit(None).cast(versions.schema[version_time].dataType).alias(version_time),
        *[F.lit(None).cast(versions.schema[p].dataType).alias(p) for p in payload])
    events = events.where(F.col(key).isNotNull())
    best = F.struct(F.col("_vt").alias("vt"), *[F.col(f"_p_{p}").alias(p) for p in payload])
    v = versions.select(F.col(key).alias("_k"), F.col(version_time).alias("_t"), F.lit(0).alias("_kind"),
                        F.col(version_time).alias("_vt"), *[F.col(p).alias(f"_p_{p}") for p in payload])
    e = events.select(F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(versions.schema[version_time].dataType).alias("_vt"),
                      *[F.lit(None).cast(versions.schema[p].dataType).alias(f"_p_{p}") for p in payload],
                      F.struct(*ev_cols).alias("_ev"))
    v = v.withColumn("_ev", F.lit(None).cast(e.schema["_ev"].dataType))
    u = v.unionByName(e)
    slice_expr = F.floor(F.unix_seconds("_t") / F.lit(86400 * slice_by_days))
    slice_expr = F.coalesce(slice_expr, F.lit(0).cast("long"))
    r = running(u.withColumn("_best", F.when(F.col("_kind") == 0, best)), ["_k"], ["_t", "_kind"],
                {"_found": ("max", F.col("_best"))}, slice_by=slice_expr)
    r = r.where(F.col("_kind") == 1)
    keyed = r.select("_ev.*", F.col("_found.vt").alias(version_time),
                     *[F.col(f"_found.{p}").alias(p) for p in payload])
    return keyed.unionByName(no_key)


def match_one_to_one(left: DataFrame, right: DataFrame, key: str, left_order: Sequence[str],
                     right_order: Sequence[str]) -> DataFrame:
    """Pair the n-th left row of a key with its n-th right row; surplus rows stay unmatched.

    Numbering is a window per key; the match is an equi-join on (key, n), so
    rows with many occurrences of one key are spread by n.
    """
    lw = Window.partitionBy(key).orderBy(*left_order)
    rw = Window.partitionBy(key).orderBy(*right_order)
    lnum = left.withColumn("_n", F.row_number().over(lw))
    rnum = right.withColumn("_n", F.row_number().over(rw))
    return lnum.join(rnum, [key, "_n"], "inner").drop("_n")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, all columns kept (a hash aggregate with ``max_by``)."""
    cols = [c for c in df.columns if c not in keys]
    o = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), o).alias("_r"))
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def join_hot_split(left: DataFrame, right: DataFrame, key: str, salt_of: Column, how: str = "inner",
                   hot_rows: int = 1_000_000, buckets: int = 32) -> DataFrame:
    """Equi-join on ``key`` where a few keys of ``left`` hold a large share of its rows.

    Keys with at least ``hot_rows`` left rows are found by one aggregation;
    there are at most ``rows / hot_rows`` of them, so the list is a bounded
    broadcast. Left rows of a hot key are split into ``buckets`` by a hash of
    ``salt_of``; the right rows of that key are copied once per bucket. Left rows
    without a key match nothing and are split likewise. Other keys join as usual
    (bucket 0). ``how`` is ``inner`` or ``left``.
    """
    hot = (left.groupBy(key).count().where(F.col("count") >= hot_rows).select(key)
           .withColumn("_hot", F.lit(True)))
    hot = bounded_broadcast(hot)
    l2 = left.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(salt_of), F.lit(buckets))).otherwise(F.lit(0))).drop("_hot")
    r2 = right.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    return l2.join(r2.drop("_hot"), [key, "_salt"], how).drop("_salt")
