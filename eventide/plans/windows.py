"""Event-time and arrival-time windows over the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import bucket_start
from eventide.operators.aggregate import salted_sum
from eventide.operators.running import first_seen, minute_slice, running
from eventide.plans.sqlparts import ACTIONS
from eventide.sources.tables import actions

ORDER = ["event_time", "log_id"]


def minute_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions and purchase amount per game and one-minute event-time window."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "amount"])
    g = a.groupBy("game_id", F.window("event_time", "1 minute")).agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("amount"), F.lit(0).cast("long")).alias("amount_sum"))
    return g.select("game_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "events", "amount_sum")


MINUTE_ACTION_COUNTS_SQL = f"""
SELECT game_id, time_bucket(INTERVAL 1 MINUTE, event_time AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time AT TIME ZONE 'UTC') + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_sum
FROM {ACTIONS} GROUP BY 1, 2, 3
"""


def window_summary_3s(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and earliest / latest event time per game and three-second window."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time"])
    g = a.groupBy("game_id", F.window("event_time", "3 seconds")).agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"))
    return g.select("game_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "events", "first_time", "last_time")


WINDOW_SUMMARY_3S_SQL = f"""
SELECT game_id, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3000000) AS window_start,
       make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 3000000 + 3000000) AS window_end,
       count(*) AS events, min(event_time) AS first_time, max(event_time) AS last_time
FROM {ACTIONS} GROUP BY 1, 2, 3
"""


def sliding_distinct(df: DataFrame, key: str, ts: str, value: str, size_min: int, out: str) -> DataFrame:
    """Distinct non-null ``value`` per ``key`` over windows of ``size_min`` minutes starting every minute.

    A value active at minute m lies in the windows starting in
    ``[m - size_min + 1, m]``. Each value's active minutes are merged into
    islands (gaps of at most ``size_min`` minutes), an island adds +1 to its
    first window and -1 after its last, and a running sum over the change
    points gives the count. Work grows with distinct (key, value, minute) and
    with the number of output windows, not with ``size_min`` times the rows.
    Windows holding only rows with a null value are reported with count 0.
    """
    m = F.floor(F.unix_seconds(ts) / F.lit(60)).cast("long")
    pm = df.select(key, F.col(value).alias("_v"), m.alias("_m")).distinct()
    # a null value still makes its windows exist: it joins the coverage count only
    pm = pm.withColumn("_u", F.col("_v").isNotNull().cast("long"))
    w = Window.partitionBy(key, "_v").orderBy("_m")
    pm = pm.withColumn("_new", (F.lag("_m").over(w).isNull() | (F.col("_m") - F.lag("_m").over(w) > size_min))
                       .cast("long"))
    pm = pm.withColumn("_isl", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    isl = pm.groupBy(key, "_v", "_isl").agg(F.min("_m").alias("_a"), F.max("_m").alias("_b"), F.max("_u").alias("_u"))
    ev = isl.select(key, (F.col("_a") - size_min + 1).alias("_s"), F.col("_u").alias("_du"), F.lit(1).alias("_dc"))
    ev = ev.unionByName(isl.select(key, (F.col("_b") + 1).alias("_s"), (-F.col("_u")).alias("_du"),
                                   F.lit(-1).alias("_dc")))
    pts = ev.groupBy(key, "_s").agg(F.sum("_du").alias("_du"), F.sum("_dc").alias("_dc"))
    wp = Window.partitionBy(key).orderBy("_s")
    run = wp.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = pts.select(key, "_s", F.sum("_du").over(run).alias("_cu"), F.sum("_dc").over(run).alias("_cc"),
                     F.lead("_s").over(wp).alias("_next"))
    seg = pts.where(F.col("_cc") > 0)
    wins = seg.select(key, F.explode(F.sequence("_s", F.col("_next") - 1)).alias("_w"), F.col("_cu").alias(out))
    return wins.select(key, F.timestamp_seconds(F.col("_w") * 60).alias("window_start"),
                       F.timestamp_seconds((F.col("_w") + size_min) * 60).alias("window_end"), out)


def hourly_sliding_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players per game over one-hour windows sliding by one minute."""
    a = actions(spark, base_dir, ["game_id", "event_time", "uin"], dedup=False)
    return sliding_distinct(a, "game_id", "event_time", "uin", 60, "users")


HOURLY_SLIDING_ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT game_id, uin, epoch_us(event_time) // 60000000 AS m FROM {ACTIONS}),
w AS (SELECT game_id, uin, unnest(range(m - 59, m + 1)) AS s FROM (SELECT DISTINCT game_id, uin, m FROM a))
SELECT game_id, make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 60) * 60000000) AS window_end,
       count(DISTINCT uin) AS users
FROM w GROUP BY game_id, s
"""


def hourly_distinct_users_early(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players per game and hour of arrival (the final state of the early-firing stream form)."""
    a = actions(spark, base_dir, ["log_id", "game_id", "recv_time", "uin"])
    g = a.groupBy("game_id", F.window("recv_time", "1 hour")).agg(F.count_distinct("uin").alias("users"))
    return g.select("game_id", F.col("window.start").alias("window_start"), "users")


HOURLY_DISTINCT_USERS_EARLY_SQL = f"""
SELECT game_id, time_bucket(INTERVAL 1 HOUR, recv_time AT TIME ZONE 'UTC') AS window_start,
       count(DISTINCT uin) AS users FROM {ACTIONS} GROUP BY 1, 2
"""


def window_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row: count and distinct players so far in its game's ten-minute window."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin"], dedup=False)
    a = a.withColumn("window_start", bucket_start("event_time", 600))
    a = first_seen(a, ["game_id", "window_start"], F.col("uin"), ORDER, "_f")
    out = running(a, ["game_id", "window_start"], ORDER, {
        "row_cnt": ("count", F.lit(1)), "user_cnt": ("sum", F.col("_f").cast("long"))}, slice_by=minute_slice("event_time"),
        drop_copies=True)
    return out.select("log_id", "game_id", "window_start", "row_cnt", "user_cnt")


WINDOW_RUNNING_COUNTS_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, uin,
                  make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 600000000) AS window_start FROM {ACTIONS}),
f AS (SELECT *, CASE WHEN uin IS NOT NULL AND row_number() OVER (PARTITION BY game_id, window_start, uin
                     ORDER BY event_time, log_id) = 1 THEN 1 ELSE 0 END AS fu FROM a)
SELECT log_id, game_id, window_start, count(*) OVER w AS row_cnt, CAST(sum(fu) OVER w AS BIGINT) AS user_cnt
FROM f WINDOW w AS (PARTITION BY game_id, window_start ORDER BY event_time, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def window_hop_running_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row and per sliding window holding it (1 h long, every 10 min): distinct players so far.

    Copies are removed before the six-fold window assignment, where it is cheapest.
    """
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin"])
    a = a.withColumn("window_start", F.window("event_time", "1 hour", "10 minutes").start)
    a = first_seen(a, ["game_id", "window_start"], F.col("uin"), ORDER, "_f")
    out = running(a, ["game_id", "window_start"], ORDER, {"user_cnt": ("sum", F.col("_f").cast("long"))},
                  slice_by=minute_slice("event_time"))
    return out.select("log_id", "game_id", "window_start", "user_cnt")


WINDOW_HOP_RUNNING_DISTINCT_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, uin,
                  unnest(range(epoch_us(event_time) // 600000000 - 5, epoch_us(event_time) // 600000000 + 1)) AS s
           FROM {ACTIONS}),
f AS (SELECT *, CASE WHEN uin IS NOT NULL AND row_number() OVER (PARTITION BY game_id, s, uin
                     ORDER BY event_time, log_id) = 1 THEN 1 ELSE 0 END AS fu FROM a)
SELECT log_id, game_id, make_timestamp(s * 600000000) AS window_start,
       CAST(sum(fu) OVER (PARTITION BY game_id, s ORDER BY event_time, log_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS user_cnt
FROM f
"""


def label_lateness(df: DataFrame, event_time: str, arrival_order: list[str], size_s: int, delay_s: int,
                   lateness_s: int) -> DataFrame:
    """Label each row ``on_time``, ``late`` or ``dropped`` as a bounded-delay watermark would.

    The watermark before a row is the largest event time among all earlier
    arrivals minus ``delay_s``. It is a global running maximum, computed in two
    levels over one-minute arrival slices so no single task sees all rows.
    """
    slice_by = minute_slice(arrival_order[0])
    r = running(df, [], arrival_order, {"_maxprev": ("max", F.col(event_time))}, slice_by=slice_by, exclusive=True)
    start = bucket_start(event_time, size_s)
    end_us = F.unix_micros(start) + F.lit(size_s * 1_000_000)
    wm_us = F.unix_micros("_maxprev") - F.lit(delay_s * 1_000_000)
    status = (F.when(F.col("_maxprev").isNull() | (wm_us < end_us), "on_time")
              .when(wm_us < end_us + F.lit(lateness_s * 1_000_000), "late").otherwise("dropped"))
    return r.withColumn("window_start", start).withColumn("status", status).drop("_maxprev")


def late_data_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action labelled on time, late (still counted) or dropped, under a 10 s watermark and 1 s lateness."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "recv_time"])
    out = label_lateness(a, "event_time", ["recv_time", "log_id"], 3, 10, 1)
    return out.select("log_id", "game_id", "window_start", "status")


def late_window_counts(labelled: DataFrame) -> DataFrame:
    """Window counts per game from on-time and late rows; dropped rows are left to ``dropped_rows``."""
    return (labelled.where(F.col("status") != "dropped").groupBy("game_id", "window_start")
            .agg(F.count(F.lit(1)).alias("events")))


def dropped_rows(labelled: DataFrame) -> DataFrame:
    """The side output: rows too late for their window."""
    return labelled.where(F.col("status") == "dropped")


LATE_DATA_ROUTING_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, recv_time FROM {ACTIONS}),
m AS (SELECT *, max(epoch_us(event_time)) OVER (ORDER BY recv_time, log_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM a),
l AS (SELECT *, epoch_us(event_time) - epoch_us(event_time) % 3000000 AS ws, mx - 10000000 AS wm FROM m)
SELECT log_id, game_id, make_timestamp(ws) AS window_start,
  CASE WHEN mx IS NULL OR wm < ws + 3000000 THEN 'on_time' WHEN wm < ws + 4000000 THEN 'late' ELSE 'dropped' END
    AS status
FROM l
"""


def throttle_window_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last action per player and game in each one-second arrival window."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "recv_time", "action"])
    g = a.groupBy("game_id", "uin", bucket_start("recv_time", 1).alias("window_start")).agg(
        F.max_by(F.struct("log_id", "action"), F.struct("recv_time", "log_id")).alias("_l"))
    return g.select("game_id", "uin", "window_start", F.col("_l.log_id").alias("log_id"),
                    F.col("_l.action").alias("action"))


THROTTLE_WINDOW_LAST_SQL = f"""
SELECT game_id, uin, make_timestamp(epoch_us(recv_time) - epoch_us(recv_time) % 1000000) AS window_start,
       arg_max(log_id, (recv_time, log_id)) AS log_id, arg_max(action, (recv_time, log_id)) AS action
FROM {ACTIONS} GROUP BY 1, 2, 3
"""


def write_batches(spark: SparkSession, base_dir: str, max_rows: int = 100, size_s: int = 300) -> DataFrame:
    """Write batches per game: at most ``max_rows`` rows, cut at every ``size_s`` arrival window."""
    a = actions(spark, base_dir, ["log_id", "game_id", "recv_time"])
    a = a.withColumn("window_start", bucket_start("recv_time", size_s))
    w = Window.partitionBy("game_id", "window_start").orderBy("recv_time", "log_id")
    a = a.withColumn("batch_no", F.floor((F.row_number().over(w) - 1) / F.lit(max_rows)).cast("int"))
    o = F.struct("recv_time", "log_id")
    return a.groupBy("game_id", "window_start", "batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.min_by("log_id", o).alias("first_log_id"),
        F.max_by("log_id", o).alias("last_log_id"))


WRITE_BATCHES_SQL = f"""
WITH a AS (SELECT log_id, game_id, recv_time,
                  make_timestamp(epoch_us(recv_time) - epoch_us(recv_time) % 300000000) AS window_start FROM {ACTIONS}),
n AS (SELECT *, CAST((row_number() OVER (PARTITION BY game_id, window_start ORDER BY recv_time, log_id) - 1) // 100
                     AS INTEGER) AS batch_no FROM a)
SELECT game_id, window_start, batch_no, count(*) AS rows, arg_min(log_id, (recv_time, log_id)) AS first_log_id,
       arg_max(log_id, (recv_time, log_id)) AS last_log_id
FROM n GROUP BY 1, 2, 3
"""


def player_sessions(spark: SparkSession, base_dir: str, gap_s: int = 1800) -> DataFrame:
    """Activity sessions per player that restart after ``gap_s`` idle seconds.

    Two actions in the same stretch of ``gap_s`` seconds always share a session. So a player's actions are first summed
    up per stretch, which splits a busy player over tasks, and only stretches are put in order.
    """
    a = actions(spark, base_dir, ["log_id", "uin", "event_time", "amount"]).where(F.col("uin").isNotNull())
    stretches = a.groupBy("uin", bucket_start("event_time", gap_s).alias("stretch")).agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("amount"), F.lit(0).cast("long")).alias("amount_sum"))
    in_order = Window.partitionBy("uin").orderBy("stretch")
    idle = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(in_order))
    stretches = stretches.withColumn("starts", F.when(idle < gap_s * 1_000_000, 0).otherwise(1))
    sessions = stretches.withColumn("session", F.sum("starts").over(in_order)).groupBy("uin", "session").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.sum("events").alias("events"), F.sum("amount_sum").alias("amount_sum"))
    return sessions.drop("session")


PLAYER_SESSIONS_SQL = f"""
WITH a AS (SELECT log_id, uin, event_time, amount FROM {ACTIONS} WHERE uin IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY uin ORDER BY event_time, log_id) IS NULL
                       OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY uin ORDER BY event_time, log_id))
                          >= 1800000000 THEN 1 ELSE 0 END AS new_s FROM a),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY uin ORDER BY event_time, log_id) AS sid FROM g)
SELECT uin, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS events,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount_sum FROM s GROUP BY uin, sid
"""


def salted_window_sums(spark: SparkSession, base_dir: str, buckets: int = 16) -> DataFrame:
    """Purchase totals per game and 30 s window, pre-aggregated per hashed salt so a hot game splits."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "amount"]).where(F.col("amount").isNotNull())
    a = a.withColumn("window_start", bucket_start("event_time", 30))
    out = salted_sum(a, ["game_id", "window_start"], {"amount_sum": F.col("amount")}, F.col("log_id"), buckets,
                     rows_col="purchases")
    return out.select("game_id", "window_start", "purchases", F.col("amount_sum").cast("long").alias("amount_sum"))


SALTED_WINDOW_SUMS_SQL = f"""
SELECT game_id, make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 30000000) AS window_start,
       count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {ACTIONS} WHERE amount IS NOT NULL GROUP BY 1, 2
"""


def late_window_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action counts per game and 3 s window from on-time and late rows, as the late-data watermark keeps them."""
    return late_window_counts(late_data_routing(spark, base_dir))


LATE_WINDOW_ACTION_COUNTS_SQL = f"""
WITH r AS ({LATE_DATA_ROUTING_SQL})
SELECT game_id, window_start, count(*) AS events FROM r WHERE status <> 'dropped' GROUP BY 1, 2
"""


def dropped_late_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output of the late-data watermark: actions that arrived after their window was closed."""
    return dropped_rows(late_data_routing(spark, base_dir)).select("log_id", "game_id", "window_start")


DROPPED_LATE_ACTIONS_SQL = f"""
WITH r AS ({LATE_DATA_ROUTING_SQL})
SELECT log_id, game_id, window_start FROM r WHERE status = 'dropped'
"""


def daily_game_purchase_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and amount per game and local (UTC+8) day, as tumbling one-day windows offset to local midnight."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "action", "amount"])
    p = a.where((F.lower(F.btrim("action", F.lit(" \t\n\r\f\u000b"))) == "purchase") & F.col("amount").isNotNull())
    # a one-day window starting at 16:00 UTC is the UTC+8 calendar day
    g = p.groupBy("game_id", F.window("event_time", "1 day", "1 day", "16 hours")).agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_sum"))
    return g.select("game_id", F.col("window.start").alias("day_start"), "purchases", "amount_sum")


DAILY_GAME_PURCHASE_TOTALS_SQL = f"""
SELECT game_id, make_timestamp((epoch_us(event_time) + 28800000000) // 86400000000 * 86400000000 - 28800000000)
         AS day_start, count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS amount_sum
FROM {ACTIONS}
WHERE lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'purchase'
  AND amount IS NOT NULL
GROUP BY 1, 2
"""
