"""Per-event running statistics over the action log.

Each job emits every input row once, with statistics over the rows of its key
up to and including it in ``(event_time, log_id)`` order. Hot keys (one game
holds about a tenth of the log) are handled by the two-level plans of
``eventide.operators.running``: work is spread over (key, minute) slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import blank_to_null, local_day, norm_action, not_blank
from eventide.operators.running import first_seen, minute_slice, running, running_union
from eventide.plans.aggregates import BATTLE_ROWS_SQL, battles
from eventide.plans.sqlparts import ACTIONS, blank, local_day as sql_local_day
from eventide.sources.tables import actions

ORDER = ["event_time", "log_id"]


def policy_running_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running row count and score / amount sums per game, policy and local day."""
    return running_counts(actions(spark, base_dir, ["log_id", "game_id", "policy_id", "event_time", "score", "amount"], dedup=False))


def running_counts(rows: DataFrame) -> DataFrame:
    """The running counts of given action rows, copies among them counted once."""
    a = rows.withColumn("day", local_day("event_time"))
    out = running(a, ["game_id", "policy_id", "day"], ORDER, {
        "row_cnt": ("count", F.lit(1)),
        "score_sum": ("sum", F.col("score")),
        "amount_sum": ("sum", F.col("amount")),
    }, slice_by=minute_slice("event_time"), drop_copies=True)
    return out.select("log_id", "game_id", "policy_id", "day", "row_cnt",
                      F.col("score_sum").cast("long").alias("score_sum"),
                      F.col("amount_sum").cast("long").alias("amount_sum"))


POLICY_RUNNING_COUNTS_SQL = f"""
WITH a AS (SELECT *, {sql_local_day('event_time')} AS day FROM {ACTIONS})
SELECT log_id, game_id, policy_id, day,
  count(*) OVER w AS row_cnt,
  CAST(coalesce(sum(score) OVER w, 0) AS BIGINT) AS score_sum,
  CAST(coalesce(sum(amount) OVER w, 0) AS BIGINT) AS amount_sum
FROM a
WINDOW w AS (PARTITION BY game_id, policy_id, day ORDER BY event_time, log_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _distinct_running(a: DataFrame, keys: list[str], values: dict[str, "F.Column"]) -> DataFrame:
    flags = {}
    for name, value in values.items():
        a = first_seen(a, keys, value, ORDER, f"_f_{name}")
        flags[name] = ("sum", F.col(f"_f_{name}").cast("long"))
    return running(a, keys, ORDER, flags, slice_by=minute_slice("event_time"), drop_copies=True)


def game_running_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running exact distinct players, IPs and devices per game and local day (blanks not counted)."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin", "client_ip", "device_id"], dedup=False)
    a = a.withColumn("day", local_day("event_time"))
    out = _distinct_running(a, ["game_id", "day"], {
        "uin_cnt": F.col("uin"),
        "ip_cnt": blank_to_null("client_ip"),
        "device_cnt": blank_to_null("device_id"),
    })
    return out.select("log_id", "game_id", "day", "uin_cnt", "ip_cnt", "device_cnt")


def _sql_first_seen_sum(value: str, keys: str) -> str:
    return (f"sum(CASE WHEN {value} IS NOT NULL AND row_number() OVER (PARTITION BY {keys}, {value} "
            f"ORDER BY event_time, log_id) = 1 THEN 1 ELSE 0 END)")


GAME_RUNNING_DISTINCT_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, {sql_local_day('event_time')} AS day, uin,
                  CASE WHEN NOT {blank('client_ip')} THEN client_ip END AS ip,
                  CASE WHEN NOT {blank('device_id')} THEN device_id END AS dev FROM {ACTIONS}),
f AS (SELECT *,
  CASE WHEN uin IS NOT NULL AND row_number() OVER (PARTITION BY game_id, day, uin ORDER BY event_time, log_id) = 1
       THEN 1 ELSE 0 END AS fu,
  CASE WHEN ip IS NOT NULL AND row_number() OVER (PARTITION BY game_id, day, ip ORDER BY event_time, log_id) = 1
       THEN 1 ELSE 0 END AS fi,
  CASE WHEN dev IS NOT NULL AND row_number() OVER (PARTITION BY game_id, day, dev ORDER BY event_time, log_id) = 1
       THEN 1 ELSE 0 END AS fd
  FROM a)
SELECT log_id, game_id, day,
  CAST(sum(fu) OVER w AS BIGINT) AS uin_cnt, CAST(sum(fi) OVER w AS BIGINT) AS ip_cnt,
  CAST(sum(fd) OVER w AS BIGINT) AS device_cnt
FROM f WINDOW w AS (PARTITION BY game_id, day ORDER BY event_time, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def game_running_distinct_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Running distinct estimates with fixed-size HLL sketches per key, in two levels over minute slices."""
    from eventide.operators.running import running_sketch_estimates
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin", "client_ip", "device_id"])
    a = a.withColumn("day", local_day("event_time"))
    out = running_sketch_estimates(a, ["game_id", "day"], ORDER, {
        "uin_est": F.col("uin"), "ip_est": blank_to_null("client_ip"), "device_est": blank_to_null("device_id")},
        lg_k=lg_k, slice_by=minute_slice("event_time", 10))
    return out.select("log_id", "game_id", "day", "uin_est", "ip_est", "device_est")


def hot_game_running_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct account aliases per game and local day, spread over minute slices."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "open_id"], dedup=False)
    a = a.withColumn("day", local_day("event_time"))
    out = _distinct_running(a, ["game_id", "day"], {"open_id_cnt": blank_to_null("open_id")})
    return out.select("log_id", "game_id", "day", "open_id_cnt")


HOT_GAME_RUNNING_DISTINCT_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, {sql_local_day('event_time')} AS day,
                  CASE WHEN NOT {blank('open_id')} THEN open_id END AS o FROM {ACTIONS}),
f AS (SELECT *, CASE WHEN o IS NOT NULL AND row_number() OVER (PARTITION BY game_id, day, o
                     ORDER BY event_time, log_id) = 1 THEN 1 ELSE 0 END AS fo FROM a)
SELECT log_id, game_id, day, CAST(sum(fo) OVER (PARTITION BY game_id, day ORDER BY event_time, log_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS open_id_cnt FROM f
"""


def cohort_running_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct players per game and day, and how many had a channel or device at first sight."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin", "channel", "device_id"], dedup=False)
    a = a.withColumn("day", local_day("event_time"))
    a = first_seen(a, ["game_id", "day"], F.col("uin"), ORDER, "_first")
    out = running(a, ["game_id", "day"], ORDER, {
        "users": ("sum", F.col("_first").cast("long")),
        "with_channel": ("sum", (F.col("_first") & not_blank("channel")).cast("long")),
        "with_device": ("sum", (F.col("_first") & not_blank("device_id")).cast("long")),
    }, slice_by=minute_slice("event_time"), drop_copies=True)
    return out.select("log_id", "game_id", "day", "users", "with_channel", "with_device")


COHORT_RUNNING_DISTINCT_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time, {sql_local_day('event_time')} AS day, uin, channel, device_id
           FROM {ACTIONS}),
f AS (SELECT *, (uin IS NOT NULL AND row_number() OVER (PARTITION BY game_id, day, uin
                 ORDER BY event_time, log_id) = 1) AS fu FROM a)
SELECT log_id, game_id, day,
  CAST(sum(CASE WHEN fu THEN 1 ELSE 0 END) OVER w AS BIGINT) AS users,
  CAST(sum(CASE WHEN fu AND NOT {blank('channel')} THEN 1 ELSE 0 END) OVER w AS BIGINT) AS with_channel,
  CAST(sum(CASE WHEN fu AND NOT {blank('device_id')} THEN 1 ELSE 0 END) OVER w AS BIGINT) AS with_device
FROM f WINDOW w AS (PARTITION BY game_id, day ORDER BY event_time, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_max_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest battle score so far per game and policy (never expires)."""
    b = battles(spark, base_dir, ["game_id", "policy_id", "event_time"], dedup=False)
    out = running(b, ["game_id", "policy_id"], ORDER, {"max_score": ("max", F.col("score"))},
                  slice_by=minute_slice("event_time", 60), drop_copies=True)
    return out.select("log_id", "game_id", "policy_id", "event_time", "max_score")


RUNNING_MAX_SCORE_SQL = f"""
SELECT log_id, game_id, policy_id, event_time,
  max(score) OVER (PARTITION BY game_id, policy_id ORDER BY event_time, log_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_score
FROM {BATTLE_ROWS_SQL}
"""


def running_best_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row holding the best score so far per game and policy; ties keep the earliest row."""
    b = battles(spark, base_dir, ["game_id", "policy_id", "event_time", "uin"], dedup=False)
    best = F.struct(F.col("score").alias("s"), (-F.unix_micros("event_time")).alias("t"),
                    (-F.col("log_id")).alias("l"), F.col("log_id").alias("id"), F.col("uin").alias("u"))
    out = running(b, ["game_id", "policy_id"], ORDER, {"best": ("max", best)},
                  slice_by=minute_slice("event_time", 60), drop_copies=True)
    return out.select("log_id", "game_id", "policy_id", F.col("best.id").alias("best_log_id"),
                      F.col("best.u").alias("best_uin"), F.col("best.s").alias("best_score"))


RUNNING_BEST_ROW_SQL = f"""
WITH b AS {BATTLE_ROWS_SQL},
m AS (SELECT *, arg_max(struct_pack(id := log_id, u := uin, s := score),
                        struct_pack(s := score, t := -epoch_us(event_time), l := -log_id))
        OVER (PARTITION BY game_id, policy_id ORDER BY event_time, log_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM b)
SELECT log_id, game_id, policy_id, best.id AS best_log_id, best.u AS best_uin, best.s AS best_score FROM m
"""


def running_content(df: DataFrame, keys: list[str], value, sep: str, order=ORDER) -> DataFrame:
    """Sorted distinct values of the key's rows so far, joined with ``sep`` ('' when none)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.array_join(F.array_sort(F.collect_set(value).over(w)), sep)


def anchored_action_content(spark: SparkSession, base_dir: str, ttl: int = 3600) -> DataFrame:
    """Per player and game in anchored one-hour periods: running row count and sorted set of actions so far."""
    from eventide.operators.periods import anchored_periods
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time", "action"], dedup=False)
    p = anchored_periods(a.where(F.col("uin").isNotNull()), ["game_id", "uin"], "event_time", ttl, drop_copies=True)
    keys = ["game_id", "uin", "period_start"]
    w = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return p.select("log_id", "game_id", "uin", "period_start", F.count(F.lit(1)).over(w).alias("row_cnt"),
                    running_content(p, keys, norm_action("action"), ",").alias("actions"))


def _anchored_sql(keys: str, ts: str, ttl: int, where: str) -> str:
    return f"""
WITH RECURSIVE a AS (SELECT * FROM {ACTIONS} WHERE {where}),
f AS (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {ts}, log_id) AS rn FROM a),
r AS (SELECT {keys}, rn, {ts} AS anchor FROM f WHERE rn = 1
      UNION ALL
      SELECT f.{keys.replace(', ', ', f.')}, f.rn,
             CASE WHEN f.{ts} >= r.anchor + INTERVAL {ttl} SECOND THEN f.{ts} ELSE r.anchor END
      FROM r JOIN f ON {' AND '.join(f'f.{k} = r.{k}' for k in keys.split(', '))} AND f.rn = r.rn + 1),
p AS (SELECT f.*, r.anchor AS period_start FROM f JOIN r USING ({keys}, rn))
"""


ANCHORED_ACTION_CONTENT_SQL = _anchored_sql("game_id, uin", "event_time", 3600, "uin IS NOT NULL") + f"""
SELECT log_id, game_id, uin, period_start, count(*) OVER w AS row_cnt,
       array_to_string(list_sort(list_distinct(list(lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12)
       || chr(11)))) OVER w)), ',') AS actions
FROM p WINDOW w AS (PARTITION BY game_id, uin, period_start ORDER BY event_time, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def throttle_anchored_last(spark: SparkSession, base_dir: str, ttl: int = 60) -> DataFrame:
    """Per player and game: the first arrival arms a one-minute timer; the latest arrival by then is emitted."""
    from eventide.operators.periods import anchored_periods
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "recv_time", "action"], dedup=False)
    p = anchored_periods(a.where(F.col("uin").isNotNull()), ["game_id", "uin"], "recv_time", ttl, drop_copies=True,
                         slice_periods=1440)
    g = p.groupBy("game_id", "uin", "period_start").agg(
        F.max_by(F.struct("log_id", "action"), F.struct("recv_time", "log_id")).alias("_l"))
    return g.select("game_id", "uin", "period_start", F.col("_l.log_id").alias("log_id"),
                    F.col("_l.action").alias("action"))


THROTTLE_ANCHORED_LAST_SQL = _anchored_sql("game_id, uin", "recv_time", 60, "uin IS NOT NULL") + """
SELECT game_id, uin, period_start, arg_max(log_id, (recv_time, log_id)) AS log_id,
       arg_max(action, (recv_time, log_id)) AS action FROM p GROUP BY 1, 2, 3
"""


def daily_login_ip_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, game and local day: running login count and the sorted distinct IPs used so far."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time", "action", "client_ip"])
    a = a.where(F.col("uin").isNotNull() & (norm_action("action") == "login")).withColumn("day", local_day("event_time"))
    keys = ["game_id", "uin", "day"]
    w = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return a.select("log_id", "game_id", "uin", "day", F.count(F.lit(1)).over(w).alias("login_cnt"),
                    running_content(a, keys, blank_to_null("client_ip"), "+").alias("ips"))


DAILY_LOGIN_IP_CONTENT_SQL = f"""
WITH a AS (SELECT *, {sql_local_day('event_time')} AS day FROM {ACTIONS}
           WHERE uin IS NOT NULL AND lower(trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) = 'login')
SELECT log_id, game_id, uin, day, count(*) OVER w AS login_cnt,
  array_to_string(list_sort(list_distinct(list(CASE WHEN NOT {blank('client_ip')} THEN client_ip END) OVER w)), '+') AS ips
FROM a WINDOW w AS (PARTITION BY game_id, uin, day ORDER BY event_time, log_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_tag_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, game and local day: the running union of profile tags and its size."""
    from eventide.functions.columns import strip_ws
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time", "tags"]).where(F.col("uin").isNotNull())
    a = a.withColumn("day", local_day("event_time"))
    toks = F.filter(F.transform(F.split("tags", ",", -1), lambda t: strip_ws(t)), lambda t: t != "")
    a = a.withColumn("_toks", F.coalesce(toks, F.array().cast("array<string>")))
    a = running_union(a, ["game_id", "uin", "day"], ORDER, "_toks", "_tags", slice_by=minute_slice("event_time", 10))
    return a.select("log_id", "game_id", "uin", "day", F.array_join("_tags", ",").alias("tag_set"),
                    F.size("_tags").cast("long").alias("tag_cnt"))


RUNNING_TAG_UNION_SQL = f"""
WITH a AS (SELECT log_id, game_id, uin, event_time, {sql_local_day('event_time')} AS day,
                  coalesce(list_filter(list_transform(string_split(tags, ','),
                           lambda t: trim(t, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))),
                           lambda t: t <> ''), []) AS toks
           FROM {ACTIONS} WHERE uin IS NOT NULL),
x AS (SELECT log_id, game_id, uin, day,
        list_sort(list_distinct(flatten(list(toks) OVER (PARTITION BY game_id, uin, day ORDER BY event_time, log_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))) AS s FROM a)
SELECT log_id, game_id, uin, day, array_to_string(s, ',') AS tag_set, CAST(len(s) AS BIGINT) AS tag_cnt FROM x
"""


def recent_distinct_ips(spark: SparkSession, base_dir: str, capacity: int = 6) -> DataFrame:
    """After each action of a known player, the player's last ``capacity`` distinct IPs, oldest first."""
    from eventide.operators.scan import recent_distinct
    a = actions(spark, base_dir, ["log_id", "uin", "event_time", "client_ip"]).where(F.col("uin").isNotNull())
    a = a.withColumn("ip", blank_to_null("client_ip"))
    out = recent_distinct(a, ["uin"], ORDER, "ip", capacity, "ips", ["log_id"])
    return out.select("log_id", "uin", "ips")


def rows_frame_avg_score(spark: SparkSession, base_dir: str, preceding: int = 9, bucket_rows: int = 100_000
                         ) -> DataFrame:
    """Count, sum and average of scores over each battle and the ``preceding`` battles before it, per game and policy."""
    from eventide.operators.running import rows_frame
    b = battles(spark, base_dir, ["game_id", "policy_id", "event_time"])
    out = rows_frame(b, ["game_id", "policy_id"], ORDER,
                     {"frame_cnt": ("count", F.lit(1)), "score_sum": ("sum", F.col("score"))}, preceding,
                     slice_by=minute_slice("event_time", 60), bucket_rows=bucket_rows)
    return out.select("log_id", "game_id", "policy_id", "frame_cnt", "score_sum",
                      (F.col("score_sum").cast("double") / F.col("frame_cnt")).alias("avg_score"))


ROWS_FRAME_AVG_SCORE_SQL = f"""
SELECT log_id, game_id, policy_id, count(*) OVER w AS frame_cnt, CAST(sum(score) OVER w AS BIGINT) AS score_sum,
       CAST(sum(score) OVER w AS DOUBLE) / count(*) OVER w AS avg_score
FROM {BATTLE_ROWS_SQL} WINDOW w AS (PARTITION BY game_id, policy_id ORDER BY event_time, log_id
                               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
