"""What players do over days: return visits, players online, play under a penalty, and scores too good to be true."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import bucket_start, local_day, norm_action, not_blank
from eventide.operators.joins import asof_latest
from eventide.operators.running import minute_slice, running
from eventide.plans.sqlparts import ACTIONS, blank, local_day as sql_local_day, norm
from eventide.sources.tables import actions, read_table, unique_rows

RETURN_DAYS = (1, 3, 7)
ONLINE_SECONDS = 1800
DAY_SECONDS = 86400
#: Local midnight in seconds after UTC midnight.
MIDNIGHT = 16 * 3600


def player_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game and first day of play, the new players and how many played again one, three and seven days later."""
    a = actions(spark, base_dir, ["game_id", "uin", "event_time"], dedup=False).where("uin is not null")
    days = a.select("game_id", "uin", local_day("event_time").alias("day")).distinct()
    days = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("game_id", "uin")))
    after = F.date_diff("day", "cohort_day")
    return days.groupBy("game_id", "cohort_day").agg(
        F.count_if(after == 0).alias("players"), *(F.count_if(after == n).alias(f"day_{n}") for n in RETURN_DAYS))


PLAYER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT game_id, uin, {sql_local_day('event_time')} AS day FROM action_log WHERE uin IS NOT NULL),
c AS (SELECT *, min(day) OVER (PARTITION BY game_id, uin) AS cohort_day FROM d)
SELECT game_id, cohort_day, count(DISTINCT uin) AS players, count(*) FILTER (day - cohort_day = 1) AS day_1,
       count(*) FILTER (day - cohort_day = 3) AS day_3, count(*) FILTER (day - cohort_day = 7) AS day_7
FROM c GROUP BY 1, 2
"""


def peak_players_online(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game and local day, the most players online at one moment, and the first such moment.

    A player is online from each action until half an hour later, the next action or midnight; after a logout not at all.
    Each such stretch adds one player at its start and takes one away at its end, so nothing pairs players or moments.
    """
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time", "action"]).where("uin is not null")
    line = Window.partitionBy("game_id", "uin").orderBy("event_time", "log_id")
    end = F.least(F.col("event_time") + F.expr(f"interval {ONLINE_SECONDS} seconds"), F.lead("event_time").over(line))
    online = a.withColumn("end", end).where((norm_action("action") != "logout") & (F.col("end") > F.col("event_time")))
    midnight = bucket_start("end", DAY_SECONDS, MIDNIGHT)
    cut = F.when((midnight > F.col("event_time")) & (midnight < F.col("end")), F.array(midnight, midnight))
    moments = F.concat(F.array("event_time"), F.coalesce(cut, F.array().cast("array<timestamp>")), F.array("end"))
    changes = online.select("game_id", F.posexplode(moments).alias("n", "at")).groupBy("game_id", "at").agg(
        F.sum(F.when(F.col("n") % 2 == 0, 1).otherwise(-1)).alias("change"))
    level = running(changes, ["game_id"], ["at"], {"online": ("sum", F.col("change"))}, slice_by=minute_slice("at", 60))
    peak = level.where("online > 0").groupBy("game_id", local_day("at").alias("day")).agg(
        F.max(F.struct("online", (-F.unix_micros("at")).alias("before"))).alias("peak"))
    return peak.select("game_id", "day", F.col("peak.online").alias("peak"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


PEAK_PLAYERS_ONLINE_SQL = f"""
WITH a AS (SELECT game_id, uin, event_time AT TIME ZONE 'UTC' AS t, {norm('action')} = 'logout' AS gone,
             lead(event_time AT TIME ZONE 'UTC') OVER (PARTITION BY game_id, uin ORDER BY event_time, log_id) AS nxt
           FROM {ACTIONS} WHERE uin IS NOT NULL),
i AS (SELECT game_id, uin, t, least(t + INTERVAL {ONLINE_SECONDS} SECOND, nxt) AS e FROM a WHERE NOT gone),
m AS (SELECT game_id, t AS tm FROM i WHERE e > t UNION SELECT game_id, date_trunc('day', e + INTERVAL 8 HOUR) - INTERVAL 8 HOUR
      FROM i WHERE date_trunc('day', e + INTERVAL 8 HOUR) - INTERVAL 8 HOUR > t AND date_trunc('day', e + INTERVAL 8 HOUR) - INTERVAL 8 HOUR < e),
s AS (SELECT game_id, t AS tm, 1 AS c FROM i WHERE e > t UNION ALL SELECT game_id, e, -1 FROM i WHERE e > t
      UNION ALL SELECT game_id, tm, 0 FROM m),
l AS (SELECT game_id, tm, sum(sum(c)) OVER (PARTITION BY game_id ORDER BY tm) AS online FROM s GROUP BY game_id, tm)
SELECT game_id, CAST(tm + INTERVAL 8 HOUR AS DATE) AS day, CAST(max(online) AS BIGINT) AS peak, arg_min(tm, (-online, tm)) AS peak_at
FROM l WHERE online > 0 GROUP BY 1, 2
"""


def penalty_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unbroken penalty period of a player in a game, what the player still did there.

    Periods of one player never overlap, so an action belongs to the latest one that began before it, or to none.
    """
    p = unique_rows(read_table(spark, base_dir, "penalty_log")).where(not_blank("user_id") & (F.col("duration_s").isNull() | (F.col("duration_s") > 0)))
    player = F.to_json(F.array("game_id", "user_id"))
    forever = F.lit(2**62)
    p = p.select("game_id", "user_id", player.alias("player"), F.col("ts").alias("start_ts"), F.coalesce(F.col("ts") + F.col("duration_s"), forever).alias("end"))
    line = Window.partitionBy("game_id", "user_id").orderBy("start_ts", "end")
    before = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("fresh", F.when(F.col("start_ts") <= before, 0).otherwise(1)).withColumn("period", F.sum("fresh").over(line))
    periods = p.groupBy("game_id", "user_id", "player", "period").agg(
        F.min("start_ts").alias("start_ts"), F.max("end").alias("end"), F.count("*").alias("penalties")).drop("period")
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time"]).where("uin is not null")
    a = a.select("log_id", F.to_json(F.array("game_id", F.col("uin").cast("string"))).alias("player"), "event_time")
    versions = periods.select("player", F.timestamp_seconds("start_ts").alias("since"), "start_ts", "end")
    played = asof_latest(a, versions, "player", "event_time", "since", ["start_ts", "end"]).where(F.unix_seconds("event_time") < F.col("end"))
    counts = played.groupBy("player", "start_ts").agg(F.count("*").alias("actions"), F.max("event_time").alias("last_action_time"))
    return periods.join(counts, ["player", "start_ts"], "left").select(
        "game_id", "user_id", "start_ts", F.when(F.col("end") < forever, F.col("end")).alias("end_ts"), "penalties",
        F.coalesce("actions", F.lit(0).cast("long")).alias("actions"), "last_action_time")


PENALTY_BREACHES_SQL = f"""
WITH p AS (SELECT game_id, user_id, ts, coalesce(ts + duration_s, 4611686018427387904) AS e FROM (SELECT DISTINCT * FROM penalty_log)
           WHERE NOT {blank('user_id')} AND (duration_s IS NULL OR duration_s > 0)),
b AS (SELECT *, max(e) OVER (PARTITION BY game_id, user_id ORDER BY ts, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM p),
g AS (SELECT *, sum(CASE WHEN ts <= prev THEN 0 ELSE 1 END) OVER (PARTITION BY game_id, user_id ORDER BY ts, e ROWS UNBOUNDED PRECEDING) AS k FROM b),
q AS (SELECT game_id, user_id, min(ts) AS start_ts, max(e) AS e, count(*) AS penalties FROM g GROUP BY game_id, user_id, k)
SELECT q.game_id, q.user_id, start_ts, CASE WHEN e < 4611686018427387904 THEN e END AS end_ts, any_value(penalties) AS penalties,
       count(a.log_id) AS actions, max(a.event_time) AS last_action_time
FROM q LEFT JOIN {ACTIONS} a ON a.game_id = q.game_id AND CAST(a.uin AS VARCHAR) = q.user_id
  AND epoch_us(a.event_time) >= start_ts * 1000000 AND epoch_us(a.event_time) / 1000000 < e
GROUP BY q.game_id, q.user_id, start_ts, e
"""


def suspicious_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battle results far above what is usual for their game and policy: three quartile ranges over the upper quartile.

    Quartiles are exact, from the number of results per score, so no group's results are sorted in one place.
    """
    b = actions(spark, base_dir, ["log_id", "game_id", "policy_id", "uin", "action", "score"])
    b = b.where((norm_action("action") == "battle_end") & F.col("score").isNotNull()).drop("action")
    group = ["game_id", "policy_id"]
    counts = b.groupBy(*group, "score").agg(F.count("*").alias("n"))
    every = Window.partitionBy(*group)
    ranked = counts.withColumn("upto", F.sum("n").over(every.orderBy("score"))).withColumn("total", F.sum("n").over(every))
    quartiles = ranked.groupBy(*group).agg(*(
        F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("score"))).alias(f"q{k}") for k in (1, 3)))
    quartiles = quartiles.withColumnsRenamed({"game_id": "_g", "policy_id": "_p"})
    same = F.col("game_id").eqNullSafe(F.col("_g")) & F.col("policy_id").eqNullSafe(F.col("_p"))
    return b.join(quartiles, same).where("score > q3 + 3 * (q3 - q1)").select("log_id", *group, "uin", "score", "q1", "q3")


SUSPICIOUS_SCORES_SQL = f"""
WITH b AS (SELECT * FROM {ACTIONS} WHERE {norm('action')} = 'battle_end' AND score IS NOT NULL),
q AS (SELECT game_id, policy_id, quantile_disc(score, 0.25) AS q1, quantile_disc(score, 0.75) AS q3 FROM b GROUP BY 1, 2)
SELECT log_id, b.game_id, b.policy_id, uin, score, q1, q3 FROM b
JOIN q ON q.game_id = b.game_id AND q.policy_id IS NOT DISTINCT FROM b.policy_id WHERE score > q3 + 3 * (q3 - q1)
"""
