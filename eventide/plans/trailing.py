"""Trailing-window statistics: each row sees the rows of its key that are still alive at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import blank_to_null
from eventide.operators.trailing import live_intervals, trailing_count, trailing_distinct
from eventide.plans.joins import PEN_SQL, penalties
from eventide.plans.sqlparts import ACTIONS, blank
from eventide.sources.tables import actions


def trailing_count_1h(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the number of its game's actions in the trailing hour (itself included)."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time"])
    return trailing_count(a, ["game_id"], "event_time", "log_id", 3600, "cnt", slice_seconds=60).select("log_id", "game_id", "cnt")


TRAILING_COUNT_1H_SQL = f"""
WITH a AS (SELECT log_id, game_id, event_time FROM {ACTIONS})
SELECT x.log_id, x.game_id, count(*) AS cnt FROM a x JOIN a y ON x.game_id = y.game_id
 AND y.event_time > x.event_time - INTERVAL 3600 SECOND AND (y.event_time, y.log_id) <= (x.event_time, x.log_id)
GROUP BY x.log_id, x.game_id
"""


def trailing_distinct_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action of a known player with the distinct IPs the player used in the trailing day."""
    a = actions(spark, base_dir, ["log_id", "uin", "event_time", "client_ip"]).where(F.col("uin").isNotNull())
    out = trailing_distinct(a, ["uin"], blank_to_null("client_ip"), "event_time", "log_id", 86400, "ip_cnt",
                            slice_seconds=3600)
    return out.select("log_id", "uin", "ip_cnt")


TRAILING_DISTINCT_IPS_SQL = f"""
WITH a AS (SELECT log_id, uin, event_time, CASE WHEN NOT {blank('client_ip')} THEN client_ip END AS ip
           FROM {ACTIONS} WHERE uin IS NOT NULL)
SELECT x.log_id, x.uin, count(DISTINCT y.ip) AS ip_cnt FROM a x JOIN a y ON x.uin = y.uin
 AND y.event_time > x.event_time - INTERVAL 86400 SECOND AND (y.event_time, y.log_id) <= (x.event_time, x.log_id)
GROUP BY x.log_id, x.uin
"""


def live_penalty_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """At each penalty: penalties of that player and game in force (own lifetimes), and their distinct policies."""
    p = penalties(spark, base_dir)
    out = live_intervals(p, ["game_id", "user_id"], "ts", "duration_s", "policy_id", "live_cnt", "live_policies")
    return out.select("game_id", "user_id", "ts", "policy_id", "source", "duration_s", "live_cnt", "live_policies")


LIVE_PENALTY_COUNT_SQL = f"""
WITH p AS {PEN_SQL}
SELECT x.game_id, x.user_id, x.ts, x.policy_id, x.source, x.duration_s, count(*) AS live_cnt,
       count(DISTINCT y.policy_id) AS live_policies
FROM p x JOIN p y ON x.game_id = y.game_id AND x.user_id = y.user_id AND y.ts <= x.ts
 AND (y.duration_s IS NULL OR x.ts < y.ts + y.duration_s)
GROUP BY x.game_id, x.user_id, x.ts, x.policy_id, x.source, x.duration_s, x.open_id
"""
