"""Penalty and complaint feeds: merged shape, JSON messages and complaint rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import blank_to_null, not_blank
from eventide.operators.joins import interval_join
from eventide.operators.reshape import union_feeds
from eventide.operators.running import first_seen, running
from eventide.plans.joins import complaints, penalties
from eventide.plans.sqlparts import blank
from eventide.sources.tables import read_table

RATE_KEY = ["game_id", "policy_id", "source"]
COMPLAINT_WINDOW = 86400


def penalty_complaint_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalties and complaints mapped onto one event shape and merged (copies kept)."""
    p = read_table(spark, base_dir, "penalty_log").select(
        F.lit("penalty").alias("kind"), "game_id", "user_id", "ts", F.col("policy_id").alias("detail"))
    c = read_table(spark, base_dir, "complaint_log").select(
        F.lit("complaint").alias("kind"), "game_id", "user_id", "ts", F.col("path").alias("detail"))
    return union_feeds(p, c)


PENALTY_COMPLAINT_UNION_SQL = """
SELECT 'penalty' AS kind, game_id, user_id, ts, policy_id AS detail FROM penalty_log
UNION ALL SELECT 'complaint', game_id, user_id, ts, path FROM complaint_log
"""


def penalty_json_envelope(spark: SparkSession, base_dir: str, app_id: str = "risk_feed") -> DataFrame:
    """Complete penalty records as nested JSON messages: constant header, typed content, id from key columns."""
    p = read_table(spark, base_dir, "penalty_log")
    ok = (not_blank("game_id") & not_blank("policy_id") & not_blank("source") & not_blank("user_id")
          & F.col("policy_id").rlike(r"^[+-]?[0-9]+\z") & F.col("policy_id").try_cast("bigint").isNotNull())
    p = p.where(ok)
    msg_id = F.concat(F.lit("cache_count_"), "game_id", F.lit("_"), "source", F.lit("_"), "policy_id")
    content = F.struct(msg_id.alias("uuid"), F.col("ts").alias("timestamp"), F.col("game_id").alias("game_id"),
                       F.col("source").alias("punish_src"), F.col("policy_id").try_cast("bigint").alias("policy_id"),
                       blank_to_null("open_id").alias("open_id"), F.col("user_id").alias("user_id"))
    value = F.to_json(F.struct(F.struct(F.lit(app_id).alias("app_id")).alias("comm"), content.alias("content")),
                      {"ignoreNullFields": "false"})
    return p.select(msg_id.alias("msg_id"), value.alias("value"))


def penalty_complaint_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, policy and source: distinct penalised players, those who complained within a day, and the ratio."""
    p = penalties(spark, base_dir).select(*RATE_KEY, "user_id", "ts")
    c = complaints(spark, base_dir).select("game_id", "user_id", F.col("ts").alias("c_ts"))
    punished = p.groupBy(*RATE_KEY).agg(F.count_distinct("user_id").alias("punished_users"))
    j = interval_join(c, p, ["game_id", "user_id"], F.col("c_ts"), F.col("ts"), 0, COMPLAINT_WINDOW)
    matched = j.select(p["game_id"], p["policy_id"], p["source"], p["user_id"]).distinct()
    complained = matched.groupBy(*RATE_KEY).agg(F.count(F.lit(1)).alias("complained_users"))
    out = punished.join(complained, RATE_KEY, "left").fillna(0, ["complained_users"])
    return out.select(*RATE_KEY, "punished_users", "complained_users",
                      (F.col("complained_users") / F.col("punished_users")).alias("complaint_rate"))


PENALTY_COMPLAINT_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT game_id, policy_id, source, user_id, ts FROM penalty_log WHERE NOT {blank('user_id')}),
c AS (SELECT DISTINCT game_id, user_id, ts FROM complaint_log),
m AS (SELECT DISTINCT p.game_id, p.policy_id, p.source, p.user_id FROM p JOIN c
      ON c.game_id = p.game_id AND c.user_id = p.user_id AND c.ts BETWEEN p.ts AND p.ts + 86400),
u AS (SELECT game_id, policy_id, source, count(DISTINCT user_id) AS punished_users FROM p GROUP BY 1, 2, 3),
k AS (SELECT game_id, policy_id, source, count(*) AS complained_users FROM m GROUP BY 1, 2, 3)
SELECT u.game_id, u.policy_id, u.source, u.punished_users, coalesce(k.complained_users, 0) AS complained_users,
       coalesce(k.complained_users, 0) / u.punished_users AS complaint_rate
FROM u LEFT JOIN k USING (game_id, policy_id, source)
"""


def penalty_complaint_running_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running complaint rate per game, policy and source.

    One row per penalty and per complaint that follows a penalty of the same
    player and game within a day (attributed to that penalty's policy and
    source), in time order: distinct penalised players so far, distinct
    complaining players so far, and their ratio.
    """
    p = penalties(spark, base_dir).select(*RATE_KEY, "user_id", "ts")
    c = complaints(spark, base_dir).select("game_id", "user_id", F.col("ts").alias("c_ts"))
    j = interval_join(c, p, ["game_id", "user_id"], F.col("c_ts"), F.col("ts"), 0, COMPLAINT_WINDOW)
    matched = j.select(p["game_id"], p["policy_id"], p["source"], p["user_id"], F.col("c_ts").alias("ts"),
                       F.lit("complaint").alias("kind")).distinct()
    # identical events (same player, key, time and kind) are one event: the counts are of distinct players
    events = p.select(*RATE_KEY, "user_id", "ts", F.lit("penalty").alias("kind")).unionByName(matched).distinct()
    order = ["ts", "kind", "user_id"]
    events = first_seen(events.withColumn("_pu", F.when(F.col("kind") == "penalty", F.col("user_id"))),
                        RATE_KEY, F.col("_pu"), order, "_fp")
    events = first_seen(events.withColumn("_cu", F.when(F.col("kind") == "complaint", F.col("user_id"))),
                        RATE_KEY, F.col("_cu"), order, "_fc")
    r = running(events, RATE_KEY, order, {"punished_users": ("sum", F.col("_fp").cast("long")),
                                          "complained_users": ("sum", F.col("_fc").cast("long"))},
                slice_by=F.floor(F.col("ts") / F.lit(86400)))
    return r.select(*RATE_KEY, "ts", "kind", "user_id", "punished_users", "complained_users",
                    F.try_divide(F.col("complained_users"), F.col("punished_users")).alias("complaint_rate"))


PENALTY_JSON_ENVELOPE_SQL = f"""
WITH p AS (SELECT *, 'cache_count_' || game_id || '_' || source || '_' || policy_id AS msg_id FROM penalty_log
           WHERE NOT {blank('game_id')} AND NOT {blank('policy_id')} AND NOT {blank('source')} AND NOT {blank('user_id')}
             AND regexp_full_match(policy_id, '[+-]?[0-9]+') AND TRY_CAST(policy_id AS BIGINT) IS NOT NULL)
SELECT msg_id, '{{"comm":{{"app_id":"risk_feed"}},"content":{{"uuid":' || to_json(msg_id) || ',"timestamp":' || to_json(ts)
  || ',"game_id":' || to_json(game_id) || ',"punish_src":' || to_json(source) || ',"policy_id":'
  || to_json(CAST(policy_id AS BIGINT)) || ',"open_id":'
  || coalesce(to_json(CASE WHEN NOT {blank('open_id')} THEN open_id END), 'null') || ',"user_id":' || to_json(user_id)
  || '}}}}' AS value
FROM p
"""
