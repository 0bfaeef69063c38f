"""Joins between penalties, complaints, actions, profiles, path patterns and feature cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import bucket_start_epoch, not_blank, strip_ws
from eventide.functions.text import ext_map
from eventide.operators.joins import asof_latest, bounded_broadcast, interval_join, join_hot_split, latest_per_key
from eventide.plans.sqlparts import ACTIONS, WS, blank
from eventide.sources.tables import actions, read_table, unique_rows

PENALTY_TTL = 86400
COMPLAINT_TTL = 3600
KEY = ["game_id", "user_id"]


def penalties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Penalties with copies removed and a known player."""
    p = unique_rows(read_table(spark, base_dir, "penalty_log"))
    return p.where(not_blank("user_id"))


def complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    c = unique_rows(read_table(spark, base_dir, "complaint_log"))
    return c.where(not_blank("user_id"))


PEN_SQL = f"(SELECT DISTINCT * FROM penalty_log WHERE NOT {blank('user_id')})"
COM_SQL = f"(SELECT DISTINCT * FROM complaint_log WHERE NOT {blank('user_id')})"


def _pc(spark, base_dir):
    p = penalties(spark, base_dir).select(*KEY, F.col("ts").alias("penalty_ts"), "policy_id")
    c = complaints(spark, base_dir).select(*KEY, F.col("ts").alias("complaint_ts"), "path")
    return p, c


def _within(c: DataFrame, p: DataFrame, before: int, after: int, how: str) -> DataFrame:
    """Complaints from ``before`` seconds ahead of a penalty of the player to ``after`` seconds past it."""
    return interval_join(c, p, KEY, F.col("complaint_ts"), F.col("penalty_ts"), before, after, how)


def complaint_penalty_cached_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint or penalty paired with every live earlier row of the other feed (same player and game)."""
    p, c = _pc(spark, base_dir)
    j = _within(c, p, COMPLAINT_TTL - 1, PENALTY_TTL - 1, "inner")
    return j.select(c["game_id"], c["user_id"], "complaint_ts", "penalty_ts", "policy_id", "path")


COMPLAINT_PENALTY_CACHED_INNER_SQL = f"""
SELECT c.game_id, c.user_id, c.ts AS complaint_ts, p.ts AS penalty_ts, p.policy_id, c.path
FROM {COM_SQL} c JOIN {PEN_SQL} p ON c.game_id = p.game_id AND c.user_id = p.user_id
 AND ((p.ts <= c.ts AND c.ts < p.ts + 86400) OR (c.ts < p.ts AND p.ts < c.ts + 3600))
"""


def complaint_penalty_cached_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint with the penalties still cached when it arrives, or alone with nulls."""
    p, c = _pc(spark, base_dir)
    j = _within(c, p, 0, PENALTY_TTL - 1, "left")
    return j.select(c["game_id"], c["user_id"], "complaint_ts", "path", "penalty_ts", "policy_id")


COMPLAINT_PENALTY_CACHED_LEFT_SQL = f"""
SELECT c.game_id, c.user_id, c.ts AS complaint_ts, c.path, p.ts AS penalty_ts, p.policy_id
FROM {COM_SQL} c LEFT JOIN {PEN_SQL} p ON c.game_id = p.game_id AND c.user_id = p.user_id
 AND p.ts <= c.ts AND c.ts < p.ts + 86400
"""


def complaint_penalty_cached_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cached pairs plus one padded row per arrival that found no live partner at that moment."""
    p, c = _pc(spark, base_dir)
    pairs = _within(c, p, COMPLAINT_TTL - 1, PENALTY_TTL - 1, "inner").select(
        c["game_id"], c["user_id"], "complaint_ts", "path", "penalty_ts", "policy_id")
    lone_c = _within(c, p, 0, PENALTY_TTL - 1, "left_anti").select(
        "game_id", "user_id", "complaint_ts", "path", F.lit(None).cast("long").alias("penalty_ts"),
        F.lit(None).cast("string").alias("policy_id"))
    lone_p = interval_join(p, c, KEY, F.col("penalty_ts"), F.col("complaint_ts"), -1, COMPLAINT_TTL - 1, "left_anti").select(
        "game_id", "user_id", F.lit(None).cast("long").alias("complaint_ts"), F.lit(None).cast("string").alias("path"),
        "penalty_ts", "policy_id")
    return pairs.unionByName(lone_c).unionByName(lone_p)


COMPLAINT_PENALTY_CACHED_FULL_SQL = f"""
SELECT c.game_id, c.user_id, c.ts AS complaint_ts, c.path, p.ts AS penalty_ts, p.policy_id
FROM {COM_SQL} c JOIN {PEN_SQL} p ON c.game_id = p.game_id AND c.user_id = p.user_id
 AND ((p.ts <= c.ts AND c.ts < p.ts + 86400) OR (c.ts < p.ts AND p.ts < c.ts + 3600))
UNION ALL
SELECT c.game_id, c.user_id, c.ts, c.path, NULL, NULL FROM {COM_SQL} c
WHERE NOT EXISTS (SELECT 1 FROM {PEN_SQL} p WHERE c.game_id = p.game_id AND c.user_id = p.user_id
                  AND p.ts <= c.ts AND c.ts < p.ts + 86400)
UNION ALL
SELECT p.game_id, p.user_id, NULL, NULL, p.ts, p.policy_id FROM {PEN_SQL} p
WHERE NOT EXISTS (SELECT 1 FROM {COM_SQL} c WHERE c.game_id = p.game_id AND c.user_id = p.user_id
                  AND c.ts < p.ts AND p.ts < c.ts + 3600)
"""


def penalty_delayed_left(spark: SparkSession, base_dir: str, delay: int = 3600, complaint_ttl: int = 86400
                         ) -> DataFrame:
    """Each penalty, after waiting ``delay``, joined with the complaints cached by then, or alone."""
    p, c = _pc(spark, base_dir)
    j = interval_join(p, c, KEY, F.col("penalty_ts") + F.lit(delay), F.col("complaint_ts"), 0, complaint_ttl - 1, "left")
    return j.select(p["game_id"], p["user_id"], "penalty_ts", "policy_id", "complaint_ts", "path")


PENALTY_DELAYED_LEFT_SQL = f"""
SELECT p.game_id, p.user_id, p.ts AS penalty_ts, p.policy_id, c.ts AS complaint_ts, c.path
FROM {PEN_SQL} p LEFT JOIN {COM_SQL} c ON c.game_id = p.game_id AND c.user_id = p.user_id
 AND c.ts <= p.ts + 3600 AND p.ts + 3600 < c.ts + 86400
"""


def complaint_penalty_window_left(spark: SparkSession, base_dir: str, size: int = 3600) -> DataFrame:
    """Complaints left-joined to penalties of the same player, game and tumbling window; misses filled with -1."""
    p, c = _pc(spark, base_dir)
    c = c.withColumn("window_start", bucket_start_epoch("complaint_ts", size))
    p = p.withColumn("window_start", bucket_start_epoch("penalty_ts", size))
    j = c.join(p, KEY + ["window_start"], "left")
    return j.select("game_id", "user_id", "window_start", "complaint_ts",
                    F.coalesce("penalty_ts", F.lit(-1).cast("long")).alias("penalty_ts"),
                    F.coalesce("policy_id", F.lit("-1")).alias("policy_id"))


COMPLAINT_PENALTY_WINDOW_LEFT_SQL = f"""
SELECT c.game_id, c.user_id, c.ts - c.ts % 3600 AS window_start, c.ts AS complaint_ts,
       coalesce(p.ts, -1) AS penalty_ts, coalesce(p.policy_id, '-1') AS policy_id
FROM {COM_SQL} c LEFT JOIN {PEN_SQL} p ON c.game_id = p.game_id AND c.user_id = p.user_id
 AND c.ts - c.ts % 3600 = p.ts - p.ts % 3600
"""


def penalty_activity_interval(spark: SparkSession, base_dir: str, before: int = 3600, after: int = 3600
                              ) -> DataFrame:
    """Each penalty paired with the player's actions in the same game within an hour either side."""
    p = penalties(spark, base_dir).select("ts", "game_id", "user_id", "policy_id")
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "event_time"]).where(F.col("uin").isNotNull())
    a = a.withColumn("user_id", F.col("uin").cast("string"))
    j = interval_join(a, p, ["game_id", "user_id"], F.unix_micros("event_time") / F.lit(1_000_000), F.col("ts"),
                      before, after)
    return j.select(p["ts"], p["game_id"], p["user_id"], p["policy_id"], a["log_id"], a["event_time"])


PENALTY_ACTIVITY_INTERVAL_SQL = f"""
SELECT p.ts, p.game_id, p.user_id, p.policy_id, a.log_id, a.event_time
FROM {PEN_SQL} p JOIN {ACTIONS} a ON a.game_id = p.game_id AND CAST(a.uin AS VARCHAR) = p.user_id
 AND epoch_us(a.event_time) BETWEEN (p.ts - 3600) * 1000000 AND (p.ts + 3600) * 1000000
"""


def current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest profile version of each player."""
    prof = read_table(spark, base_dir, "user_profile")
    return latest_per_key(prof, ["uin"], ["updated_at"])


def report_reported_profile(spark: SparkSession, base_dir: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Every report with the current profile of the reported player (left join).

    Reported players are heavily skewed, so players with at least ``hot_rows``
    reports are split over salt buckets (see ``join_hot_split``).
    """
    r = read_table(spark, base_dir, "report_log").select("report_id", "reported_uin")
    prof = current_profiles(spark, base_dir).select(F.col("uin").alias("reported_uin"), "user_name", "level")
    j = join_hot_split(r, prof, "reported_uin", F.col("report_id"), "left", hot_rows=hot_rows)
    return j.select("report_id", "reported_uin", "user_name", "level")


REPORT_REPORTED_PROFILE_SQL = """
WITH cur AS (SELECT uin, user_name, level FROM (
  SELECT *, row_number() OVER (PARTITION BY uin ORDER BY updated_at DESC) AS rn
  FROM (SELECT DISTINCT * FROM user_profile)) WHERE rn = 1)
SELECT r.report_id, r.reported_uin, cur.user_name, cur.level
FROM report_log r LEFT JOIN cur ON r.reported_uin = cur.uin
"""


def action_profile_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the newest profile version at or before its event time (replayable)."""
    a = actions(spark, base_dir, ["log_id", "uin", "event_time"])
    prof = read_table(spark, base_dir, "user_profile")
    out = asof_latest(a, prof, "uin", "event_time", "updated_at", ["user_name", "level"])
    return out.select("log_id", "uin", F.col("updated_at").alias("version_time"), "user_name", "level")


ACTION_PROFILE_ASOF_SQL = f"""
WITH a AS (SELECT log_id, uin, event_time FROM {ACTIONS}),
v AS (SELECT DISTINCT * FROM user_profile),
m AS (SELECT a.log_id, max(v.updated_at) AS vt FROM a JOIN v ON a.uin = v.uin AND v.updated_at <= a.event_time
      GROUP BY a.log_id)
SELECT a.log_id, a.uin, m.vt AS version_time, v.user_name, v.level
FROM a LEFT JOIN m ON a.log_id = m.log_id LEFT JOIN v ON v.uin = a.uin AND v.updated_at = m.vt
"""


def action_profile_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the profile as it stood when the action arrived (``recv_time``)."""
    a = actions(spark, base_dir, ["log_id", "uin", "recv_time"])
    prof = read_table(spark, base_dir, "user_profile")
    out = asof_latest(a, prof, "uin", "recv_time", "updated_at", ["user_name", "user_addr", "level"])
    return out.select("log_id", "uin", "user_name", "user_addr", "level")


ACTION_PROFILE_LOOKUP_SQL = f"""
WITH a AS (SELECT log_id, uin, recv_time FROM {ACTIONS}),
v AS (SELECT DISTINCT * FROM user_profile),
m AS (SELECT a.log_id, max(v.updated_at) AS vt FROM a JOIN v ON a.uin = v.uin AND v.updated_at <= a.recv_time
      GROUP BY a.log_id)
SELECT a.log_id, a.uin, v.user_name, v.user_addr, v.level
FROM a LEFT JOIN m ON a.log_id = m.log_id LEFT JOIN v ON v.uin = a.uin AND v.updated_at = m.vt
"""


def action_game_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every action paired with every path pattern of its game; the pattern table is a bounded broadcast."""
    a = actions(spark, base_dir, ["log_id", "game_id"])
    rules = bounded_broadcast(read_table(spark, base_dir, "path_rules").select("game_id", "pattern"))
    return a.join(rules, "game_id", "inner").select("log_id", "game_id", "pattern")


ACTION_GAME_PATTERNS_SQL = f"""
SELECT a.log_id, a.game_id, r.pattern FROM {ACTIONS} a JOIN path_rules r ON a.game_id = r.game_id
"""


def complaint_path_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint flagged when its trimmed path contains a pattern configured for its game."""
    c = read_table(spark, base_dir, "complaint_log").select("game_id", "user_id", "ts", "path")
    pats = (read_table(spark, base_dir, "path_rules").where(F.col("pattern") != "")
            .groupBy("game_id").agg(F.collect_set("pattern").alias("_pats")))
    j = c.join(bounded_broadcast(pats), "game_id", "left")
    p = strip_ws("path")
    flagged = F.coalesce(F.exists("_pats", lambda x: F.contains(p, x)), F.lit(False))
    return j.select("game_id", "user_id", "ts", "path", flagged.alias("flagged"))


COMPLAINT_PATH_FLAG_SQL = """
SELECT c.game_id, c.user_id, c.ts, c.path,
  coalesce(EXISTS (SELECT 1 FROM path_rules r WHERE r.game_id = c.game_id AND r.pattern <> ''
                   AND contains(trim(c.path, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), r.pattern)),
           false) AND c.path IS NOT NULL AS flagged
FROM complaint_log c
"""


def newest_cells(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Newest cell per ``keys``: largest version, then a delete, then the greatest value; deletes become null."""
    best = F.max(F.struct(F.col("version"), (F.col("kind") == "delete").alias("del"), F.col("value")))
    g = cells.groupBy(*keys).agg(best.alias("_b"))
    return g.select(*keys, F.col("_b.version").alias("version"), F.col("_b.del").alias("deleted"), F.when(~F.col("_b.del"), F.col("_b.value")).alias("value"))


# Feature qualifiers appended to actions, in output column order.
WIDE_FEATURES = ["risk_level", "risk_score", "pay_amt"]


def action_wide_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the newest stored risk and payment cells of its player and game (a miss keeps the row)."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin"])
    a = a.withColumn("row_key", F.concat("game_id", F.lit("_"), F.col("uin").cast("string")))
    cells = read_table(spark, base_dir, "feature_cells").where(F.col("qualifier").isin(*WIDE_FEATURES))
    newest = newest_cells(cells, ["row_key", "qualifier"])
    wide = newest.groupBy("row_key").pivot("qualifier", WIDE_FEATURES).agg(F.first("value"))
    return a.join(wide, "row_key", "left").select("log_id", *WIDE_FEATURES)


ACTION_WIDE_FEATURES_SQL = f"""
WITH a AS (SELECT log_id, game_id || '_' || CAST(uin AS VARCHAR) AS row_key FROM {ACTIONS}),
n AS (SELECT row_key, qualifier, max(struct_pack(v := version, d := kind = 'delete', x := value)) AS b
      FROM feature_cells WHERE qualifier IN ('risk_level', 'risk_score', 'pay_amt') GROUP BY 1, 2),
c AS (SELECT row_key, qualifier, CASE WHEN NOT b.d THEN b.x END AS value FROM n)
SELECT a.log_id,
  (SELECT value FROM c WHERE c.row_key = a.row_key AND qualifier = 'risk_level') AS risk_level,
  (SELECT value FROM c WHERE c.row_key = a.row_key AND qualifier = 'risk_score') AS risk_score,
  (SELECT value FROM c WHERE c.row_key = a.row_key AND qualifier = 'pay_amt') AS pay_amt
FROM a
"""


def action_client_build(spark: SparkSession, base_dir: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Each action with the client build named in its extras; versions that very many actions name are split."""
    a = actions(spark, base_dir, ["log_id", "ext"])
    a = a.select("log_id", F.try_element_at(ext_map(F.col("ext")), F.lit("ver")).alias("version"))
    builds = read_table(spark, base_dir, "client_builds")
    joined = join_hot_split(a, builds, "version", F.col("log_id"), "left", hot_rows=hot_rows)
    return joined.select("log_id", "version", "stage", "built_at", "size_kb", "branch")


ACTION_CLIENT_BUILD_SQL = f"""
WITH i AS (SELECT log_id, n, trim(split_part(x, '=', 1), {WS}) AS k, trim(substr(x, strpos(x, '=') + 1), {WS}) AS v
           FROM {ACTIONS}, unnest(string_split(ext, '&')) WITH ORDINALITY AS t(x, n) WHERE strpos(x, '=') > 0),
v AS (SELECT log_id, arg_max(v, n) AS version FROM i WHERE k = 'ver' GROUP BY 1)
SELECT a.log_id, v.version, stage, built_at, size_kb, branch
FROM {ACTIONS} a LEFT JOIN v USING (log_id) LEFT JOIN client_builds b ON b.version = v.version
"""
