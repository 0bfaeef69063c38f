"""Grouped statistics over the action and report logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import blank_to_null, local_day, norm_action
from eventide.operators.aggregate import first_last, multiset, ordered_list, split_distinct_count
from eventide.operators.rank import sort_limit, top_n
from eventide.plans.sqlparts import ACTIONS, blank, local_day as sql_local_day, norm
from eventide.sources.tables import actions, read_table, unique_rows


def game_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct players and the latest event time per game."""
    a = read_table(spark, base_dir, "action_log").select("game_id", "uin", "event_time")
    users = split_distinct_count(a, ["game_id"], F.col("uin"), "users")
    last = a.groupBy("game_id").agg(F.max("event_time").alias("last_time"))
    return users.join(last, "game_id").select("game_id", "users", "last_time")


GAME_DISTINCT_USERS_SQL = """
SELECT game_id, count(DISTINCT uin) AS users, max(event_time) AS last_time FROM action_log GROUP BY game_id
"""


def game_distinct_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-blank devices per game; a hot game is counted in hash buckets of the device."""
    a = read_table(spark, base_dir, "action_log").select("game_id", "device_id")
    return split_distinct_count(a, ["game_id"], blank_to_null("device_id"), "devices")


GAME_DISTINCT_DEVICES_SQL = f"""
SELECT game_id, count(DISTINCT CASE WHEN NOT {blank('device_id')} THEN device_id END) AS devices
FROM action_log GROUP BY game_id
"""


def daily_distinct_users_approx(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct players per game and local day from fixed-size HLL sketches.

    Sketches merge, so each map task builds partial sketches before the
    shuffle; small sets are kept exactly, large ones within about 1% (``lg_k`` 14).
    """
    a = read_table(spark, base_dir, "action_log").select("game_id", "uin", "event_time")
    return (a.groupBy("game_id", local_day("event_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uin", lg_k)).cast("double").alias("users_est")))


def user_daily_action_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player and local day, the normalised actions joined in time order."""
    a = actions(spark, base_dir, ["log_id", "uin", "event_time", "action"]).where(F.col("uin").isNotNull())
    a = a.withColumn("day", local_day("event_time"))
    return ordered_list(a, ["uin", "day"], ["event_time", "log_id"], norm_action("action"), ",", "actions")


USER_DAILY_ACTION_LIST_SQL = f"""
SELECT uin, {sql_local_day('event_time')} AS day,
       string_agg({norm('action')}, ',' ORDER BY event_time, log_id) AS actions
FROM {ACTIONS} WHERE uin IS NOT NULL GROUP BY 1, 2
"""


def game_reason_multiset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, each normalised report reason with how often it was given."""
    r = unique_rows(read_table(spark, base_dir, "report_log").select("report_id", "game_id", "reason_tags"))
    tags = r.select("game_id", F.explode("reason_tags").alias("t")).select("game_id", norm_action("t").alias("t"))
    tags = tags.where(F.col("t").isNotNull() & (F.col("t") != ""))
    return multiset(tags, ["game_id"], F.col("t"), "reasons")


GAME_REASON_MULTISET_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, game_id, reason_tags FROM report_log),
t AS (SELECT game_id, {norm('tag')} AS tag FROM r, unnest(reason_tags) AS u(tag)),
c AS (SELECT game_id, tag, count(*) AS n FROM t WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1, 2)
SELECT game_id, map(list(tag ORDER BY tag), list(n ORDER BY tag)) AS reasons FROM c GROUP BY game_id
"""


def user_first_last_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, the first and the latest normalised action with their times."""
    a = actions(spark, base_dir, ["log_id", "uin", "event_time", "action"]).where(F.col("uin").isNotNull())
    a = a.withColumn("act", norm_action("action"))
    out = first_last(a, ["uin"], ["event_time", "log_id"], {"action": F.col("act"), "time": F.col("event_time")})
    return out.select("uin", "first_action", "first_time", "last_action", "last_time")


USER_FIRST_LAST_ACTION_SQL = f"""
SELECT uin, arg_min({norm('action')}, (event_time, log_id)) AS first_action, min(event_time) AS first_time,
       arg_max({norm('action')}, (event_time, log_id)) AS last_action, max(event_time) AS last_time
FROM {ACTIONS} WHERE uin IS NOT NULL GROUP BY uin
"""


def battles(spark: SparkSession, base_dir: str, columns: list[str], dedup: bool = True) -> DataFrame:
    """Finished battles with a score (``-1`` included), one row per record (copies kept if not ``dedup``)."""
    cols = list(dict.fromkeys(["log_id", "action", "score"] + columns))
    a = actions(spark, base_dir, cols, dedup=dedup)
    return a.where((norm_action("action") == "battle_end") & F.col("score").isNotNull())


BATTLE_ROWS_SQL = f"(SELECT * FROM {ACTIONS} WHERE {norm('action')} = 'battle_end' AND score IS NOT NULL)"


def game_avg_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battles, score sum and average per game (average = sum / count)."""
    b = battles(spark, base_dir, ["game_id"])
    g = b.groupBy("game_id").agg(F.count(F.lit(1)).alias("battles"), F.sum("score").alias("score_sum"))
    return g.withColumn("avg_score", F.col("score_sum").cast("double") / F.col("battles"))


GAME_AVG_SCORE_SQL = f"""
SELECT game_id, count(*) AS battles, CAST(sum(score) AS BIGINT) AS score_sum,
       CAST(sum(score) AS DOUBLE) / count(*) AS avg_score
FROM {BATTLE_ROWS_SQL} GROUP BY game_id
"""


def app_channel_behavior_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action count per install channel and normalised action."""
    a = actions(spark, base_dir, ["log_id", "channel", "action"])
    return a.groupBy("channel", norm_action("action").alias("action")).agg(F.count(F.lit(1)).alias("events"))


APP_CHANNEL_BEHAVIOR_COUNTS_SQL = f"""
SELECT channel, {norm('action')} AS action, count(*) AS events FROM {ACTIONS} GROUP BY 1, 2
"""


def page_view_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total page views over the whole log (one row)."""
    a = actions(spark, base_dir, ["log_id", "action"])
    return a.where(norm_action("action") == "page_view").agg(F.count("*").alias("pv"))


PAGE_VIEW_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {norm('action')} = 'page_view') AS pv FROM {ACTIONS}"


def top_spenders(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` players with the largest purchase total (refunds included)."""
    a = actions(spark, base_dir, ["log_id", "uin", "action", "amount"])
    p = a.where((norm_action("action") == "purchase") & F.col("uin").isNotNull() & F.col("amount").isNotNull())
    totals = p.groupBy("uin").agg(F.sum("amount").alias("total"))
    out = sort_limit(totals, [F.col("total").desc(), F.col("uin").asc()], n, pos_col="pos")
    return out.select(F.col("pos").cast("int").alias("pos"), "uin", "total")


TOP_SPENDERS_SQL = f"""
WITH t AS (SELECT uin, CAST(sum(amount) AS BIGINT) AS total FROM {ACTIONS}
           WHERE {norm('action')} = 'purchase' AND uin IS NOT NULL AND amount IS NOT NULL GROUP BY uin)
SELECT CAST(row_number() OVER (ORDER BY total DESC, uin ASC) AS INTEGER) AS pos, uin, total
FROM t ORDER BY total DESC, uin ASC LIMIT 100
"""


def game_top2_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two largest battle scores of each game, duplicates kept."""
    b = battles(spark, base_dir, ["game_id"])
    r = top_n(b, ["game_id"], [F.col("score").desc(), F.col("log_id").asc()], 2)
    return r.select("game_id", F.col("rank").cast("int").alias("rank"), "score")


GAME_TOP2_SCORES_SQL = f"""
SELECT game_id, rank, score FROM (
  SELECT game_id, score, CAST(row_number() OVER (PARTITION BY game_id ORDER BY score DESC) AS INTEGER) AS rank
  FROM {BATTLE_ROWS_SQL}) WHERE rank <= 2
"""


def sql_view_game_purchases(spark: SparkSession, base_dir: str, view: str = "actions") -> DataFrame:
    """Registers the de-duplicated log as a SQL view with renamed columns, then counts purchases in SQL."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "action", "amount"])
    a.select(F.col("game_id").alias("game"), F.col("uin").alias("player"), F.col("action").alias("act"),
             F.col("amount").alias("amt")).createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT game, count(*) AS purchases, coalesce(sum(amt), 0L) AS total
        FROM {view} WHERE lower(btrim(act, ' \\t\\n\\r\\f\\u000B')) = 'purchase' GROUP BY game""")


SQL_VIEW_GAME_PURCHASES_SQL = f"""
SELECT game_id AS game, count(*) AS purchases, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM {ACTIONS} WHERE {norm('action')} = 'purchase' GROUP BY game_id
"""
