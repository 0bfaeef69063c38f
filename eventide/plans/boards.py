"""Leaderboards of battle results: daily boards, distinct-score boards, change feeds and several boards at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import local_day, norm_action
from eventide.operators.rank import top_n
from eventide.operators.running import minute_slice
from eventide.operators.scan import board_changes
from eventide.plans.aggregates import BATTLE_ROWS_SQL, battles
from eventide.plans.sqlparts import ACTIONS, local_day as sql_local_day, norm
from eventide.sources.tables import actions

GROUP = ["game_id", "policy_id", "day"]


def _daily_battles(spark: SparkSession, base_dir: str) -> DataFrame:
    b = battles(spark, base_dir, ["game_id", "policy_id", "event_time", "uin"])
    return b.withColumn("day", local_day("event_time"))


def policy_daily_leaderboard(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Daily top ``n`` battle results per game and policy; equal scores hold separate places, latest first.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a hot group sends only its local top ``n`` across the network.
    """
    b = _daily_battles(spark, base_dir)
    r = top_n(b, GROUP, [F.col("score").desc(), F.col("event_time").desc(), F.col("log_id").desc()], n)
    return r.select(*GROUP, F.col("rank").cast("int").alias("rank"), "log_id", "uin", "score")


POLICY_DAILY_LEADERBOARD_SQL = f"""
SELECT game_id, policy_id, day, rank, log_id, uin, score FROM (
  SELECT *, {sql_local_day('event_time')} AS day, CAST(row_number() OVER (PARTITION BY game_id, policy_id,
         {sql_local_day('event_time')} ORDER BY score DESC, event_time DESC, log_id DESC) AS INTEGER) AS rank
  FROM {BATTLE_ROWS_SQL}) WHERE rank <= 5
"""


def policy_leaderboard_distinct_scores(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Daily top ``n`` distinct scores per game and policy, each held by the latest battle reaching it."""
    b = _daily_battles(spark, base_dir)
    holders = b.groupBy(*GROUP, "score").agg(
        F.max_by(F.struct("log_id", "uin"), F.struct("event_time", "log_id")).alias("_h"))
    r = top_n(holders, GROUP, [F.col("score").desc()], n)
    return r.select(*GROUP, F.col("rank").cast("int").alias("rank"), F.col("_h.log_id").alias("log_id"),
                    F.col("_h.uin").alias("uin"), "score")


POLICY_LEADERBOARD_DISTINCT_SCORES_SQL = f"""
WITH b AS (SELECT *, {sql_local_day('event_time')} AS day FROM {BATTLE_ROWS_SQL}),
h AS (SELECT game_id, policy_id, day, score, arg_max(log_id, (event_time, log_id)) AS log_id,
             arg_max(uin, (event_time, log_id)) AS uin FROM b GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_id, policy_id, day ORDER BY score DESC) AS INTEGER) AS rank
      FROM h)
SELECT game_id, policy_id, day, rank, log_id, uin, score FROM r WHERE rank <= 5
"""


def leaderboard_changes(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Change feed of the daily boards: each arrival that makes the board, with the entries it pushed down."""
    b = _daily_battles(spark, base_dir)
    ch = board_changes(b, GROUP, ["event_time", "log_id"], "score", n, ["log_id", "uin"],
                       slice_by=minute_slice("event_time", 60))
    return ch.select(F.col("trigger_log_id"), *GROUP, "rank", "log_id", "uin", "score")


def multi_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Several daily boards per game in one pass: each board has its own rows, measure, direction and size.

    Each row is mapped to (board, signed value), so one window ranks all
    boards and one group limit keeps their heads.
    """
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "uin", "action", "score", "amount"])
    a = a.withColumn("act", norm_action("action")).withColumn("day", local_day("event_time"))
    specs = F.array(
        F.when((F.col("act") == "battle_end") & F.col("score").isNotNull(),
               F.struct(F.lit("score_high").alias("board"), F.col("score").alias("value"),
                        (-F.col("score")).alias("key"), F.lit(5).alias("size"))),
        F.when((F.col("act") == "battle_end") & F.col("score").isNotNull(),
               F.struct(F.lit("score_low").alias("board"), F.col("score").alias("value"),
                        F.col("score").alias("key"), F.lit(3).alias("size"))),
        F.when((F.col("act") == "purchase") & F.col("amount").isNotNull(),
               F.struct(F.lit("amount_high").alias("board"), F.col("amount").alias("value"),
                        (-F.col("amount")).alias("key"), F.lit(5).alias("size"))))
    e = a.select("log_id", "game_id", "day", "event_time", "uin", F.explode(F.array_compact(specs)).alias("b"))
    e = e.select("log_id", "game_id", "day", "event_time", "uin", "b.*")
    r = top_n(e, ["game_id", "day", "board"], [F.col("key"), F.col("event_time").desc(), F.col("log_id").desc()], 5)
    r = r.where(F.col("rank") <= F.col("size"))
    return r.select("game_id", "day", "board", F.col("rank").cast("int").alias("rank"), "log_id", "uin", "value")


MULTI_LEADERBOARDS_SQL = f"""
WITH a AS (SELECT *, {norm('action')} AS act, {sql_local_day('event_time')} AS day FROM {ACTIONS}),
e AS (SELECT log_id, game_id, day, event_time, uin, 'score_high' AS board, score AS value, -score AS k, 5 AS size
      FROM a WHERE act = 'battle_end' AND score IS NOT NULL
      UNION ALL SELECT log_id, game_id, day, event_time, uin, 'score_low', score, score, 3
      FROM a WHERE act = 'battle_end' AND score IS NOT NULL
      UNION ALL SELECT log_id, game_id, day, event_time, uin, 'amount_high', amount, -amount, 5
      FROM a WHERE act = 'purchase' AND amount IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_id, day, board ORDER BY k, event_time DESC, log_id DESC)
                     AS INTEGER) AS rank FROM e)
SELECT game_id, day, board, rank, log_id, uin, value FROM r WHERE rank <= size
"""
