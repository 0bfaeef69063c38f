"""Row-level jobs over the action log: filters, projections, parsing and reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import (bucket_start, local_day, local_wall, next_local_midnight, norm_action,
                                        not_blank, strip_ws)
from eventide.functions.text import ext_map, split_any, split_keep_inner
from eventide.plans.sqlparts import ACTIONS, WS, blank, local_day as sql_local_day, norm
from eventide.sources.tables import actions


def complete_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose account, alias, IP and device are all present."""
    cols = ["log_id", "game_id", "uin", "open_id", "client_ip", "device_id"]
    a = actions(spark, base_dir, cols)
    return a.where(F.col("uin").isNotNull() & not_blank("open_id") & not_blank("client_ip") & not_blank("device_id"))


COMPLETE_ACTIONS_SQL = f"""
SELECT log_id, game_id, uin, open_id, client_ip, device_id FROM {ACTIONS}
WHERE uin IS NOT NULL AND NOT {blank('open_id')} AND NOT {blank('client_ip')} AND NOT {blank('device_id')}
"""


def vip_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions whose comma-separated tag list holds ``vip`` exactly."""
    a = actions(spark, base_dir, ["log_id", "tags"])
    # an item equal to 'vip' once trimmed: between the text edges or commas, with only white space around it
    return a.where(F.coalesce(F.col("tags").rlike(r"(^|,)\s*vip\s*(,|$)"), F.lit(False)))


VIP_ACTIONS_SQL = f"""
SELECT log_id, tags FROM {ACTIONS}
WHERE coalesce(list_contains(list_transform(string_split(tags, ','), lambda x: trim(x, {WS})), 'vip'), false)
"""


def action_ext_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``k=v&k=v`` extras of each action as a map (last repeated key wins)."""
    a = actions(spark, base_dir, ["log_id", "ext"])
    return a.select("log_id", ext_map(F.col("ext")).alias("ext_map"))


ACTION_EXT_PARSE_SQL = f"""
WITH a AS (SELECT log_id, ext FROM {ACTIONS}),
items AS (
  SELECT log_id, i AS pos, item FROM a, unnest(string_split(ext, '&')) WITH ORDINALITY AS t(item, i)
  WHERE ext IS NOT NULL
),
kv AS (
  SELECT log_id, pos, trim(split_part(item, '=', 1), {WS}) AS k,
         trim(substr(item, strpos(item, '=') + 1), {WS}) AS v
  FROM items WHERE strpos(item, '=') > 0
),
last AS (
  SELECT log_id, k, arg_max(v, pos) AS v FROM kv WHERE k <> '' GROUP BY log_id, k
)
SELECT a.log_id,
  CASE WHEN a.ext IS NULL THEN NULL
       ELSE coalesce((SELECT map(list(k ORDER BY k), list(v ORDER BY k)) FROM last WHERE last.log_id = a.log_id),
                     MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS ext_map
FROM a
"""


def action_tags_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tag, replacing the list in place; trailing empty items are dropped."""
    a = actions(spark, base_dir, ["log_id", "game_id", "tags"])
    return a.select("log_id", "game_id", F.explode(split_keep_inner(F.col("tags"), ",")).alias("tag"))


ACTION_TAGS_EXPLODE_SQL = f"""
WITH a AS (SELECT log_id, game_id, regexp_replace(tags, ',+$', '') AS s FROM {ACTIONS} WHERE tags IS NOT NULL)
SELECT log_id, game_id, tag FROM a, unnest(string_split(s, ',')) AS t(tag) WHERE s <> ''
"""


def action_measures_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures as (column_name, value) rows; nulls are kept."""
    a = actions(spark, base_dir, ["log_id", "game_id", "policy_id", "score", "amount"])
    return a.unpivot(["log_id", "game_id"], ["policy_id", "score", "amount"], "column_name", "value")


ACTION_MEASURES_UNPIVOT_SQL = f"""
SELECT log_id, game_id, column_name, CAST(value AS BIGINT) AS value FROM (
  SELECT log_id, game_id, 'policy_id' AS column_name, policy_id AS value FROM {ACTIONS}
  UNION ALL SELECT log_id, game_id, 'score', score FROM {ACTIONS}
  UNION ALL SELECT log_id, game_id, 'amount', amount FROM {ACTIONS})
"""


def purchase_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paid purchases with the amount in currency units (exact decimal) and the local pay day."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "action", "amount", "event_time"])
    paid = a.where((norm_action("action") == "purchase") & (F.col("amount") > 0))
    return paid.select(
        "log_id", "game_id", "uin",
        (F.col("amount").cast("decimal(20,0)") / F.lit(100)).cast("decimal(20,2)").alias("amount_yuan"),
        local_day("event_time").alias("pay_day"))


PURCHASE_PROJECTION_SQL = f"""
SELECT log_id, game_id, uin, CAST(CAST(amount AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS amount_yuan,
       {sql_local_day('event_time')} AS pay_day
FROM {ACTIONS} WHERE {norm('action')} = 'purchase' AND amount > 0
"""


def action_string_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite player key, second path section, path length and trimmed action."""
    a = actions(spark, base_dir, ["log_id", "game_id", "uin", "path", "action"])
    parts = F.split("path", "/", -1)
    return a.select(
        "log_id",
        F.concat("game_id", F.lit("_"), F.col("uin").cast("string")).alias("player_key"),
        F.when(F.size(parts) >= 2, F.element_at(parts, 2)).alias("path_section"),
        F.length("path").alias("path_len"),
        strip_ws("action").alias("action_clean"))


ACTION_STRING_COLUMNS_SQL = f"""
SELECT log_id, game_id || '_' || CAST(uin AS VARCHAR) AS player_key,
  CASE WHEN len(string_split(path, '/')) >= 2 THEN string_split(path, '/')[2] END AS path_section,
  CAST(length(path) AS INTEGER) AS path_len, trim(action, {WS}) AS action_clean
FROM {ACTIONS}
"""


def action_time_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute bucket start, the next local midnight and the local wall time of each action."""
    a = actions(spark, base_dir, ["log_id", "event_time"])
    return a.select("log_id", bucket_start("event_time", 300).alias("bucket_start"),
                    next_local_midnight("event_time").alias("next_local_midnight"),
                    local_wall("event_time").alias("local_time"))


ACTION_TIME_BUCKETS_SQL = f"""
SELECT log_id,
  make_timestamp(epoch_us(event_time) - epoch_us(event_time) % 300000000) AS bucket_start,
  make_timestamp(((epoch_us(event_time) + 28800000000) // 86400000000 + 1) * 86400000000 - 28800000000)
    AS next_local_midnight,
  make_timestamp(epoch_us(event_time) + 28800000000) AS local_time
FROM {ACTIONS}
"""


def score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score band, a digits-only test on the role id and a rounded score ratio per finished battle."""
    a = actions(spark, base_dir, ["log_id", "action", "score", "role_id"])
    b = a.where(norm_action("action") == "battle_end")
    s = F.col("score")
    band = (F.when(s.isNull(), "none").when(s < 0, "invalid").when(s <= 999, "0-999")
            .when(s <= 4999, "1000-4999").otherwise("5000+"))
    pct = F.when(s >= 0, F.round(s.cast("decimal(20,0)") / F.lit(200), 1).cast("double"))
    return b.select("log_id", band.alias("band"),
                    F.coalesce(F.col("role_id").rlike(r"^[0-9]+\z"), F.lit(False)).alias("role_numeric"),
                    pct.alias("score_pct"))


SCORE_BANDS_SQL = f"""
SELECT log_id,
  CASE WHEN score IS NULL THEN 'none' WHEN score < 0 THEN 'invalid' WHEN score <= 999 THEN '0-999'
       WHEN score <= 4999 THEN '1000-4999' ELSE '5000+' END AS band,
  coalesce(regexp_full_match(role_id, '[0-9]+'), false) AS role_numeric,
  CASE WHEN score >= 0 THEN CAST(round(CAST(score AS DECIMAL(20,0)) / 200, 1) AS DOUBLE) END AS score_pct
FROM {ACTIONS} WHERE {norm('action')} = 'battle_end'
"""


def tags_to_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag text split on ',', ';' and space, empty items removed."""
    a = actions(spark, base_dir, ["log_id", "tags"])
    return a.select("log_id", split_any(F.col("tags"), ",; ").alias("tag_array"))


TAGS_TO_ARRAY_SQL = f"""
SELECT log_id, CASE WHEN tags IS NULL THEN NULL
  ELSE list_filter(regexp_split_to_array(tags, '[,; ]'), lambda x: x <> '') END AS tag_array
FROM {ACTIONS}
"""


def action_json_object(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact JSON per action; null or empty members are left out, extras become their sorted key list."""
    a = actions(spark, base_dir, ["log_id", "uin", "action", "score", "client_ip", "ext"])
    keys = F.array_sort(F.map_keys(ext_map(F.col("ext"))))
    doc = F.to_json(F.struct(
        F.col("uin").alias("uin"),
        F.nullif(F.col("action"), F.lit("")).alias("action"),
        F.col("score").alias("score"),
        F.nullif(F.col("client_ip"), F.lit("")).alias("client_ip"),
        F.when(F.size(keys) > 0, keys).alias("ext_keys")))
    return a.select("log_id", doc.alias("doc"))


ACTION_JSON_OBJECT_SQL = None  # JSON member omission is checked by a test of its own


def action_redistribute_by_game(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """All action rows, hash-partitioned by game so that keyed work on game needs no further shuffle."""
    from eventide.sources.tables import read_table
    df = read_table(spark, base_dir, "action_log").select("log_id", "game_id", "event_time", "uin", "action")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "game_id")


ACTION_REDISTRIBUTE_BY_GAME_SQL = "SELECT log_id, game_id, event_time, uin, action FROM action_log"


def action_arrival_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the wall-clock time at which it is handled (processing time)."""
    a = actions(spark, base_dir, ["log_id", "game_id", "event_time", "recv_time"])
    return a.withColumn("handled_at", F.current_timestamp())
