"""The data-quality job over the action log: feeds, anchored periods, rule versions, checks and alarms.

A feed is ``game_id|action`` (action trimmed and lower-cased). Each feed's rows
are cut into anchored 180 s periods on arrival time; a period is checked with
the feed's rule version in force at its start. All rows are checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import bucket_start, norm_action
from eventide.operators.joins import bounded_broadcast, latest_per_key
from eventide.operators.quality import column_text_map, violates
from eventide.operators.periods import anchored_periods
from eventide.operators.rank import top_n
from eventide.plans.sqlparts import ACTION_LINE, WS
from eventide.session import checkpoint_root
from eventide.sinks.files import line_of, publish_messages
from eventide.sources.tables import read_table, unique_rows

PERIOD_SECONDS = 180
ALARM_WINDOW_SECONDS = 600
#: Start of the keys under which previews are published.
PREVIEW_TOPIC = "realtimeDataReview_"


def feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions (one per record) with their feed key and anchored period on arrival time."""
    raw = read_table(spark, base_dir, "action_log")
    a = raw.withColumn("feed_key", F.concat("game_id", F.lit("|"), norm_action("action")))
    return anchored_periods(a, ["feed_key"], "recv_time", PERIOD_SECONDS, drop_copies=True)


def rule_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_rows(read_table(spark, base_dir, "quality_rules"))


def feed_current_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest rule set of each feed (ties: greater data_id), as attached to new data."""
    q = rule_versions(spark, base_dir)
    cur = latest_per_key(q, ["feed_key"], ["updated_at", "data_id"])
    return cur.select("feed_key", "data_id", "owner", "rules", "updated_at")


FEED_CURRENT_RULES_SQL = """
SELECT feed_key, data_id, owner, rules, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_key ORDER BY updated_at DESC, data_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM quality_rules)) WHERE rn = 1
"""


def rule_intervals(rules: DataFrame) -> DataFrame:
    """Each rule version with the interval ``[valid_from, valid_to)`` of period starts it governs.

    A version governs from its ``updated_at`` until the feed's next version;
    of versions with equal ``updated_at`` the greater ``data_id`` wins (the
    other gets an empty interval).
    """
    w = Window.partitionBy("feed_key").orderBy("updated_at", "data_id")
    return rules.select("feed_key", "data_id", "owner", "rules", F.col("updated_at").alias("valid_from"),
                        F.lead("updated_at").over(w).alias("valid_to"))


def quality_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per (feed, period, column, rule type, content), with the first violating row and the owner.

    Each row is joined to the rule version governing its period through a
    bounded broadcast of the (small, fixed) rule table, so the rows are not
    shuffled for the join. ``unique_rule`` rows carry ``distinct_values``
    instead and fail when a column holds more than one non-null value in the
    period.
    """
    rows = feed_rows(spark, base_dir)
    data_columns = read_table(spark, base_dir, "action_log").columns
    versions = bounded_broadcast(rule_intervals(rule_versions(spark, base_dir)))
    cond = ((rows["feed_key"] == versions["feed_key"]) & (rows["period_start"] >= versions["valid_from"])
            & (versions["valid_to"].isNull() | (rows["period_start"] < versions["valid_to"])))
    checked = rows.join(versions, cond).select(
        rows["feed_key"], "period_start", "recv_time", "log_id", "owner",
        column_text_map(rows, data_columns).alias("_vals"), F.explode(F.array_distinct("rules")).alias("_r"))
    pairs = checked.select("feed_key", "period_start", "recv_time", "log_id", "owner",
                           F.col("_r.col_name").alias("col_name"), F.col("_r.rule_type").alias("rule_type"),
                           F.col("_r.content").alias("content"), "_vals")
    pairs = pairs.where(F.col("col_name").isin(*data_columns))
    pairs = pairs.withColumn("_value", F.element_at("_vals", F.col("col_name"))).drop("_vals")
    keys = ["feed_key", "period_start", "col_name", "rule_type", "content", "owner"]
    plain = (pairs.where(F.col("rule_type") != "unique_rule")
             .where(violates(F.col("rule_type"), F.col("content"), F.col("_value")))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("violations"),
                                 F.min_by("log_id", F.struct("recv_time", "log_id")).alias("example_log_id"))
             .withColumn("distinct_values", F.lit(None).cast("long")))
    const = (pairs.where(F.col("rule_type") == "unique_rule")
             .groupBy(*keys).agg(F.count_distinct("_value").alias("distinct_values"))
             .where(F.col("distinct_values") > 1)
             .withColumn("violations", F.lit(None).cast("long")).withColumn("example_log_id", F.lit(None).cast("long")))
    return plain.unionByName(const)


def _check(spark: SparkSession, base_dir: str, rule_type: str, with_content: bool) -> DataFrame:
    f = quality_failures(spark, base_dir).where(F.col("rule_type") == rule_type)
    cols = ["feed_key", "period_start", "col_name"] + (["content"] if with_content else [])
    return f.select(*cols, "violations", "example_log_id")


def dq_not_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null or empty values per not-null rule, feed and period (the text 'null' passes)."""
    return _check(spark, base_dir, "not_null_rule", False)


def dq_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values outside inclusive numeric bounds, or not numeric, per range rule, feed and period."""
    return _check(spark, base_dir, "range_rule", True)


def dq_length_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lengths outside inclusive bounds per length rule, feed and period."""
    return _check(spark, base_dir, "length_rule", True)


def dq_zero_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero values per zero rule, feed and period."""
    return _check(spark, base_dir, "zero_rule", False)


def dq_constant_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods where a column ruled constant ('unique_rule') holds more than one non-null value."""
    f = quality_failures(spark, base_dir).where(F.col("rule_type") == "unique_rule")
    return f.select("feed_key", "period_start", "col_name", "distinct_values")


def dq_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alarm per feed period with failures, throttled to the earliest per feed and ten-minute window."""
    f = quality_failures(spark, base_dir)
    entry = F.concat_ws(":", "col_name", "rule_type",
                        F.coalesce("violations", "distinct_values").cast("string"))
    per_period = f.groupBy("feed_key", "period_start").agg(
        F.array_join(F.array_sort(F.collect_list(entry)), ";").alias("message"), F.first("owner").alias("owner"))
    per_period = per_period.withColumn("window_start", bucket_start("period_start", ALARM_WINDOW_SECONDS))
    first = top_n(per_period, ["feed_key", "window_start"], [F.col("period_start").asc()], 1)
    return first.select("feed_key", "window_start", "period_start", "owner", "message")


def feed_samples(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """The first ``limit`` records of each feed and anchored period, as a preview."""
    rows = feed_rows(spark, base_dir).select("feed_key", "period_start", "recv_time", "log_id")
    top = top_n(rows, ["feed_key", "period_start"], [F.col("recv_time"), F.col("log_id")], limit)
    return top.select("feed_key", "period_start", "log_id")


def feed_preview_messages(spark: SparkSession, base_dir: str, path: str | None = None, limit: int = 100) -> DataFrame:
    """Publishes the preview of each feed and period: one message with the sampled records as text lines."""
    rows = feed_rows(spark, base_dir)
    columns = read_table(spark, base_dir, "action_log").columns
    top = top_n(rows, ["feed_key", "period_start"], [F.col("recv_time"), F.col("log_id")], limit)
    lines = top.select("feed_key", "period_start", F.struct("recv_time", "log_id", line_of(top.select(*columns)).alias("line")).alias("r"))
    preview = F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda r: r["line"]), "\n")
    messages = lines.groupBy("feed_key", "period_start").agg(preview.alias("value"))
    out = path or checkpoint_root(spark, "previews")
    publish_messages(messages.select("feed_key", "period_start", F.concat(F.lit(PREVIEW_TOPIC), "feed_key").alias("key"), "value"), out, "parquet")
    return spark.read.parquet(out).select("feed_key", "period_start", "key", F.col("value").alias("preview"))


# Anchored 180 s periods per feed on arrival time, by a recursive walk over each feed's rows.
FEED_PERIODS_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT * FROM action_log),
f AS (SELECT *, game_id || '|' || lower(trim(action, {WS})) AS feed_key,
        row_number() OVER (PARTITION BY game_id || '|' || lower(trim(action, {WS})) ORDER BY recv_time, log_id) AS rn
      FROM a),
r AS (SELECT feed_key, rn, recv_time AS anchor FROM f WHERE rn = 1
      UNION ALL
      SELECT f.feed_key, f.rn, CASE WHEN f.recv_time >= r.anchor + INTERVAL 180 SECOND THEN f.recv_time ELSE r.anchor END
      FROM r JOIN f ON f.feed_key = r.feed_key AND f.rn = r.rn + 1),
p AS (SELECT f.*, r.anchor AS period_start FROM f JOIN r USING (feed_key, rn))
"""

_FAILURES_SQL = FEED_PERIODS_SQL + """,
q AS (SELECT DISTINCT * FROM quality_rules),
v AS (SELECT ps.feed_key, ps.period_start, arg_max(q.data_id, (q.updated_at, q.data_id)) AS data_id
      FROM (SELECT DISTINCT feed_key, period_start FROM p) ps
      JOIN q ON q.feed_key = ps.feed_key AND q.updated_at <= ps.period_start GROUP BY 1, 2),
rl AS (SELECT DISTINCT v.feed_key, v.period_start, q.owner, u.r.col_name AS col_name, u.r.rule_type AS rule_type,
              u.r.content AS content
       FROM v JOIN q ON q.data_id = v.data_id, unnest(q.rules) AS u(r)),
x AS (SELECT p.feed_key, p.period_start, p.recv_time, p.log_id, rl.owner, rl.col_name, rl.rule_type, rl.content,
        CASE rl.col_name WHEN 'log_id' THEN CAST(p.log_id AS VARCHAR) WHEN 'uin' THEN CAST(p.uin AS VARCHAR)
          WHEN 'open_id' THEN p.open_id WHEN 'score' THEN CAST(p.score AS VARCHAR)
          WHEN 'amount' THEN CAST(p.amount AS VARCHAR) WHEN 'client_ip' THEN p.client_ip
          WHEN 'plat_id' THEN CAST(p.plat_id AS VARCHAR) WHEN 'zone_id' THEN CAST(p.zone_id AS VARCHAR)
          WHEN 'policy_id' THEN CAST(p.policy_id AS VARCHAR) WHEN 'device_id' THEN p.device_id
          WHEN 'role_id' THEN p.role_id WHEN 'channel' THEN p.channel WHEN 'action' THEN p.action
          WHEN 'game_id' THEN p.game_id WHEN 'path' THEN p.path WHEN 'tags' THEN p.tags WHEN 'ext' THEN p.ext END AS val,
        CASE WHEN split_part(rl.content, ',', 1) IN ('-fn', '+fn', '') THEN NULL
             ELSE TRY_CAST(trim(split_part(rl.content, ',', 1)) AS DECIMAL(38,10)) END AS lo,
        CASE WHEN split_part(rl.content, ',', 2) IN ('-fn', '+fn', '') THEN NULL
             ELSE TRY_CAST(trim(split_part(rl.content, ',', 2)) AS DECIMAL(38,10)) END AS hi
      FROM p JOIN rl ON p.feed_key = rl.feed_key AND p.period_start = rl.period_start
      WHERE rl.col_name IN ('log_id','event_time','recv_time','game_id','plat_id','zone_id','uin','open_id','role_id',
        'action','channel','policy_id','score','amount','client_ip','device_id','path','tags','ext')),
y AS (SELECT *, CASE WHEN regexp_full_match(val, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                     THEN TRY_CAST(val AS DECIMAL(38,10)) END AS num FROM x),
bad AS (SELECT * FROM y WHERE
  (rule_type = 'not_null_rule' AND (val IS NULL OR val = ''))
  OR (rule_type = 'range_rule' AND (val IS NULL OR num IS NULL OR (lo IS NOT NULL AND num < lo) OR (hi IS NOT NULL AND num > hi)))
  OR (rule_type = 'length_rule' AND (val IS NULL OR (lo IS NOT NULL AND length(val) < lo) OR (hi IS NOT NULL AND length(val) > hi)))
  OR (rule_type = 'zero_rule' AND coalesce(num = 0, false))),
fails AS (
  SELECT feed_key, period_start, col_name, rule_type, content, owner, count(*) AS violations,
         arg_min(log_id, (recv_time, log_id)) AS example_log_id, CAST(NULL AS BIGINT) AS distinct_values
  FROM bad GROUP BY 1, 2, 3, 4, 5, 6
  UNION ALL
  SELECT feed_key, period_start, col_name, rule_type, content, owner, NULL, NULL, count(DISTINCT val)
  FROM y WHERE rule_type = 'unique_rule' GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(DISTINCT val) > 1)
"""

DQ_NOT_NULL_CHECK_SQL = _FAILURES_SQL + """
SELECT feed_key, period_start, col_name, violations, example_log_id FROM fails WHERE rule_type = 'not_null_rule'"""
DQ_RANGE_CHECK_SQL = _FAILURES_SQL + """
SELECT feed_key, period_start, col_name, content, violations, example_log_id FROM fails WHERE rule_type = 'range_rule'"""
DQ_LENGTH_CHECK_SQL = _FAILURES_SQL + """
SELECT feed_key, period_start, col_name, content, violations, example_log_id FROM fails
WHERE rule_type = 'length_rule'"""
DQ_ZERO_CHECK_SQL = _FAILURES_SQL + """
SELECT feed_key, period_start, col_name, violations, example_log_id FROM fails WHERE rule_type = 'zero_rule'"""
DQ_CONSTANT_CHECK_SQL = _FAILURES_SQL + """
SELECT feed_key, period_start, col_name, distinct_values FROM fails WHERE rule_type = 'unique_rule'"""
DQ_ALARMS_SQL = _FAILURES_SQL + """,
pp AS (SELECT feed_key, period_start, any_value(owner) AS owner,
              string_agg(col_name || ':' || rule_type || ':' || CAST(coalesce(violations, distinct_values) AS VARCHAR), ';'
                         ORDER BY col_name || ':' || rule_type || ':' || CAST(coalesce(violations, distinct_values) AS VARCHAR))
                AS message
       FROM fails GROUP BY 1, 2),
w AS (SELECT *, make_timestamp(epoch_us(period_start) - epoch_us(period_start) % 600000000) AS window_start,
             row_number() OVER (PARTITION BY feed_key, epoch_us(period_start) // 600000000 ORDER BY period_start) AS rn
      FROM pp)
SELECT feed_key, window_start, period_start, owner, message FROM w WHERE rn = 1"""
FEED_SAMPLES_SQL = FEED_PERIODS_SQL + """,
s AS (SELECT feed_key, period_start, log_id,
             row_number() OVER (PARTITION BY feed_key, period_start ORDER BY recv_time, log_id) AS k FROM p)
SELECT feed_key, period_start, log_id FROM s WHERE k <= 100"""
FEED_PREVIEW_MESSAGES_SQL = FEED_PERIODS_SQL + f""",
s AS (SELECT feed_key, period_start, recv_time, log_id, {ACTION_LINE} AS line,
             row_number() OVER (PARTITION BY feed_key, period_start ORDER BY recv_time, log_id) AS k FROM p)
SELECT feed_key, period_start, '{PREVIEW_TOPIC}' || feed_key AS key, string_agg(line, chr(10) ORDER BY recv_time, log_id) AS preview
FROM s WHERE k <= 100 GROUP BY 1, 2"""
