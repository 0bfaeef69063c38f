"""Jobs over player reports: words, tags, screening policies, times and the most-reported players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.columns import local_day, local_text, norm_action
from eventide.functions.text import words
from eventide.functions.times import parse_multi_layout
from eventide.operators.rank import top_n
from eventide.operators.reshape import tag_rule_match
from eventide.plans.sqlparts import WS, norm
from eventide.sources.tables import read_table, unique_rows


def reports(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Player reports with re-delivered copies removed (one row per ``report_id``)."""
    return unique_rows(read_table(spark, base_dir, "report_log"), list(dict.fromkeys(["report_id"] + columns)))


def report_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word across all report texts (copies included, case kept)."""
    r = read_table(spark, base_dir, "report_log").select("content")
    return (r.select(F.explode(words(F.col("content"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


REPORT_WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_split_to_array(content, '[ \\t\\r\\n]+')) AS word FROM report_log WHERE content IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def report_content_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left lateral join of each report to its words and their lengths; reports without words keep one row."""
    r = read_table(spark, base_dir, "report_log").select("report_id", "content")
    w = r.select("report_id", F.explode_outer(
        F.when(F.size(words(F.col("content"))) > 0, words(F.col("content")))).alias("word"))
    return w.select("report_id", "word", F.length("word").alias("word_len"))


REPORT_CONTENT_WORDS_SQL = """
WITH r AS (SELECT report_id, list_filter(regexp_split_to_array(coalesce(content, ''), '[ \\t\\r\\n]+'),
                                         lambda x: x <> '') AS ws FROM report_log)
SELECT report_id, word, CAST(length(word) AS INTEGER) AS word_len FROM r, unnest(ws) AS t(word) WHERE len(ws) > 0
UNION ALL
SELECT report_id, NULL, NULL FROM r WHERE len(ws) = 0
"""


def report_tags_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reason tag with its 1-based position; null elements stay null."""
    r = read_table(spark, base_dir, "report_log").select("report_id", "game_id", "reason_tags")
    e = r.select("report_id", "game_id", F.posexplode("reason_tags").alias("p", "tag"))
    return e.select("report_id", "game_id", (F.col("p") + 1).cast("int").alias("pos"), "tag")


REPORT_TAGS_UNNEST_SQL = """
SELECT report_id, game_id, CAST(pos AS INTEGER) AS pos, tag
FROM report_log, unnest(reason_tags) WITH ORDINALITY AS t(tag, pos)
"""


def report_time_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report times rewritten to UTC+8 ``yyyy-MM-dd HH:mm:ss``; unparsable values become null."""
    r = read_table(spark, base_dir, "report_log").select("report_id", "report_time")
    return r.select("report_id", "report_time", local_text(parse_multi_layout(F.col("report_time"))).alias("normalized"))


# Instant of report_time (TIMESTAMP, UTC) read as in report_time_normalize.
REPORT_INSTANT_SQL = f"""
CASE
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y/%m/%d %H:%M:%S') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{14}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y%m%d%H%M%S') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y-%m-%d') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{4}}/\\d{{2}}/\\d{{2}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y/%m/%d') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{8}}')
    THEN try_strptime(trim(report_time, {WS}), '%Y%m%d') - INTERVAL 8 HOUR
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{10}}')
    THEN make_timestamp(CAST(trim(report_time, {WS}) AS BIGINT) * 1000000)
  WHEN regexp_full_match(trim(report_time, {WS}), '\\d{{13}}')
    THEN make_timestamp(CAST(trim(report_time, {WS}) AS BIGINT) * 1000)
END"""

REPORT_TIME_NORMALIZE_SQL = f"""
SELECT report_id, report_time, strftime(({REPORT_INSTANT_SQL}) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS normalized
FROM report_log
"""

# Screening policies over a report's normalised reason tags, as (rule_id, all_of, none_of) clauses
# OR-ed per rule: R1 = cheat and not afk; R2 = abuse and bad_name; R3 = plugin or fraud;
# R4 = not (cheat or plugin or fraud or abuse).
SCREENING_POLICIES = [
    ("R1", ["cheat"], ["afk"]),
    ("R2", ["abuse", "bad_name"], []),
    ("R3", ["plugin"], []),
    ("R3", ["fraud"], []),
    ("R4", [], ["cheat", "plugin", "fraud", "abuse"]),
]


def report_tag_policy_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per report and screening policy that its tag set satisfies."""
    r = reports(spark, base_dir, ["game_id", "reason_tags"])
    tags = F.coalesce(F.transform("reason_tags", lambda t: norm_action(t)), F.array().cast("array<string>"))
    return tag_rule_match(r, tags, SCREENING_POLICIES).select("report_id", "game_id", "rule_id")


REPORT_TAG_POLICY_MATCH_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, game_id,
                  coalesce(list_transform(reason_tags, lambda t: {norm('t')}), []) AS tags FROM report_log),
m AS (
  SELECT report_id, game_id, 'R1' AS rule_id FROM r WHERE list_contains(tags, 'cheat') AND NOT list_contains(tags, 'afk')
  UNION ALL SELECT report_id, game_id, 'R2' FROM r WHERE list_contains(tags, 'abuse') AND list_contains(tags, 'bad_name')
  UNION ALL SELECT report_id, game_id, 'R3' FROM r WHERE list_contains(tags, 'plugin') OR list_contains(tags, 'fraud')
  UNION ALL SELECT report_id, game_id, 'R4' FROM r WHERE NOT (list_contains(tags, 'cheat') OR list_contains(tags, 'plugin')
                                                    OR list_contains(tags, 'fraud') OR list_contains(tags, 'abuse'))
)
SELECT report_id, game_id, rule_id FROM m
"""


def daily_reported_players_top(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Per game and local day, the ``n`` players reported by the most distinct reporters."""
    r = reports(spark, base_dir, ["report_time", "game_id", "reporter_uin", "reported_uin"])
    r = r.where(F.col("reported_uin").isNotNull() & F.col("reporter_uin").isNotNull()
                & (F.col("reporter_uin") != F.col("reported_uin")))
    r = r.withColumn("t", parse_multi_layout(F.col("report_time"))).where(F.col("t").isNotNull())
    g = (r.groupBy("game_id", local_day("t").alias("day"), "reported_uin")
         .agg(F.count_distinct("reporter_uin").alias("reporters"), F.count(F.lit(1)).alias("reports")))
    ranked = top_n(g, ["game_id", "day"], [F.col("reporters").desc(), F.col("reports").desc(),
                                            F.col("reported_uin").asc()], n)
    return ranked.select("game_id", "day", F.col("rank").cast("int").alias("rank"), "reported_uin", "reporters", "reports")


DAILY_REPORTED_PLAYERS_TOP_SQL = f"""
WITH r AS (SELECT DISTINCT report_id, report_time, game_id, reporter_uin, reported_uin FROM report_log),
t AS (SELECT *, ({REPORT_INSTANT_SQL}) AS t FROM r
      WHERE reported_uin IS NOT NULL AND reporter_uin IS NOT NULL AND reporter_uin <> reported_uin),
g AS (SELECT game_id, CAST(t + INTERVAL 8 HOUR AS DATE) AS day, reported_uin,
             count(DISTINCT reporter_uin) AS reporters, count(*) AS reports
      FROM t WHERE t IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_id, day
                 ORDER BY reporters DESC, reports DESC, reported_uin ASC) AS INTEGER) AS rank FROM g)
SELECT game_id, day, rank, reported_uin, reporters, reports FROM k WHERE rank <= 5
"""
