"""Shop feeds: order payments against provider receipts, order times and raw ad-click lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.columns import local_day, local_text, strip_ws
from eventide.operators.joins import match_one_to_one
from eventide.sources.tables import read_table

RECONCILE_WAIT = 900


def payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_log").where(F.col("event_type") == "pay").select(
        "tx_id", "order_id", F.col("ts").alias("pay_ts"))


def receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "receipt_log").select(
        "tx_id", F.col("ts").alias("receipt_ts"), "pay_channel")


def _has_tx(c: str = "tx_id"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def order_receipt_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one match of payments and receipts per transaction id, in either arrival order."""
    p = payments(spark, base_dir).where(_has_tx())
    r = receipts(spark, base_dir).where(_has_tx())
    m = match_one_to_one(p, r, "tx_id", ["pay_ts", "order_id"], ["receipt_ts", "pay_channel"])
    return m.select("tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel")


ORDER_RECEIPT_RECONCILE_SQL = """
WITH p AS (SELECT tx_id, order_id, ts, row_number() OVER (PARTITION BY tx_id ORDER BY ts, order_id) AS n
           FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, ts, pay_channel, row_number() OVER (PARTITION BY tx_id ORDER BY ts, pay_channel) AS n
      FROM receipt_log WHERE tx_id IS NOT NULL AND tx_id <> '')
SELECT p.tx_id, p.order_id, p.ts AS pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND p.n = r.n
"""


def reconcile_timeouts(spark: SparkSession, base_dir: str, wait: int = RECONCILE_WAIT) -> DataFrame:
    """Payments with no receipt within ``wait`` seconds either way, and receipts with no payment, one side each."""
    p = payments(spark, base_dir)
    r = receipts(spark, base_dir)
    near = (p["tx_id"] == r["tx_id"]) & (F.abs(p["pay_ts"] - r["receipt_ts"]) <= F.lit(wait))
    lone_p = p.join(r.where(_has_tx()), near, "left_anti").select(
        F.lit("pay").alias("side"), "tx_id", "order_id", F.col("pay_ts").alias("ts"),
        F.lit(None).cast("string").alias("pay_channel"))
    lone_r = r.join(p.where(_has_tx()), near, "left_anti").select(
        F.lit("receipt").alias("side"), "tx_id", F.lit(None).cast("long").alias("order_id"),
        F.col("receipt_ts").alias("ts"), "pay_channel")
    return lone_p.unionByName(lone_r)


RECONCILE_TIMEOUTS_SQL = """
WITH p AS (SELECT tx_id, order_id, ts FROM order_log WHERE event_type = 'pay'),
r AS (SELECT tx_id, ts, pay_channel FROM receipt_log)
SELECT 'pay' AS side, tx_id, order_id, ts, CAST(NULL AS VARCHAR) AS pay_channel FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id AND r.tx_id <> '' AND abs(r.ts - p.ts) <= 900)
UNION ALL
SELECT 'receipt', tx_id, CAST(NULL AS BIGINT), ts, pay_channel FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.tx_id = r.tx_id AND p.tx_id <> '' AND abs(r.ts - p.ts) <= 900)
"""


def order_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Epoch seconds as a timestamp, UTC+8 wall-clock text and epoch milliseconds."""
    o = read_table(spark, base_dir, "order_log")
    ts = F.timestamp_seconds("ts")
    return o.select("order_id", "event_type", ts.alias("event_ts"), local_text(ts).alias("local_text"),
                    (F.col("ts") * 1000).alias("ts_ms"))


ORDER_TIME_COLUMNS_SQL = """
SELECT order_id, event_type, make_timestamp(ts * 1000000) AS event_ts,
       strftime(make_timestamp(ts * 1000000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local_text,
       ts * 1000 AS ts_ms FROM order_log
"""

AD_CLICK_FIELDS = ["user_id", "ad_id", "province", "city", "ts"]


def parse_ad_fields(fields, line=None) -> list:
    """Typed ad-click columns and a ``valid`` flag from an array of raw fields."""
    t = [strip_ws(F.try_element_at(fields, F.lit(i + 1))) for i in range(5)]

    def is_int(c):
        return c.rlike(r"^[+-]?[0-9]+\z") & c.try_cast("bigint").isNotNull()

    valid = (F.size(fields) == 5) & is_int(t[0]) & is_int(t[1]) & is_int(t[4]) & (t[2] != "") & (t[3] != "")
    valid = F.coalesce(valid, F.lit(False))
    return [valid.alias("valid"),
            F.when(valid, t[0].try_cast("bigint")).alias("user_id"),
            F.when(valid, t[1].try_cast("bigint")).alias("ad_id"),
            F.when(valid, t[2]).alias("province"),
            F.when(valid, t[3]).alias("city"),
            F.when(valid, F.timestamp_seconds(t[4].try_cast("bigint"))).alias("click_time")]


def parse_ad_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Raw ``user_id,ad_id,province,city,ts`` lines to typed columns; ``valid`` marks lines that fit."""
    fields = F.split("line", sep, -1)
    return lines.select("line", *parse_ad_fields(fields))


def ad_click_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw ad-click line with typed fields; ``valid`` marks lines with five well-formed fields."""
    return parse_ad_lines(read_table(spark, base_dir, "ad_click_log"))


AD_VALID_SQL = """
WITH f AS (SELECT line, string_split(line, ',') AS p FROM ad_click_log),
t AS (SELECT line, len(p) AS n,
        trim(p[1], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS u,
        trim(p[2], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a,
        trim(p[3], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS pr,
        trim(p[4], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS c,
        trim(p[5], ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS s FROM f),
v AS (SELECT *, coalesce(n = 5 AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
        AND regexp_full_match(a, '[+-]?[0-9]+') AND TRY_CAST(a AS BIGINT) IS NOT NULL
        AND regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
        AND pr <> '' AND c <> '', false) AS valid FROM t)
"""

AD_CLICK_PARSE_SQL = AD_VALID_SQL + """
SELECT line, valid, CASE WHEN valid THEN CAST(u AS BIGINT) END AS user_id,
  CASE WHEN valid THEN CAST(a AS BIGINT) END AS ad_id, CASE WHEN valid THEN pr END AS province,
  CASE WHEN valid THEN c END AS city, CASE WHEN valid THEN make_timestamp(CAST(s AS BIGINT) * 1000000) END AS click_time
FROM v
"""


def count_by_province(parsed: DataFrame) -> DataFrame:
    """Valid clicks per (province, ad)."""
    return (parsed.where("valid").groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks")))


def ad_clicks_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid ad clicks per province and ad; malformed lines are left out."""
    return count_by_province(ad_click_parse(spark, base_dir))


def invalid_line_count(parsed: DataFrame) -> DataFrame:
    """The number of lines set aside as malformed (one row)."""
    return parsed.agg(F.count_if(~F.col("valid")).alias("invalid_lines"))


AD_CLICKS_BY_PROVINCE_SQL = AD_VALID_SQL + """
SELECT pr AS province, CAST(a AS BIGINT) AS ad_id, count(*) AS clicks FROM v WHERE valid GROUP BY 1, 2
"""


def ad_clicks_from_dialect(spark: SparkSession, path: str, sep: str = ";", line_sep: str = "\u0001",
                           comment: str = "#") -> DataFrame:
    """Ad clicks from delimited files with a custom field and record separator, a header and comment records."""
    from eventide.sources.files import CORRUPT, scan_csv_dialect
    raw = scan_csv_dialect(spark, path, AD_CLICK_FIELDS, sep, line_sep, header=True, comment=comment)
    fields = F.when(F.col(CORRUPT).isNull(), F.array(*AD_CLICK_FIELDS)).otherwise(F.array())
    return raw.select(*parse_ad_fields(fields))


def ad_click_invalid_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw ad-click lines were set aside as malformed (one row)."""
    return invalid_line_count(ad_click_parse(spark, base_dir))


AD_CLICK_INVALID_LINES_SQL = AD_VALID_SQL + "SELECT count(*) FILTER (WHERE NOT valid) AS invalid_lines FROM v"


def ad_click_blacklist(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Accounts that clicked one ad at least ``limit`` times within a local day, and when they reached that number."""
    clicks = ad_click_parse(spark, base_dir).where("valid")
    key = ["user_id", "ad_id", "day"]
    moments = clicks.groupBy("user_id", "ad_id", local_day("click_time").alias("day"), "click_time").agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*key).orderBy("click_time"))
    reached = moments.withColumn("so_far", so_far).groupBy(*key).agg(
        F.sum("n").alias("clicks"), F.min(F.when(F.col("so_far") >= limit, F.col("click_time"))).alias("flagged_at"))
    return reached.where(F.col("clicks") >= limit)


AD_CLICK_BLACKLIST_SQL = f"""
WITH c AS (SELECT user_id, ad_id, click_time, CAST((click_time AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS day
           FROM ({AD_CLICK_PARSE_SQL}) WHERE valid),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY click_time) AS k FROM c)
SELECT user_id, ad_id, day, count(*) AS clicks, min(click_time) FILTER (k = 100) AS flagged_at FROM n GROUP BY 1, 2, 3 HAVING count(*) >= 100
"""
