"""Product-click messages: decoding and the hourly top-products ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.rank import top_n
from eventide.operators.related import related_items
from eventide.session import ensure_checkpoint_dir
from eventide.sources.messages import decode_json_messages
from eventide.sources.tables import read_table

# The four string members of a product-click message.
CLICK_SCHEMA = "userID string, eventType string, eventTime string, productID string"


def click_counts_by_hour(messages: DataFrame) -> DataFrame:
    """Clicks per (text hour, product): non-null users counted, copies counted again."""
    decoded = decode_json_messages(messages, CLICK_SCHEMA)
    clicks = decoded.where(F.col("valid") & (F.col("eventType") == "click") & F.col("eventTime").isNotNull())
    return (clicks
            .groupBy(F.substring("eventTime", 1, 13).alias("datetime_hour"), F.col("productID").alias("product_id"))
            .agg(F.count("userID").alias("user_cnt")))


def rank_hourly(counts: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n(counts, ["datetime_hour"],
                   [F.col("user_cnt").desc(), F.col("product_id").asc_nulls_last()], n, rank_col="rk")
    return ranked.select("datetime_hour", "product_id", "user_cnt", F.col("rk").cast("int").alias("rk"))


def hourly_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top three products per hour by click count, keyed by (datetime_hour, rk)."""
    return rank_hourly(click_counts_by_hour(read_table(spark, base_dir, "click_messages").select("value")))


HOURLY_TOP_PRODUCTS_SQL = """
WITH raw AS (
  SELECT value, coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false) AS ok
  FROM click_messages
), m AS (
  SELECT CASE WHEN ok THEN json_extract_string(value, '$.eventType') END AS event_type,
         CASE WHEN ok THEN json_extract_string(value, '$.eventTime') END AS event_time,
         CASE WHEN ok THEN json_extract_string(value, '$.productID') END AS product_id,
         CASE WHEN ok THEN json_extract_string(value, '$.userID') END AS user_id
  FROM raw WHERE ok
), c AS (
  SELECT substr(event_time, 1, 13) AS datetime_hour, product_id, count(user_id) AS user_cnt
  FROM m WHERE event_type = 'click' AND event_time IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY datetime_hour ORDER BY user_cnt DESC, product_id ASC NULLS LAST) AS rk
  FROM c
)
SELECT datetime_hour, product_id, CAST(user_cnt AS BIGINT) AS user_cnt, CAST(rk AS INTEGER) AS rk
FROM r WHERE rk <= 3
"""


def click_message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed columns from raw click messages; ``valid`` is false for values that are not JSON objects."""
    msgs = read_table(spark, base_dir, "click_messages").select("partition", "offset", "value")
    d = decode_json_messages(msgs, CLICK_SCHEMA)
    t = F.col("eventTime")
    wall = F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    event_time = F.timestamp_micros(F.unix_micros(wall) - F.lit(8 * 3600 * 1_000_000))
    return d.select(
        "partition", "offset",
        F.when(F.col("valid"), F.col("userID")).alias("user_id"),
        F.when(F.col("valid"), F.col("eventType")).alias("event_type"),
        F.when(F.col("valid"), event_time).alias("event_time"),
        F.when(F.col("valid"), F.col("productID")).alias("product_id"),
        "valid",
    )


CLICK_MESSAGE_DECODE_SQL = """
WITH m AS (
  SELECT partition, "offset", value,
         coalesce((CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT', false) AS valid
  FROM click_messages
)
SELECT partition, "offset",
  CASE WHEN valid THEN json_extract_string(value, '$.userID') END AS user_id,
  CASE WHEN valid THEN json_extract_string(value, '$.eventType') END AS event_type,
  CASE WHEN valid THEN coalesce(try_strptime(json_extract_string(value, '$.eventTime'), '%Y-%m-%d %H:%M:%S'),
                                try_strptime(json_extract_string(value, '$.eventTime'), '%Y-%m-%dT%H:%M:%S'))
                       - INTERVAL 8 HOUR END AS event_time,
  CASE WHEN valid THEN json_extract_string(value, '$.productID') END AS product_id,
  valid
FROM m
"""


def shop_conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the users who clicked it, then put it in the cart, then bought it."""
    events = click_message_decode(spark, base_dir).where("user_id is not null and product_id is not null and event_time is not null")
    pair = ["product_id", "user_id"]
    first = events.where(F.col("event_type").isin("click", "cart", "buy")).select(*pair, "event_type", "event_time").distinct()
    each = Window.partitionBy(*pair)
    for step, kind, since in (("clicked", "click", None), ("carted", "cart", "clicked"), ("bought", "buy", "carted")):
        counts = F.col("event_type") == kind
        if since:
            counts &= F.col("event_time") >= F.col(since)
        first = first.withColumn(step, F.min(F.when(counts, F.col("event_time"))).over(each))
    users = first.select(*pair, "clicked", "carted", "bought").distinct().where("clicked is not null")
    return users.groupBy("product_id").agg(*(F.count(c).alias(c) for c in ("clicked", "carted", "bought")))


SHOP_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (SELECT * FROM ({CLICK_MESSAGE_DECODE_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL),
a AS (SELECT product_id, user_id, min(event_time) AS t FROM e WHERE event_type = 'click' GROUP BY 1, 2),
b AS (SELECT product_id, user_id, min(event_time) AS t FROM e JOIN a USING (product_id, user_id) WHERE event_type = 'cart' AND event_time >= a.t GROUP BY 1, 2),
c AS (SELECT product_id, user_id, min(event_time) AS t FROM e JOIN b USING (product_id, user_id) WHERE event_type = 'buy' AND event_time >= b.t GROUP BY 1, 2)
SELECT a.product_id, count(*) AS clicked, count(b.t) AS carted, count(c.t) AS bought
FROM a LEFT JOIN b USING (product_id, user_id) LEFT JOIN c USING (product_id, user_id) GROUP BY 1
"""


def related_products(spark: SparkSession, base_dir: str, busy: int = 1000) -> DataFrame:
    """For each product, the five others that share most of its clicking users ("users also looked at")."""
    clicks = click_message_decode(spark, base_dir).where("event_type = 'click' and user_id is not null and product_id is not null")
    ensure_checkpoint_dir(spark)
    uses = clicks.select(F.col("user_id").alias("user"), F.col("product_id").alias("item")).distinct().checkpoint()
    found = related_items(uses, 5, busy)
    return found.select(F.col("item").alias("product_id"), "rank", F.col("related").alias("related_id"), "users", "share")


RELATED_PRODUCTS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, product_id FROM ({CLICK_MESSAGE_DECODE_SQL})
           WHERE event_type = 'click' AND user_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS users FROM c a JOIN c b USING (user_id)
      WHERE a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT p.*, users / (s.n + t.n - users) AS share FROM p JOIN s USING (product_id) JOIN s t ON t.product_id = related_id),
k AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY share DESC, users DESC, related_id) AS rank FROM r)
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_id, users, share FROM k WHERE rank <= 5
"""
