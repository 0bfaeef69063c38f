"""Load readings of game servers, sent as comma-separated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.sqlparts import WS
from eventide.sources.messages import decode_csv_messages
from eventide.sources.tables import read_table

#: A reading: server name, epoch milliseconds and players connected.
LOAD_SCHEMA = "id string, ts bigint, vc int"
READING = ["id", "ts", "vc"]
MINUTE_MS = 60_000


def message_csv_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed columns from raw load messages; ``valid`` is false for messages that do not fit the schema."""
    messages = read_table(spark, base_dir, "metric_messages")
    return decode_csv_messages(messages, LOAD_SCHEMA).select("partition", "offset", *READING, "valid")


_FIELD = '("[^"]*(?:""[^"]*)*"|[^",][^,]*|)'


def _field(i: int) -> str:
    raw = f"regexp_extract(value, '^{_FIELD},{_FIELD},{_FIELD}$', {i})"
    return f"CASE WHEN starts_with({raw}, '\"') THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END"


def _number(i: int, kind: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({_field(i)}, {WS}), '[+-]?[0-9]+') THEN TRY_CAST(trim({_field(i)}, {WS}) AS {kind}) END"


MESSAGE_CSV_DECODE_SQL = f"""
WITH f AS (SELECT partition, "offset", {_field(1)} AS id, {_number(2, 'BIGINT')} AS ts, {_number(3, 'INTEGER')} AS vc,
                  regexp_matches(value, '^{_FIELD},{_FIELD},{_FIELD}$') AS fits FROM metric_messages),
v AS (SELECT *, fits AND ts IS NOT NULL AND vc IS NOT NULL AS valid FROM f)
SELECT partition, "offset", CASE WHEN valid THEN id END AS id, CASE WHEN valid THEN ts END AS ts,
       CASE WHEN valid THEN vc END AS vc, valid FROM v
"""


def load_readings(messages: DataFrame) -> DataFrame:
    """Valid readings with the minute that holds them."""
    start = F.col("ts") - F.pmod("ts", F.lit(MINUTE_MS))
    return decode_csv_messages(messages, LOAD_SCHEMA).where("valid").select(
        *READING, F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + MINUTE_MS).alias("window_end"))


# Load per server and minute, each distinct reading counted once.
SERVER_LOAD_MINUTES_SQL = f"""
WITH r AS (SELECT DISTINCT id, ts, vc FROM ({MESSAGE_CSV_DECODE_SQL}) WHERE valid)
SELECT id, make_timestamp((ts - ts % {MINUTE_MS}) * 1000) AS window_start,
       make_timestamp((ts - ts % {MINUTE_MS} + {MINUTE_MS}) * 1000) AS window_end,
       count(*) AS readings, CAST(sum(vc) AS BIGINT) AS vc_sum
FROM r GROUP BY ALL
"""
