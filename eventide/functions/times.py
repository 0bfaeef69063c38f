"""Parsing times written in several layouts.

Each layout is gated by a regular expression of its exact shape, so a value is
read by exactly one layout and anything that fits none (or names an impossible
date) becomes null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.columns import LOCAL_OFFSET_SECONDS, MICROS, strip_ws

# Wall-clock layouts tried in this order: (shape, Spark datetime pattern).
WALL_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$", "yyyy/MM/dd HH:mm:ss"),
    (r"^\d{14}$", "yyyyMMddHHmmss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{8}$", "yyyyMMdd"),
]
EPOCH_SECONDS_SHAPE = r"^\d{10}$"
EPOCH_MILLIS_SHAPE = r"^\d{13}$"


def parse_multi_layout(c: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Instant of a time text given as local wall time in one of ``WALL_LAYOUTS`` or as epoch digits."""
    s = strip_ws(c)
    wall = None
    for shape, pattern in WALL_LAYOUTS:
        parsed = F.try_to_timestamp(s, F.lit(pattern))
        wall = F.when(s.rlike(shape), parsed) if wall is None else wall.when(s.rlike(shape), parsed)
    wall_instant = F.timestamp_micros(F.unix_micros(wall.otherwise(None)) - F.lit(offset_seconds * MICROS))
    return (F.when(s.rlike(EPOCH_SECONDS_SHAPE), F.timestamp_seconds(s.cast("long")))
            .when(s.rlike(EPOCH_MILLIS_SHAPE), F.timestamp_millis(s.cast("long")))
            .otherwise(wall_instant))


# Layouts accepted by ``time_convert``: epoch seconds, epoch milliseconds and these text layouts (local wall time).
TEXT_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss": r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyy/MM/dd HH:mm:ss": r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$",
    "yyyyMMddHHmmss": r"^\d{14}$",
    "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$",
    "yyyy/MM/dd": r"^\d{4}/\d{2}/\d{2}$",
    "yyyyMMdd": r"^\d{8}$",
}


def time_convert(c: Column, from_fmt: str, to_fmt: str, on_invalid: str = "null",
                 offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Rewrite a time between ``epoch_s``, ``epoch_ms`` and the ``TEXT_LAYOUTS`` (local wall time).

    Unparsable values become null (``on_invalid='null'``) or are kept as they
    are (``'keep'``). The result is text.
    """
    s = strip_ws(c)
    if from_fmt == "epoch_s":
        instant = F.when(s.rlike(r"^-?\d+$"), F.timestamp_seconds(s.try_cast("long")))
    elif from_fmt == "epoch_ms":
        instant = F.when(s.rlike(r"^-?\d+$"), F.timestamp_millis(s.try_cast("long")))
    else:
        wall = F.when(s.rlike(TEXT_LAYOUTS[from_fmt]), F.try_to_timestamp(s, F.lit(from_fmt)))
        instant = F.timestamp_micros(F.unix_micros(wall) - F.lit(offset_seconds * MICROS))
    if to_fmt == "epoch_s":
        out = F.unix_seconds(instant).cast("string")
    elif to_fmt == "epoch_ms":
        out = F.unix_millis(instant).cast("string")
    else:
        out = F.date_format(F.timestamp_micros(F.unix_micros(instant) + F.lit(offset_seconds * MICROS)), to_fmt)
    return F.coalesce(out, c) if on_invalid == "keep" else out


def event_time(df, ts: str, delay: str):
    """Declare ``ts`` as event time with a bounded-delay watermark (largest time seen minus ``delay``)."""
    return df.withColumn(ts, F.col(ts).cast("timestamp")).withWatermark(ts, delay)
