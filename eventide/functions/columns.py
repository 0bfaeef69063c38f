"""Small column expressions used across jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Local days and wall clocks use an explicit UTC offset and
epoch arithmetic, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds' local wall clock is UTC+8 (eight hours east of UTC).
LOCAL_OFFSET_SECONDS = 8 * 3600
MICROS = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null, the empty string and the text ``null``."""
    c = col(c)
    return c.isNull() | (c == F.lit("")) | (c == F.lit("null"))


def not_blank(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit("null"))


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(not_blank(c), c)


# Characters removed by ``strip_ws``: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: str | Column) -> Column:
    """Remove white space from both ends (``trim`` alone removes only spaces)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def norm_action(c: str | Column = "action") -> Column:
    """Action names are compared with white space trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def epoch_seconds(ts: str | Column) -> Column:
    return F.unix_seconds(col(ts))


def local_day(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of a timestamp in the zone ``offset_seconds`` east of UTC."""
    days = F.floor((F.unix_micros(col(ts)) + F.lit(offset_seconds * MICROS)) / F.lit(86400 * MICROS))
    return F.date_from_unix_date(days.cast("int"))


def local_day_from_epoch(seconds: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    days = F.floor((col(seconds) + F.lit(offset_seconds)) / F.lit(86400))
    return F.date_from_unix_date(days.cast("int"))


def local_wall(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The instant shifted by the zone offset, as a timestamp (its UTC reading is the wall clock)."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.lit(offset_seconds * MICROS))


def local_text(ts: str | Column, layout: str = "yyyy-MM-dd HH:mm:ss",
               offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Wall-clock text in the local zone. Relies on the UTC session zone set by ``build_session``."""
    return F.date_format(local_wall(ts, offset_seconds), layout)


def bucket_start(ts: str | Column, size_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``size_seconds`` holding ``ts`` (shifted by ``offset_seconds``)."""
    us = F.unix_micros(col(ts))
    size = size_seconds * MICROS
    off = offset_seconds * MICROS
    return F.timestamp_micros(us - F.pmod(us - F.lit(off), F.lit(size)))


def bucket_start_epoch(seconds: str | Column, size_seconds: int) -> Column:
    s = col(seconds)
    return s - F.pmod(s, F.lit(size_seconds))


def next_local_midnight(ts: str | Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """First instant strictly after ``ts`` that is 00:00 local time."""
    day_us = 86400 * MICROS
    us = F.unix_micros(col(ts)) + F.lit(offset_seconds * MICROS)
    nxt = (F.floor(us / F.lit(day_us)) + 1) * F.lit(day_us) - F.lit(offset_seconds * MICROS)
    return F.timestamp_micros(nxt.cast("long"))


def seconds_to_ts(seconds: str | Column) -> Column:
    return F.timestamp_seconds(col(seconds))


def decimal_text(c: str | Column) -> Column:
    """Integer column as decimal text."""
    return col(c).cast("string")
