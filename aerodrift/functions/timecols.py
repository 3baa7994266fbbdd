"""Zone-free timestamp arithmetic and time-of-day parsing.

All timestamps are `timestamp_ntz`.  Differences and offsets go through
`timestampdiff` / `timestampadd`, which never consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a naive timestamp."""
    return F.timestamp_diff("SECOND", _epoch(), ts)


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """ts plus a (possibly fractional) number of seconds, kept to microseconds."""
    secs = (seconds if isinstance(seconds, Column) else F.lit(seconds)).cast("double")
    return F.timestamp_add("MICROSECOND", F.round(secs * MICROS_PER_SECOND).cast("long"), ts)


def add_days(ts: Column, days: Column | int) -> Column:
    return F.timestamp_add("DAY", days if isinstance(days, Column) else F.lit(days), ts)


def chunk_of(ts: Column, width_seconds: int) -> Column:
    """Index of the fixed-width time chunk holding ts (floor division)."""
    return F.floor(epoch_seconds(ts) / F.lit(width_seconds)).cast("long")


def time_of_day_seconds(text: Column) -> Column:
    """Seconds after midnight of an exact `HH:MM:SS` string, else NULL.

    The shape check uses plain string functions (two colons at fixed places,
    digits everywhere else), which is much cheaper than a regular expression.
    """
    s = F.trim(text)
    shape = ((F.length(s) == 8) & (F.translate(s, "0123456789", "") == "::")
             & (F.substring(s, 3, 1) == ":") & (F.substring(s, 6, 1) == ":"))
    hh = F.substring(s, 1, 2).cast("int")
    mm = F.substring(s, 4, 2).cast("int")
    ss = F.substring(s, 7, 2).cast("int")
    return F.when(shape, F.when((hh < 24) & (mm < 60) & (ss < 60), hh * 3600 + mm * 60 + ss))


def last_token(text: Column) -> Column:
    """Last whitespace-separated token of a string ('' when there is none)."""
    spaced = F.translate(text, "\t\n\r\f", "    ")
    return F.substring_index(F.trim(spaced), " ", -1)


def date_at_seconds(day: Column, seconds: Column) -> Column:
    """Naive timestamp `day` 00:00:00 plus `seconds`."""
    return F.timestamp_add("SECOND", seconds.cast("long"), day.cast("timestamp_ntz"))


def parse_yyyymmdd(text: Column) -> Column:
    """Date of an exact 8-digit yyyyMMdd string, else NULL."""
    t = F.substring(text, 1, 8)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(t, F.lit("yyyyMMdd")).cast("date"))
