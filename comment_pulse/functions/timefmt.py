"""Rendering and parsing of post times.

All arithmetic is done on epoch seconds and microseconds, so the results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86400 * 1_000_000

# Text of a post time: local wall clock plus a signed +HH:MM offset.
POST_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
DAY_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def format_post_time(instant: Column, offset_minutes: Column) -> Column:
    """Local wall-clock text of ``instant`` with its UTC offset.

    ``'yyyy-MM-dd HH:mm:ss'`` followed by ``+HH:MM`` or ``-HH:MM``; a null
    offset counts as UTC and UTC is written ``+00:00``, never ``Z``.
    Fractional seconds are dropped.
    """
    off = F.coalesce(offset_minutes, F.lit(0)).cast("long")
    local = F.unix_seconds(instant) + off * 60
    day = F.floor(local / SECONDS_PER_DAY)
    secs = local - day * SECONDS_PER_DAY
    absoff = F.abs(off)
    return F.format_string(
        "%s %02d:%02d:%02d%s%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"),
        F.when(off < 0, F.lit("-")).otherwise(F.lit("+")),
        (absoff / 60).cast("int"), (absoff % 60).cast("int"))


def parse_post_time(text: Column) -> Column:
    """The UTC instant of a post-time text, or null when it is not exactly
    ``yyyy-MM-dd HH:mm:ss`` plus a ``+HH:MM``/``-HH:MM`` offset."""
    return F.when(text.rlike(POST_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssxxx")))


def local_day(text: Column) -> Column:
    """The calendar date written in the first ten characters of a post-time
    text, without applying its offset; null when they are not a valid date."""
    return F.when(text.rlike(DAY_PREFIX_PATTERN),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / MICROS_PER_DAY).cast("int"))
