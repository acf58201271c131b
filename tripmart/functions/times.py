"""Timestamp parsing, differences and bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
DAYS_PER_WEEK = 7
HOURS_PER_WEEK = DAYS_PER_WEEK * 24

# An ISO date with an optional time and UTC offset. Spark's cast alone would also accept a bare
# year or time of day and fill in the missing fields.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?\z"
)


def parse_time(text: Column) -> Column:
    """Parse an ISO string as a timestamp. Invalid timestamps and other formats return null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_index(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width bucket containing ``timestamp``."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(timestamp, "month")


def hour_of_week(timestamp: Column) -> Column:
    """Return the hour of the week, from 0 (Sunday 00:00) to 167."""
    return (F.dayofweek(timestamp) - 1) * 24 + F.hour(timestamp)
