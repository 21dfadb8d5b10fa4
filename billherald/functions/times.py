"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime.fromtimestamp(0, timezone.utc)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(instant) / width.total_seconds())


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, timedelta(days=1)).cast("int"))


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def add_days(instant: Column | str, days: Column | int) -> Column:
    """Add fixed 24-hour days to a timestamp, regardless of daylight saving transitions."""
    return add_micros(instant, lit(days).cast("bigint") * MICROS_PER_DAY)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def format_month(date_col: Column | str, month_offset: Column | int = 0) -> Column:
    """Add ``month_offset`` months to a date and format it as MM-yyyy for messages; return '' for a null date."""
    return coalesce(date_format(add_months(date_col, month_offset), "MM-yyyy"), lit(""))
