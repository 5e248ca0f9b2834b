"""UTC time bucketing and formatting, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
)

from stridewind.functions.numbers import floor_divide

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_MILLISECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def to_microseconds(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // timedelta(microseconds=1)


def format_duration(length: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{length // timedelta(milliseconds=1)} milliseconds"


def period_start(timestamp: Column | str, length: timedelta) -> Column:
    """Return the start of the epoch-aligned period that contains the timestamp."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(length)))
    )


def arrival_minute() -> Column:
    """Return ``arrival_ts`` truncated to the minute, aliased as ``window_start``."""
    return period_start("arrival_ts", MINUTE).alias("window_start")


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), to_microseconds(DAY))
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format the timestamp as ISO 8601 in UTC, truncated to milliseconds, e.g. ``2024-03-30T21:05:09.120Z``.

    ``date_format`` would use the session time zone, whereas ``to_csv`` accepts an explicit one.
    """
    return to_csv(
        struct(timestamp), {"timeZone": "UTC", "timestampFormat": ISO_MILLISECONDS}
    )
