"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its period, with periods aligned to the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(period))))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / timedelta(days=1).total_seconds()).cast("int")
    )


def utc_monday(timestamp: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return trunc(utc_date(timestamp), "week")
