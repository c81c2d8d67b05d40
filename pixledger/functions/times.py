"""Date and time arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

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

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // _MICROSECOND


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    return duration_to_micros(
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)) - _EPOCH
    )


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + micros * _MICROSECOND


def instant(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(moment)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of the given duration that contains the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(duration_to_micros(duration))))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")
