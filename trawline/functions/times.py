"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime.fromtimestamp(0, UTC)
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def add_seconds(timestamp: Column, seconds: Column | float) -> Column:
    """Add seconds to a timestamp, rounding to the nearest microsecond."""
    micros = F.round(lit(seconds).cast("double") * MICROS_PER_SECOND).cast("long")
    return timestamp_micros(unix_micros(timestamp) + micros)


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add minutes to a timestamp."""
    return add_seconds(timestamp, minutes * 60)


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def floor_to_interval(timestamp: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    midnight = unix_seconds(floor_to_interval(timestamp, SECONDS_PER_DAY))
    return date_from_unix_date((midnight / SECONDS_PER_DAY).cast("int"))


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the epoch."""
    return (timestamp - EPOCH) // timedelta(microseconds=1)
