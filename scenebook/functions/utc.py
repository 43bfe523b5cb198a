"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    try_multiply,
    try_subtract,
    unix_date,
    unix_micros,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Matches a valid HHMMSS time of day, excluding leap seconds.
CLOCK_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"

# By default, Spark writes JSON timestamps with only millisecond precision.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_epoch_micros(dt: datetime) -> int:
    return (to_utc(dt) - EPOCH) // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    return timestamp_micros(lit(to_epoch_micros(dt)))


def is_before(timestamp_col: str, cutoff: datetime | None) -> Column:
    """Check whether a timestamp is before `cutoff`. Always true if `cutoff` is None."""
    return (
        lit(True) if cutoff is None else col(timestamp_col) < timestamp_literal(cutoff)
    )


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + interval // MICROSECOND)


def _floor_div(unit: timedelta, microseconds: Column) -> Column:
    unit_micros = lit(unit // MICROSECOND)
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def elapsed(unit: timedelta, start: Column | str, end: Column | str) -> Column:
    """Return the number of whole units from `start` to `end`, rounded down."""
    return _floor_div(unit, unix_micros(end) - unix_micros(start))


def period_number(unit: timedelta, timestamp: Column | str) -> Column:
    """Return the number of whole units since the Unix epoch."""
    return _floor_div(unit, unix_micros(timestamp))


def period_start(unit: timedelta, timestamp: Column | str) -> Column:
    return timestamp_micros(period_number(unit, timestamp) * (unit // MICROSECOND))


def day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(DAY, timestamp).cast("int"))


def month(timestamp: Column | str) -> Column:
    return trunc(day(timestamp), "month")


def combine_date_time(date: Column, hhmmss: Column) -> Column:
    """Combine a date and an HHMMSS string into a timestamp."""
    hour, minute, second = (
        substring(hhmmss, start, 2).try_cast("int") for start in (1, 3, 5)
    )
    return timestamp_seconds(
        unix_date(date).cast("bigint") * 86_400 + hour * 3600 + minute * 60 + second
    )


def start_of_day(date: Column) -> Column:
    return timestamp_seconds(unix_date(date).cast("bigint") * 86_400)


def from_epoch_ms(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def duration_ms(start_ms: Column, end_ms: Column) -> Column:
    """Return the milliseconds between two epoch times, or null if either is null or the end precedes the start."""
    return when(end_ms >= start_ms, try_subtract(end_ms, start_ms))
