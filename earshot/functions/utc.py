"""UTC date and time expressions, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def as_utc(value: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight; naive datetimes are assumed to be UTC."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time(), UTC)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    return F.lit(as_utc(value))


def in_time_range(column: str, start: date | datetime, end: date | datetime) -> Column:
    """Check whether ``column`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (F.col(column) >= timestamp_literal(start)) & (
        F.col(column) < timestamp_literal(end)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    return F.floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
