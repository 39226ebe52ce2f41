"""Timestamp and UTC date helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a timezone-aware datetime to epoch microseconds."""
    if isinstance(value, datetime):
        if value.utcoffset() is None:
            raise ValueError(f"{value} names no instant: give it a time zone")
        value -= EPOCH
    return value // timedelta(microseconds=1)


def midnight(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time(), UTC)


def month_starts(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` through the month of `end`."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [date(month // 12, month % 12 + 1, 1) for month in months]


def instant(value: datetime) -> Column:
    return from_micros(to_micros(value))


def from_micros(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration. Adding an interval would count days in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_day(timestamp: Column) -> Column:
    days = floor_divide(F.unix_micros(timestamp), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def ceil_to_utc_day(timestamp: Column) -> Column:
    """Return the first UTC day that begins at or after the timestamp."""
    return utc_day(add_duration(timestamp, timedelta(days=1, microseconds=-1)))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format as UTC ISO 8601, e.g. 2025-06-30T08:05:00+00:00. Nonzero fractions use six digits."""
    utc_string = F.timestamp_add(
        "MICROSECOND",
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY)),
        utc_day(timestamp).cast("timestamp_ntz"),
    ).cast("string")
    padded = F.when(utc_string.contains("."), F.rpad(utc_string, 26, "0")).otherwise(
        utc_string
    )
    return F.concat(F.replace(padded, F.lit(" "), F.lit("T")), F.lit("+00:00"))
