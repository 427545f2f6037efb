"""Helpers for dates, timestamps, date keys and the business calendar.

Business dates are UTC dates. They are derived from epoch time, so results do not depend on the
session or system time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    lit,
    quarter,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2032, 12, 31)

# Sentinel dates for open-ended validity ranges and load watermarks.
OPEN_START = date(1900, 1, 1)
OPEN_END = date(9999, 12, 31)

FISCAL_START_MONTH = 2

# Fixed-date holidays keyed by (month, day). They are not shifted when they fall on a weekend.
HOLIDAYS = {
    (1, 1): "New Year's Day",
    (7, 4): "Independence Day",
    (12, 25): "Christmas Day",
}

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), timezone.utc)


def from_micros(micros: int) -> datetime:
    """Convert a collected ``unix_micros`` value to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (to_utc(dt) - EPOCH) // MICROSECOND


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal with microsecond precision."""
    return expr(f"timestamp_micros({to_micros(dt)})")


def fixed_day(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000, which a faulty clock can produce."""
    return expr(f"DATE '{day.isoformat()}'")


def in_time_range(
    timestamp: str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in ``[start, end)``. A bound of ``None`` leaves that side unbounded.

    Compares the column directly so that the predicate is pushed down to the Parquet scan.
    """
    start_filter = col(timestamp) >= timestamp_literal(start) if start else lit(True)
    return (
        start_filter & (col(timestamp) < timestamp_literal(end))
        if end
        else start_filter
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned tumbling window. ``duration`` is truncated to seconds."""
    return floor(unix_seconds(timestamp) / int(duration.total_seconds()))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its tumbling window, such as the UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, duration) * int(duration.total_seconds())
    )


def elapsed_units(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Return the number of complete time units elapsed from ``start`` to ``end``."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(unit // MICROSECOND)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string such as ``2025-01-31 23:59:59``, truncating fractional seconds."""
    since_epoch = unix_seconds(timestamp) * expr("INTERVAL 1 SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)


def in_calendar(day: Column) -> Column:
    """Check whether a date is within the range of the date dimension."""
    return day.between(CALENDAR_START, CALENDAR_END)


def fiscal_year(day: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal year, identified by the calendar year in which it starts."""
    return F.year(add_months(day, 1 - start_month))


def fiscal_quarter(day: Column | str, start_month: int = FISCAL_START_MONTH) -> Column:
    """Return the fiscal quarter (1 to 4)."""
    return quarter(add_months(day, 1 - start_month))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7)."""
    return weekday(day) + 1


def holiday_name(
    day: Column | str, holidays: Mapping[tuple[int, int], str] = HOLIDAYS
) -> Column:
    """Return the holiday name for a date, or null if it is not a holiday."""
    names = [
        when((F.month(day) == month) & (dayofmonth(day) == day_of_month), name)
        for (month, day_of_month), name in holidays.items()
    ]
    return coalesce(*names, lit(None).cast("string"))
