"""Expressions for reporting periods and times of day. All are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    dayofweek,
    last_day,
    lit,
    sequence,
    timestamp_add,
    trunc,
)

from tallyword.functions.columns import ColumnOrName, as_column

UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def in_last_days(day: ColumnOrName, days: int, as_of: date) -> Column:
    """Check whether `day` is at most `days` days before `as_of`. Dates after `as_of` also match."""
    return as_column(day) >= as_of - timedelta(days=days)


def in_last_months(day: ColumnOrName, months: int, as_of: date) -> Column:
    """Check whether `day` is at most `months` calendar months before `as_of`. Dates after `as_of` also match."""
    return as_column(day) >= add_months(lit(as_of), -months)


def since_month_start(day: ColumnOrName, as_of: date) -> Column:
    """Check whether `day` is in the month of `as_of` or later."""
    return as_column(day) >= as_of.replace(day=1)


def in_month(day: ColumnOrName, as_of: date) -> Column:
    """Check whether `day` is in the month of `as_of`, using a range filter to allow predicate pushdown."""
    return as_column(day).between(as_of.replace(day=1), last_day(lit(as_of)))


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month as a date."""
    return trunc(day, "month")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekday(day: ColumnOrName) -> Column:
    """Check whether `day` is Monday to Friday."""
    return day_of_week(day).between(1, 5)


def consecutive_days(
    anchor_date: date, num_days: int, backward: bool = False
) -> Column:
    """Return an ascending array of `num_days` dates starting on `anchor_date`, or ending on it if `backward`."""
    if num_days < 1:
        raise ValueError("a calendar needs at least one day")
    span = timedelta(days=num_days - 1)
    start_date = anchor_date - span if backward else anchor_date
    return sequence(lit(start_date), lit(start_date + span))


def hour_of(seconds_since_midnight: ColumnOrName) -> Column:
    """Extract the hour from a time of day."""
    return (as_column(seconds_since_midnight) / 3600).cast("int")


def time_from_parts(hour: Column, minute: Column, second: Column | int = 0) -> Column:
    """Build a time of day as seconds since midnight."""
    return (hour * 3600 + minute * 60 + second).cast("int")


def timestamp_from_parts(
    day: ColumnOrName, seconds_since_midnight: ColumnOrName
) -> Column:
    """Build a TIMESTAMP_NTZ from a date and a time of day."""
    return timestamp_add(
        "SECOND", seconds_since_midnight, as_column(day).cast("timestamp_ntz")
    )
