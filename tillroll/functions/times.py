"""Date and time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    make_date,
    month,
    trunc,
    unix_date,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MINUTES_PER_DAY = 1440

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return expr(f"INTERVAL {int(num_days)} DAYS")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)") / 60).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``, with second precision."""
    return (end - start).cast("long") / (60 * MINUTES_PER_DAY)


def descending_time_key(time: Column) -> Column:
    """Return a key that sorts the latest timestamp first, for use in structs compared in ascending order."""
    return expr(EPOCH) - time


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(time, "month")


def month_number(time: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(time) * 12 + month(time) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def month_label(time: str) -> Column:
    """Format the month and year in English, e.g. 'Mar 2024'."""
    return expr(f"monthname(`{time}`) || ' ' || lpad(year(`{time}`), 4, '0')")


def weekday_name(time: str) -> Column:
    """Return the English weekday name, e.g. 'Monday'."""
    return expr(f"array{WEEKDAYS}[weekday(`{time}`)]")


def minute_number(time: str = "invoice_date") -> Column:
    """Return the number of minutes since the Unix epoch."""
    return expr(f"CAST(`{time}` - {EPOCH} AS bigint) div 60")


def day_number(time: str = "invoice_date") -> Column:
    """Return the number of days since the Unix epoch."""
    return unix_date(col(time).cast("date"))


def is_on_days(time: str, day_numbers: Iterable[int]) -> Column:
    """Check whether the timestamp falls on one of the given epoch days."""
    days_sql = ", ".join(str(int(day)) for day in sorted(day_numbers))
    return (
        expr(f"unix_date(CAST(`{time}` AS date)) IN ({days_sql})")
        if days_sql
        else lit(False)
    )
