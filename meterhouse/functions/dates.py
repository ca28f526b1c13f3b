"""Expressions for dates and ``TIMESTAMP_NTZ`` values, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.scalars import column


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def timestamp_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a ``datetime``, or for a date at midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00:00."""
    return column(day).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(day), "month")


def month_end(day: Column | str) -> Column:
    return F.last_day(day_of(day))


def month_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return timestamps for 00:00:00 on the month's first day and 23:59:59 on its last day."""
    first_day = month_start(day)
    return start_of_day(first_day), start_of_day(F.add_months(first_day, 1)) - interval(
        timedelta(seconds=1)
    )


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two ``TIMESTAMP_NTZ`` values as a decimal with microsecond precision."""
    return (column(end) - column(start)).cast("interval second").cast("decimal(18,6)")


def explode_days(first: Column, last: Column) -> Column:
    """Generate one row per date from ``first`` to ``last`` inclusive; none if ``first > last`` or either is null."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_months(first: Column, last: Column) -> Column:
    """Generate one row per month between two month start dates, inclusive; none if ``first > last``."""
    return F.explode(
        F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    )
