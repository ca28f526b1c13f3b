"""Reporting periods: ranges of consecutive days or months, indexed from 0.

A period is the closed interval ``[lo, hi]``. For a day, both bounds are its midnight; a month runs from midnight on
its first day to 23:59:59 on its last. Period indexes are computed arithmetically, so no job joins a calendar table.
"""

from abc import ABC, abstractmethod
from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.dates import (
    start_of_day,
    explode_days,
    explode_months,
    interval,
    month_bounds,
    month_end,
    months_apart,
)

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


@dataclass(frozen=True)
class Periods(ABC):
    """The periods covering the dates from ``first`` to ``last``, inclusive. Empty if ``first`` is after ``last``."""

    first: date
    last: date

    GAP: ClassVar[timedelta]
    """The time from one period's ``hi`` to the next one's ``lo``."""

    @abstractmethod
    def labels(self) -> list[date]:
        """Return the date that labels each period in exports."""

    @abstractmethod
    def label(self, start: Column) -> Column:
        """Return the label of the period that begins on the date ``start``."""

    @abstractmethod
    def start(self, index: Column) -> Column:
        """Return the start date of the period at ``index``."""

    @abstractmethod
    def bounds(self, start: Column) -> tuple[Column, Column]:
        """Return the ``lo`` and ``hi`` bounds of the period that begins on the date ``start``."""

    @abstractmethod
    def each(self, first: Column, last: Column) -> Column:
        """Generate one row per period start date, from ``first`` to ``last`` inclusive. Both must be start dates."""

    @abstractmethod
    def last_begun(self, timestamp: Column) -> Column:
        """Return the index of the last period with ``lo <= timestamp``, which may be past either end of the range."""

    def last_begun_before(self, timestamp: Column) -> Column:
        """Return the index of the last period with ``lo < timestamp``."""
        return self.last_begun(timestamp - interval(TIMESTAMP_RESOLUTION))

    def first_reaching(self, timestamp: Column) -> Column:
        """Return the index of the first period with ``hi >= timestamp``."""
        return self.last_begun(timestamp + interval(self.GAP - TIMESTAMP_RESOLUTION))

    @property
    def count(self) -> int:
        return len(self.labels())

    @property
    def lo(self) -> Column:
        return self.bounds(self.start(F.lit(0)))[0]

    @property
    def hi(self) -> Column:
        return self.bounds(self.start(F.lit(self.count - 1)))[1]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per period with ``period`` (start date), ``lo``, ``hi`` and ``export_date`` (label)."""
        start = self.start(F.col("id").cast("int"))
        lo, hi = self.bounds(start)
        return spark.range(0, self.count, numPartitions=1).select(
            start.alias("period"),
            lo.alias("lo"),
            hi.alias("hi"),
            self.label(start).alias("export_date"),
        )


class Days(Periods):
    """Daily periods, each consisting of a single timestamp at midnight."""

    GAP = timedelta(days=1)

    def labels(self) -> list[date]:
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def label(self, start: Column) -> Column:
        return start

    def start(self, index: Column) -> Column:
        return F.date_add(F.lit(self.first), index)

    def bounds(self, start: Column) -> tuple[Column, Column]:
        return start_of_day(start), start_of_day(start)

    def each(self, first: Column, last: Column) -> Column:
        return explode_days(first, last)

    def last_begun(self, timestamp: Column) -> Column:
        return F.datediff(timestamp.cast("date"), F.lit(self.first))

    def contain(self, date_col: str) -> Column:
        """Check whether a date column is within the range, using a filter that supports predicate pushdown."""
        return F.col(date_col).between(self.first, self.last)


class Months(Periods):
    """Calendar months, labelled with their last day."""

    GAP = timedelta(seconds=1)

    def labels(self) -> list[date]:
        month_ends, day = [], self.first
        while day <= self.last:
            month_ends.append(_get_month_end(day))
            day = month_ends[-1] + timedelta(days=1)
        return month_ends

    def label(self, start: Column) -> Column:
        return month_end(start)

    def start(self, index: Column) -> Column:
        return F.add_months(F.lit(self.first.replace(day=1)), index)

    def bounds(self, start: Column) -> tuple[Column, Column]:
        return month_bounds(start)

    def each(self, first: Column, last: Column) -> Column:
        return explode_months(first, last)

    def last_begun(self, timestamp: Column) -> Column:
        return months_apart(F.lit(self.first), timestamp.cast("date"))

    def quarters(self) -> list["Months"]:
        """Group these months by calendar quarter."""
        groups = (
            list(group)
            for _, group in groupby(
                self.labels(), lambda end: (end.year, (end.month - 1) // 3)
            )
        )
        return [
            Months(month_ends[0].replace(day=1), month_ends[-1])
            for month_ends in groups
        ]

    def year_before(self) -> "Months":
        return Months(
            *(day.replace(year=day.year - 1, day=1) for day in (self.first, self.last))
        )

    def days(self) -> Days:
        """Return the range of all days in these months."""
        if not self.count:
            return Days(self.first, self.last)
        return Days(self.first.replace(day=1), _get_month_end(self.last))


def _get_month_end(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])
