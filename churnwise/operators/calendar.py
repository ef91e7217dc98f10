"""Month calendar dimension.

The calendar spans the billing data: from the earliest start month to the
latest month of ``coalesce(end_date, as_of)``. It is not capped at ``as_of``
(a later end date extends it) and may stop before ``as_of`` when no end date is
missing. Its size is the number of months in that span, which depends on the
dates, never on the row count, so joining it by broadcast is always safe.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import AS_OF
from churnwise.functions.dates import month_name, month_sequence, month_start


@dataclass(frozen=True)
class MonthRange:
    """First and last calendar month (first days); both None without data."""

    first: dt.date | None
    last: dt.date | None

    @property
    def empty(self) -> bool:
        return self.first is None or self.last is None

    @property
    def n_months(self) -> int:
        if self.empty:
            return 0
        return (self.last.year - self.first.year) * 12 + self.last.month - self.first.month + 1

    def first_lit(self) -> Column:
        return F.lit(self.first).cast("date")

    def last_lit(self) -> Column:
        return F.lit(self.last).cast("date")

    def last_day_lit(self) -> Column:
        return F.last_day(self.last_lit())

    def contains_day(self, day: Column) -> Column:
        """True when the date lies in a calendar month; written as a plain
        range on the column so that Parquet scans can skip row groups."""
        if self.empty:
            return F.lit(False)
        return (day >= self.first_lit()) & (day <= self.last_day_lit())


def month_bounds(subscriptions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One-row aggregate: ``lo`` and ``hi`` month of the calendar."""
    return subscriptions.agg(
        F.min(month_start("start_date")).alias("lo"),
        F.max(month_start(F.coalesce(F.col("end_date"), F.lit(as_of).cast("date")))).alias("hi"),
    )


def month_range(subscriptions: DataFrame, as_of: dt.date = AS_OF) -> MonthRange:
    """Compute the calendar span with one global aggregate (two dates come back
    to the driver, whatever the data size)."""
    row = month_bounds(subscriptions, as_of).first()
    return MonthRange(row["lo"], row["hi"])


def calendar_from_range(spark: SparkSession, months: MonthRange) -> DataFrame:
    """Calendar rows (month, year, month_name) for a known span."""
    base = spark.range(months.n_months).select(
        F.add_months(F.lit(months.first).cast("date"), F.col("id").cast("int")).alias("month")
    ) if not months.empty else spark.range(0).select(F.lit(None).cast("date").alias("month"))
    return _decorate(base)


def _decorate(months: DataFrame) -> DataFrame:
    return months.select(
        "month",
        F.year("month").cast("int").alias("year"),
        month_name("month").alias("month_name"),
    )


def calendar_months(subscriptions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Calendar dimension (month date, year int, month_name string), lazily:
    one global aggregate over two date columns, then a month sequence."""
    seq = month_bounds(subscriptions, as_of).select(F.explode(month_sequence("lo", "hi")).alias("month"))
    return _decorate(seq)
