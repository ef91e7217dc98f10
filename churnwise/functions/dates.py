"""Month arithmetic on DateType columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c) -> Column:
    """First day of the month of a date, as a date (not a timestamp)."""
    return F.trunc(_col(c), "month")


def next_month(c) -> Column:
    """First day of the month after the month of ``c``."""
    return F.add_months(month_start(c), 1)


def first_covered_month(start) -> Column:
    """First month start on or after ``start``: its own month when it starts on
    the 1st, otherwise the next month."""
    return F.add_months(month_start(F.date_sub(_col(start), 1)), 1)


def months_since(later, earlier) -> Column:
    """Whole months from ``earlier`` to ``later``, counted on year and month
    numbers only (12 x years + months); negative when ``later`` is earlier."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))).cast("int")


def month_name(c) -> Column:
    """English month name, right-padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(c), "MMMM"), 9, " ")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp instant in UTC, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_sequence(lo, hi) -> Column:
    """Array of month starts from ``lo`` to ``hi`` inclusive (both month starts)."""
    return F.sequence(_col(lo), _col(hi), F.expr("INTERVAL 1 MONTH"))
