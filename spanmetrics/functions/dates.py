"""Month arithmetic as native column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(col: str | Column) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_c(col), "month")


def month_index(col: str | Column) -> Column:
    """year * 12 + month, so month differences are plain subtraction."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c)


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts or any day)."""
    return month_index(later) - month_index(earlier)


def weekday_monday_first(col: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(_c(col)) + 1


def date_lit(value: date) -> Column:
    return F.lit(value).cast("date")


def month_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last``; empty when first > last.

    ``sequence`` rejects a start after the stop, so the bounds are checked first.
    """
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
