"""Reusable aggregation pieces for the report jobs."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def money_sum(col: str | Column, over: WindowSpec | None = None) -> Column:
    """Sum of a money column as double, of a group or ``over`` a window. Amounts are added as DECIMAL(38,6), so the result
    doesn't depend on the order of rows; what that type can't hold (smaller parts, huge
    amounts, NaN) is added as double."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    exact = F.when(F.abs(c) < 1e15, c.cast("decimal(38,6)"))
    total = lambda x: F.sum(x) if over is None else F.sum(x).over(over)
    return total(F.when(c.isNotNull(), F.coalesce(exact, F.lit(0)))).cast("double") + total(c - F.coalesce(exact.cast("double"), F.lit(0.0)))


def month_start(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as DATE."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def space_trimmed(col: str) -> Column:
    """A text with leading and trailing spaces removed."""
    return F.trim(F.col(col))
