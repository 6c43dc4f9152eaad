"""Small column expressions shared by the reports: rates, bands, flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double") * 100.0, _col(denominator).cast("double"))


def band(value: Column | str, high: float, medium: float) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low' (strict comparisons)."""
    v = _col(value)
    return F.when(v > high, "high").when(v > medium, "medium").otherwise("low")


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (null counts as 0)."""
    return F.when(cond, 1).otherwise(0)


def money(c: Column | str) -> Column:
    """A decimal money value as double for output."""
    return _col(c).cast("double")


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero, then output as double."""
    return F.round(_col(c), digits).cast("double")
