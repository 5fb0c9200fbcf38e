"""Small numeric and summary expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round the way NumPy and pandas do: scale, round half to even, unscale."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives null instead of failing on a zero denominator."""
    return F.try_divide(num, den)


def share_pct(count: Column, total: Column) -> Column:
    """100 * count / total as a double, null when the total is 0."""
    return F.try_divide(count.cast("double") * F.lit(100.0), total.cast("double"))


def dominant(c: Column) -> Column:
    """Most frequent non-null value, the smallest on a tie, 'N/A' when there is none."""
    return F.coalesce(F.mode(c, True), F.lit("N/A"))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into SQL null so that it is skipped by aggregates."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
