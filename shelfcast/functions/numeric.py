"""Arithmetic that is safe for nulls, NaN and zero divisors under ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when


def clip(value: Column, high: float, low: float = 0.0) -> Column:
    """Clip a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        when(value > high, float(high)).when(value < low, float(low)).otherwise(value)
    )


def strictly_between(value: Column, bounds: tuple[float, float]) -> Column:
    """Check if a value is in the open interval. NaN sorts above every number, so it is excluded."""
    low, high = bounds
    return (value > low) & (value < high)


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return null_to_zero(try_divide(numerator, denominator))


def row_mean(values: Sequence[Column]) -> Column:
    return sum(values[1:], values[0]) / len(values)


def differs(left: Column, right: Column, tolerance: float) -> Column:
    """Check if the values differ by more than ``tolerance``, or exactly one of them is null."""
    return coalesce(F.abs(left - right) > tolerance, left.isNull() != right.isNull())
