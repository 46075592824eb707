"""Column expressions for month indices and timestamps."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, year

from shelfcast.columns import MONTH


def in_months(months: Collection[int]) -> Column:
    """Build a ``month_id`` filter that supports predicate pushdown and partition pruning."""
    in_list = ", ".join(f"{month:d}" for month in sorted(months))
    return expr(f"{MONTH} IN ({in_list})") if in_list else lit(False)


def month_of_year(month: Column | str) -> Column:
    """Convert a month index to its calendar month, from 0 (January) to 11 (December)."""
    return pmod(month, lit(12))


def month_index(timestamp: Column | str, first_year: int) -> Column:
    """Return the month index of a date or timestamp, where January of ``first_year`` is 0."""
    return (year(timestamp) - first_year) * 12 + F.month(timestamp) - 1


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown."""
    return lit(text).cast("timestamp_ntz")
