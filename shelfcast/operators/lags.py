"""Lag features based on calendar month offsets.

Series have gaps, so the previous row is not necessarily the previous month. Each value is instead
shifted forward by each offset; a lag is missing if its source month has no data.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from shelfcast.columns import MONTH
from shelfcast.functions.periods import in_months


def lag_column(measure: str, offset: int) -> str:
    return f"{measure}_lag_{offset}"


def source_months(months: Collection[int], offsets: Collection[int]) -> set[int]:
    """Return the months needed to compute lags for ``months``."""
    return {month - offset for month in months for offset in offsets}


def lag_table(
    df: DataFrame,
    measures: Sequence[str],
    series_keys: Sequence[str],
    offsets: Collection[int],
    months: Collection[int] | None = None,
) -> DataFrame:
    """Compute ``<measure>_lag_<offset>`` for each measure and offset, one row per month and series.

    Args:
        df: The values by month. Rows with the same series and month are summed.
        measures: The numeric columns to lag.
        series_keys: The columns that identify a series.
        offsets: The lag offsets in months; 0 is the current month.
        months: The output months; defaults to all months with at least one source row.
    """
    sorted_offsets = sorted(set(offsets))
    if not sorted_offsets or sorted_offsets[0] < 0:
        raise ValueError(f"lags look back by zero or more months, got {list(offsets)}")
    if months is not None:
        df = df.filter(in_months(source_months(months, sorted_offsets)))
    shifted = df.withColumn("distance", explode(lit(sorted_offsets)))
    shifted = shifted.withColumn(MONTH, col(MONTH) + col("distance"))
    if months is not None:
        shifted = shifted.filter(in_months(months))
    lags = [
        expr(
            f"sum(if(distance = {offset}, {measure}, NULL)) AS {lag_column(measure, offset)}"
        )
        for measure in measures
        for offset in sorted_offsets
    ]
    return shifted.groupBy(MONTH, *series_keys).agg(*lags)


def add_lags(
    df: DataFrame, measure: str, series_keys: Sequence[str], offsets: Collection[int]
) -> DataFrame:
    """Add a measure's lag columns to every row, filling missing values with 0."""
    lagged = df.join(
        lag_table(df, [measure], series_keys, offsets), [MONTH, *series_keys], "left"
    )
    return lagged.fillna(0, subset=[lag_column(measure, offset) for offset in offsets])
