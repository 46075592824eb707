"""Prediction intervals calibrated on the model's errors on held-out data.

Uses split conformal prediction, calibrated separately for each band of predicted values, because
a forecast of ten units has a far larger error than a forecast near zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, greatest, least, lit, log2

from shelfcast.columns import PREDICTION, UNITS
from shelfcast.functions.numeric import clip
from shelfcast.operators.profiling import quantiles
from shelfcast.sources.scratch import stage

# Band boundaries halve from the cap downwards; the last band holds all remaining predictions.
BANDS = 9
# Quantile levels are expressed in millionths.
_LEVELS = 1_000_000


def add_intervals(
    forecasts_df: DataFrame, calibration_df: DataFrame, coverage: float, cap: float
) -> DataFrame:
    """Add ``low_units`` and ``high_units`` bounds that should cover about ``coverage`` of actuals.

    Both DataFrames must have predictions in [0, cap], and ``calibration_df`` also needs the label.
    The interval uses the k-th smallest and k-th largest of a band's n errors, where k is
    ``floor((n + 1) * (1 - coverage) / 2)`` and n is reported as ``calibration_rows``. If k is 0,
    there are too few errors to guarantee the coverage, and the interval falls back to [0, cap].
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie strictly between 0 and 1")
    prediction = col(PREDICTION)
    band = _prediction_band(cap).alias("band")
    errors_df = calibration_df.select(band, (col(UNITS) - prediction).alias("value"))
    errors_df = stage(errors_df.groupBy("band", "value").count(), "errors")
    counts = dict(errors_df.groupBy("band").sum("count").collect())
    levels_by_band = [
        _levels(counts.get(band_idx, 0), coverage) for band_idx in range(BANDS)
    ]
    distinct_levels = sorted(
        {0, *(level for levels in levels_by_band for level in levels)}
    )
    rows = quantiles(errors_df, ["band"], distinct_levels, _LEVELS).collect()
    error_quantiles = {(row.band, row.level): row.quantile_value for row in rows}
    offsets = [
        [error_quantiles[band_idx, level] for level in levels]
        or [-float(cap), float(cap)]
        for band_idx, levels in enumerate(levels_by_band)
    ]

    def get_by_band(values: list) -> Column:
        return lit(values)[_prediction_band(cap).cast("int")]

    low, high = (
        clip(prediction + get_by_band(list(side)), cap)
        for side in zip(*offsets, strict=True)
    )
    return forecasts_df.withColumns(
        {
            "low_units": least(low, prediction),
            "high_units": greatest(high, prediction),
            "calibration_rows": get_by_band(
                [counts.get(i, 0) for i in range(BANDS)]
            ).cast("bigint"),
        }
    )


def _levels(num_errors: int, coverage: float) -> list[int]:
    """Return a band's lower and upper quantile levels, or ``[]`` if it has too few errors."""
    k = math.floor(round((num_errors + 1) * (1 - coverage) / 2, 9))
    return [rank * _LEVELS // num_errors for rank in (k, num_errors + 1 - k) if k]


def _prediction_band(cap: float) -> Column:
    min_prediction = cap / 2 ** (BANDS - 1)
    return floor(log2(cap / greatest(col(PREDICTION), lit(min_prediction))))
