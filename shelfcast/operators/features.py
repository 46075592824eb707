"""The feature table: one row per grid cell and per shop-item pair to forecast."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.columns import (
    PANEL_KEY,
    FIRST_SALE_MONTH,
    ITEM_CITY_MEAN,
    ITEM_MEAN,
    ITEM_MEAN_TREND,
    MONTH,
    ROW_KEY,
    SHOP_CATEGORY_MEAN,
    UNITS,
    feature_column_names,
    lag_column_names,
    ratio_column_names,
)
from shelfcast.functions.numeric import clip, ratio_or_zero, row_mean
from shelfcast.functions.periods import month_of_year
from shelfcast.operators.cleaning import clean, merge_shops
from shelfcast.operators.codes import CodeBook
from shelfcast.operators.dimensions import Dimensions, first_sales
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.layouts import BUCKET
from shelfcast.operators.totals import monthly_totals, stage_closed_months
from shelfcast.parallel import run_concurrently, with_parallelism_for_rows
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs

_UNIT_MEASURES = (UNITS, ITEM_MEAN, ITEM_CITY_MEAN, SHOP_CATEGORY_MEAN)

# A wave (batch of buckets) shuffles only its own items' totals, but scans all totals and launches a
# task for every bucket. Use few waves, each with enough buckets to keep the cores busy.
_MAX_WAVES, _WAVE_BUCKETS_PER_CORE = 4, 6


def finalize_features(
    df: DataFrame, settings: Settings = DEFAULTS, *extra_cols: str
) -> DataFrame:
    """Cap the units, derive trend, age and season, and drop columns that would leak the label.

    Order matters: the item trend averages uncapped lags, while the ratios use capped lags.
    Additional columns are retained only if listed in ``extra_cols``.
    """
    num_lags = len(settings.lag_offsets)
    cap = settings.unit_cap
    lag_cols = [
        name
        for measure in _UNIT_MEASURES
        for name in lag_column_names(measure, num_lags)
    ]
    capped = {name: clip(col(name), cap) for name in (UNITS, *lag_cols)}
    trend = row_mean([col(name) for name in lag_column_names(ITEM_MEAN, num_lags)])

    adjacent_lags = pairwise(col(name) for name in lag_column_names(UNITS, num_lags))
    ratios = [ratio_or_zero(newer, older) for newer, older in adjacent_lags]
    derived = {
        **dict(zip(ratio_column_names(num_lags), ratios, strict=True)),
        ITEM_MEAN_TREND: clip(col(ITEM_MEAN_TREND), cap),
        "is_new_item": col(FIRST_SALE_MONTH).eqNullSafe(col(MONTH)),
        "passed_month": col(MONTH) - col(FIRST_SALE_MONTH),
        "month": month_of_year(MONTH),
    }
    feature_cols = [
        name for name in feature_column_names(num_lags) if name not in PANEL_KEY
    ]
    return (
        df.withColumns({**capped, ITEM_MEAN_TREND: trend})
        .withColumns(derived)
        .select(*ROW_KEY, UNITS, *feature_cols, *extra_cols)
    )


class RangePartitionedRows(NamedTuple):
    """Feature rows in ``count`` partitions, one per ``BUCKET``, covering ascending item ranges.

    ``waves`` holds batches that each populate some of the partitions and leave the rest empty.
    ``outline`` holds all rows without the label and lags, and is far cheaper to compute.
    """

    waves: list[DataFrame]
    outline: DataFrame
    count: int


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds feature rows for any of the months that its history covers."""

    totals: DataFrame
    history: SalesHistory
    dimensions: Dimensions
    pairs: DataFrame | None
    settings: Settings

    @classmethod
    def from_inputs(
        cls,
        inputs: Inputs,
        settings: Settings = DEFAULTS,
        months: Collection[int] | None = None,
        codebook: CodeBook | None = None,
    ) -> FeatureBuilder:
        """Clean and aggregate the raw sales in a single scan. ``months`` defaults to all.

        Rows to be scored by a saved model must be encoded with that model's ``codebook``.
        """
        sales = clean(inputs.sales, settings)
        with with_parallelism_for_rows(inputs.sales):
            totals, dimensions = run_concurrently(
                lambda: stage_closed_months(
                    monthly_totals(sales), settings.forecast_month
                ),
                lambda: Dimensions.prepare(inputs.listings, settings, codebook),
            )
        return cls.from_totals(totals, dimensions, inputs.pairs, settings, months)

    @classmethod
    def from_totals(
        cls,
        totals: DataFrame,
        dimensions: Dimensions,
        pairs: DataFrame | None,
        settings: Settings = DEFAULTS,
        months: Collection[int] | None = None,
    ) -> FeatureBuilder:
        """Create a builder from stored monthly totals. Only the forecast month needs ``pairs``."""
        months = settings.feature_months if months is None else months
        history = SalesHistory.build(
            totals, first_sales(totals), dimensions, settings, months
        )
        return cls(totals, history, dimensions, pairs, settings)

    @property
    def merged_pairs(self) -> DataFrame:
        if self.pairs is None:
            raise ValueError("rows of the forecast month need pairs to forecast")
        return merge_shops(self.pairs, self.settings)

    def lagged_rows(self, months: Collection[int] | None = None) -> DataFrame:
        """Return rows with their current-month measures, attributes and uncapped lags."""
        months = self.history.months if months is None else set(months)
        forecast_month = self.settings.forecast_month
        if forecast_month not in months:
            return self.history.grid_rows(months)
        future = self.history.pair_rows(self.merged_pairs, forecast_month)
        past_months = months - {forecast_month}
        return (
            self.history.grid_rows(past_months).union(future) if past_months else future
        )

    def rows(self, months: Collection[int] | None = None) -> DataFrame:
        """Return the final rows with the key, ``id``, label and feature columns."""
        return finalize_features(self.lagged_rows(months), self.settings)

    def ranged_rows(self, months: Collection[int]) -> RangePartitionedRows:
        """Return range-partitioned ``rows`` for labelled months. Needs ``history.fits_strips``."""
        grid, cells = self.history.grid.in_ranges(months)
        buckets_per_core = (
            grid.bucket_count / cells.sparkSession.sparkContext.defaultParallelism
        )
        wave_count = min(
            max(int(buckets_per_core / _WAVE_BUCKETS_PER_CORE), 1), _MAX_WAVES
        )
        waves = []
        for totals in grid.strips.in_waves(self.history.totals, wave_count):
            lagged = replace(self.history, grid=grid, totals=totals).grid_rows(
                months, BUCKET
            )
            waves.append(finalize_features(lagged, self.settings, BUCKET))
        base_rows = cells.withColumn("month", month_of_year(MONTH))
        return RangePartitionedRows(waves, base_rows, grid.bucket_count)

    def for_monthly_files(self, df: DataFrame) -> DataFrame:
        return self.history.grid.for_monthly_files(df)
