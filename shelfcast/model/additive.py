"""An explainable baseline: units = overall mean + item effect + shop effect + season effect.

The model is fitted by backfitting: each factor in turn is set to the mean residual of the others.
A month's grid is the cross join of its shops and items, so an item depends on the other factors only
through their monthly sums. Each iteration therefore reads one row per item and per shop instead of
the full grid, and passes one aggregate per month to the next update.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, explode, lit, sort_array

from shelfcast.columns import ITEM, MONTH, SHOP, UNITS
from shelfcast.parallel import run_concurrently
from shelfcast.sources.scratch import stage, create_summary_df

_SCHEMA = "factor string, level_id bigint, cell_count bigint, effect double"


def fit_additive_effects(labels: DataFrame, months: range, sweeps: int) -> DataFrame:
    """Return the fitted effect and cell count of every item, shop and season.

    Effects are initialized to 0.

    Args:
        labels: Materialized monthly totals for ``months``, with capped units.
        months: The months whose grid is fitted.
        sweeps: Number of backfitting iterations. Each updates items, then shops, then seasons.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    spark = labels.sparkSession
    units_by_month = dict(labels.groupBy(MONTH).agg(F.sum(UNITS)).collect())
    if not units_by_month:
        return create_summary_df(spark, [], _SCHEMA)
    items, shops = run_concurrently(
        lambda: _Factor(labels, ITEM, months), lambda: _Factor(labels, SHOP, months)
    )
    units = np.array([units_by_month.get(month, 0.0) for month in months])
    cell_counts = items.active * shops.active
    mean = units.sum() / cell_counts.sum()
    season_ids = np.array(months) % 12
    season_cell_counts = np.bincount(season_ids, cell_counts)

    season_effects, shop_sums = np.zeros(len(season_cell_counts)), np.zeros(len(months))
    for _ in range(sweeps):
        baseline = mean + season_effects[season_ids]
        item_effects = items.effects(shops.active, shops.active * baseline + shop_sums)
        item_sums = items.sum_by_month(item_effects)
        shop_effects = shops.effects(items.active, items.active * baseline + item_sums)
        shop_sums = shops.sum_by_month(shop_effects)
        residuals = (
            units
            - cell_counts * mean
            - shops.active * item_sums
            - items.active * shop_sums
        )
        season_effects = np.bincount(season_ids, residuals) / np.maximum(
            season_cell_counts, 1
        )

    season_rows = [
        ("season", season, int(count), float(season_effects[season]))
        for season, count in enumerate(season_cell_counts)
        if count
    ]
    columns = ("level_id", "cell_count", "effect")
    return (
        item_effects.select(lit("item").alias("factor"), *columns)
        .union(shop_effects.select(lit("shop"), *columns))
        .union(create_summary_df(spark, season_rows, _SCHEMA))
    )


class _Factor:
    """The item or shop factor, with each level's total units and active month indices.

    Attributes:
        active: The number of active levels in each month.
    """

    def __init__(self, labels: DataFrame, key: str, months: range) -> None:
        self._month_count = len(months)
        monthly = labels.groupBy(col(key).alias("level_id"), MONTH).agg(
            F.sum(UNITS).alias(UNITS)
        )
        levels = monthly.groupBy("level_id").agg(
            F.sum(UNITS).alias(UNITS),
            sort_array(collect_list(col(MONTH) - months.start)).alias("months"),
        )
        self._levels = stage(levels, "levels")
        self.active = self.sum_by_month(self._levels.withColumn("effect", lit(1.0)))

    def effects(
        self, cells_by_month: np.ndarray, explained_units: np.ndarray
    ) -> DataFrame:
        """Compute each level's mean residual from its monthly cell counts and explained units."""
        cell_count = _sum_over_active_months(cells_by_month)
        effect = (col(UNITS) - _sum_over_active_months(explained_units)) / cell_count
        return self._levels.withColumns(
            {"cell_count": cell_count.cast("bigint"), "effect": effect}
        )

    def sum_by_month(self, effects: DataFrame) -> np.ndarray:
        """Sum the effects of the active levels in each month."""
        exploded = effects.select("effect", explode("months").alias("position"))
        sums = dict(exploded.groupBy("position").agg(F.sum("effect")).collect())
        return np.array(
            [sums.get(position, 0.0) for position in range(self._month_count)]
        )


def _sum_over_active_months(monthly_values: np.ndarray) -> Column:
    values = lit(monthly_values)
    return aggregate("months", lit(0.0), lambda acc, position: acc + values[position])
