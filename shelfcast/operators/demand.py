"""Demand summaries computed from sales and counts, without materializing the dense grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lag,
    log,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.columns import (
    CATEGORY,
    PANEL_KEY,
    FIRST_SALE_MONTH,
    ITEM,
    MONTH,
    PRICE,
    SHOP,
    UNITS,
)
from shelfcast.functions.numeric import clip
from shelfcast.functions.periods import month_of_year
from shelfcast.operators.grid import Grid

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def grid_sizes(clean_sales: DataFrame) -> DataFrame:
    """Compute the active shop and item counts, grid size and density for each month."""
    shops = count_distinct(SHOP)
    items = count_distinct(ITEM)
    sold = count("*")
    cells = clean_sales.select(*PANEL_KEY).distinct()
    return cells.groupBy(MONTH).agg(
        shops.alias("shop_count"),
        items.alias("item_count"),
        (shops * items).alias("grid_rows"),
        sold.alias("sold_cells"),
        (sold / (shops * items)).alias("density"),
    )


def estimate_grid_sizes(clean_sales: DataFrame) -> DataFrame:
    """Approximate ``grid_sizes`` in one scan, shuffling only a few kilobytes per month and task."""

    def approx_distinct(key: Column | str) -> Column:
        sketch = hll_sketch_agg(key, _SKETCH_BITS)
        # An unmerged sketch's estimate depends on row order. Union the sketch with itself so the
        # estimate depends only on the set of values.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    estimates = clean_sales.groupBy(MONTH).agg(
        count("*").alias("clean_rows"),
        approx_distinct(SHOP).alias("shop_estimate"),
        approx_distinct(ITEM).alias("item_estimate"),
        approx_distinct(xxhash64(SHOP, ITEM)).alias("sold_cell_estimate"),
    )
    grid_rows = col("shop_estimate") * col("item_estimate")
    return estimates.withColumn("grid_row_estimate", grid_rows)


def capped_item_months(totals: DataFrame, items: DataFrame, cap: float) -> DataFrame:
    """Count ``cells`` and sum ``units``, capped per cell, for each month and categorized item."""
    capped = totals.groupBy(MONTH, ITEM).agg(
        F.sum(clip(col(UNITS), cap)).alias("units")
    )
    cell_counts = Grid(totals).shop_counts().withColumnRenamed("shop_count", "cells")
    return capped.join(cell_counts, MONTH).join(
        items.select(ITEM, CATEGORY).dropna(), ITEM
    )


def season_profile(item_months: DataFrame) -> DataFrame:
    """Compute mean units per category and calendar month, and their ratio to the category mean."""
    monthly = item_months.groupBy(
        CATEGORY, month_of_year(MONTH).alias("month_of_year")
    ).agg(F.sum("cells").alias("cell_count"), F.sum("units").alias("units"))
    category_window = Window.partitionBy(CATEGORY)
    overall_mean = F.sum("units").over(category_window) / F.sum("cell_count").over(
        category_window
    )
    mean = col("units") / col("cell_count")
    metrics = {"mean_units": mean, "season_index": try_divide(mean, overall_mean)}
    return monthly.withColumns(metrics).drop("units")


def launch_curve(item_months: DataFrame) -> DataFrame:
    """Compute mean units per category and item age. Skip items sold in month 0 (age unknown)."""
    df = item_months.withColumn(
        FIRST_SALE_MONTH, F.min(MONTH).over(Window.partitionBy(ITEM))
    )
    age = (col(MONTH) - col(FIRST_SALE_MONTH)).alias("passed_month")
    by_age = df.filter(col(FIRST_SALE_MONTH) > 0).groupBy(CATEGORY, age)
    return by_age.agg(
        count("*").alias("item_count"),
        F.sum("cells").alias("cell_count"),
        (F.sum("units") / F.sum("cells")).alias("mean_units"),
    )


def price_elasticities(
    totals: DataFrame, items: DataFrame, min_change: float
) -> DataFrame:
    """Fit the least-squares slope of log unit changes on log price changes for each category.

    Differencing consecutive months of each shop and item removes fixed effects, such as expensive
    items and small shops selling less. The regression has no intercept.
    """
    window = Window.partitionBy(ITEM, SHOP).orderBy(MONTH)

    def log_diff(measure: str) -> Column:
        is_consecutive = lag(MONTH).over(window) == col(MONTH) - 1
        return when(is_consecutive, log(measure) - log(lag(measure).over(window)))

    price_diff = col("price")
    units_diff = col("units")
    diffs = totals.select(
        ITEM, log_diff(PRICE).alias("price"), log_diff(UNITS).alias("units")
    )
    repriced = diffs.filter(F.abs(price_diff) > min_change)
    return (
        repriced.join(items.select(ITEM, CATEGORY).dropna(), ITEM)
        .groupBy(CATEGORY)
        .agg(
            count_if(price_diff < 0).alias("price_cuts"),
            count_if(price_diff > 0).alias("price_rises"),
            (F.sum(price_diff * units_diff) / F.sum(price_diff * price_diff)).alias(
                "elasticity"
            ),
        )
    )
