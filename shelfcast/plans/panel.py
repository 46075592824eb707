"""Jobs that compute totals, sizes, means and lags for the month-shop-item grid."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast import columns as c
from shelfcast.columns import (
    CATEGORY,
    PANEL_KEY,
    CITY,
    ITEM,
    MEASURES,
    MONTH,
    SHOP,
    UNITS,
)
from shelfcast.functions.text import extract_city_name
from shelfcast.operators import demand
from shelfcast.operators.cleaning import merge_shops
from shelfcast.operators.dimensions import shop_cities
from shelfcast.operators.grid import Grid, check_key_lists
from shelfcast.operators.joins import materialize_lookup
from shelfcast.operators.lags import add_lags, lag_column
from shelfcast.operators.totals import monthly_totals, stage_closed_months
from shelfcast.plans.reading import (
    read_clean_sales,
    read_monthly_totals,
    read_monthly_units,
    with_partitions_for_sales,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import read_input
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import Table, resolve_output_folder

_DEFAULT_KEY_LISTS = ((MONTH, SHOP), (MONTH, CATEGORY), (MONTH, CATEGORY, CITY))
_SHORT_NAMES = {UNITS: "units", c.PRICE: "price", c.TRANSACTION_COUNT: "rows"}
_KEY_NAMES = {SHOP: "shop", CITY: "city", ITEM: "item", CATEGORY: "category"}


def monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cleaned sales by month, shop and item, without zero-filling."""
    return read_monthly_totals(spark, data_dir, settings)


def monthly_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the full zero-filled grid, with the forecast pairs appended."""
    totals = read_monthly_totals(spark, data_dir, settings)
    with with_partitions_for_sales(spark, data_dir):
        grid = Grid(stage_closed_months(totals, settings.forecast_month))
    pairs = merge_shops(read_input(spark, data_dir, "forecast_pairs"), settings)
    forecast_df = pairs.withColumn(MONTH, lit(settings.forecast_month))
    panel = grid.cells(MEASURES).unionByName(forecast_df, allowMissingColumns=True)
    panel = grid.for_monthly_files(
        panel.fillna(0, subset=MEASURES).select(*c.ROW_KEY, *MEASURES)
    )
    return (
        Table(resolve_output_folder(spark, out_dir) / "monthly_panel", MONTH)
        .replace(panel)
        .read()
    )


def active_grid_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each month's active shops and items to size the panel before building it."""
    return demand.grid_sizes(read_clean_sales(spark, data_dir, settings))


def approx_grid_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each month's panel size from sketches, as a cheap check before building it."""
    return demand.estimate_grid_sizes(read_clean_sales(spark, data_dir, settings))


def item_month_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each item's monthly units over all active shops, zeros included."""
    return Grid(read_monthly_units(spark, data_dir, settings)).means([ITEM])


def item_city_month_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each item's monthly units over each city's active shops, zeros included."""
    shops = read_input(spark, data_dir, "shops")
    cities = shops.select(SHOP, extract_city_name("shop_name").alias("city_name"))
    return Grid(read_monthly_units(spark, data_dir, settings), cities).means(
        [ITEM, "city_name"]
    )


def shop_category_month_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each shop's monthly units over a category's active items, and add lagged means."""
    items = read_input(spark, data_dir, "catalog_items").select(ITEM, CATEGORY)
    grid = Grid(read_monthly_units(spark, data_dir, settings), item_attributes=items)
    means = grid.means([SHOP, CATEGORY]).withColumn("mean", col("mean_units"))
    return add_lags(means, "mean", [SHOP, CATEGORY], settings.lag_offsets).drop("mean")


def mean_encode_panel(
    spark: SparkSession,
    data_dir: str,
    key_lists: Sequence[Sequence[str]] = _DEFAULT_KEY_LISTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mean-encode the panel, adding the mean monthly units for each grouping in ``key_lists``.

    A key list is ``month_id`` followed by one or two of ``shop_id``, ``city``, ``item_id`` and
    ``item_category_id``.
    """
    check_key_lists(key_lists)
    cities = shop_cities(read_input(spark, data_dir, "shops")).select(SHOP, CITY)
    items = read_input(spark, data_dir, "catalog_items").select(ITEM, CATEGORY)
    grid = Grid(read_monthly_units(spark, data_dir, settings), cities, items)
    encoded_df = grid.cells_with_means(key_lists)
    return encoded_df.select(
        *PANEL_KEY, UNITS, *(c.mean_column_name(keys[1:]) for keys in key_lists)
    )


def period_lags(
    spark: SparkSession,
    data_dir: str,
    measure: str = UNITS,
    series: Sequence[str] = (SHOP, ITEM),
    offsets: Sequence[int] = (1, 2, 3, 12),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add lag columns for a monthly measure, filling missing lags with 0.

    Shop-item series cover the full grid; shop-only and item-only series cover only the months with
    sales. For series by city or category, see ``attribute_series_lags``.
    """
    _require_allowed([measure], _SHORT_NAMES)
    _require_allowed(series, (SHOP, ITEM))
    totals = monthly_totals(read_clean_sales(spark, data_dir, settings), series)
    totals = totals.select(MONTH, *series, measure)
    if set(series) == {SHOP, ITEM}:
        with with_partitions_for_sales(spark, data_dir):
            lagged_df = Grid(stage(totals, "totals")).lagged_cells(measure, offsets)
    else:
        lagged_df = add_lags(totals, measure, series, offsets)
    rename_map = {
        lag_column(measure, offset): lag_column(_SHORT_NAMES[measure], offset)
        for offset in offsets
    }
    return lagged_df.select(*totals.columns, *rename_map).withColumnsRenamed(rename_map)


def attribute_series_lags(
    spark: SparkSession,
    data_dir: str,
    measure: str = UNITS,
    series: Sequence[Sequence[str]] = ((SHOP, CATEGORY), (ITEM, CITY)),
    offsets: Sequence[int] = (1, 2, 3, 12),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add lagged group means to each panel row, so that new items and shops also get lag features.

    A series is keyed by a subset of ``shop_id``, ``city``, ``item_id`` and ``item_category_id``.
    Its monthly value is the mean of ``measure`` over its grid cells, zeros included, whether or not
    the row's own shop-item pair was present in that month.
    """
    _require_allowed([measure], _SHORT_NAMES)
    _require_allowed([key for keys in series for key in keys], _KEY_NAMES)
    keys_by_series = {
        "_".join(_KEY_NAMES[key] for key in keys): list(keys) for keys in series
    }
    totals = read_monthly_totals(spark, data_dir, settings).select(
        *PANEL_KEY, col(measure).alias(UNITS)
    )
    shops = read_input(spark, data_dir, "shops")
    cities = materialize_lookup(shop_cities(shops).select(SHOP, CITY), "shops")
    items = read_input(spark, data_dir, "catalog_items").select(ITEM, CATEGORY)
    pairs = merge_shops(read_input(spark, data_dir, "forecast_pairs"), settings)
    with with_partitions_for_sales(spark, data_dir):
        grid = Grid(stage_closed_months(totals, settings.forecast_month), cities, items)
        lagged_df = grid.series_lags(
            keys_by_series, offsets, pairs, settings.forecast_month
        )
    lag_columns = [
        lag_column(name, offset) for name in keys_by_series for offset in offsets
    ]
    return lagged_df.select(*c.ROW_KEY, CATEGORY, CITY, *lag_columns)


def _require_allowed(names: Sequence[str], allowed: Collection[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(f"{', '.join(unknown)} must be one of {list(allowed)}")
