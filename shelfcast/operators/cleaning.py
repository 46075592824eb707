"""Filter out returns and outliers, and map shop aliases to canonical ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfcast.columns import SHOP
from shelfcast.functions.numeric import nan_to_null, strictly_between
from shelfcast.settings import DEFAULTS, Settings

KEPT = "kept"


def is_clean(settings: Settings = DEFAULTS) -> Column:
    """Return true for sales within the price and quantity bounds, and false or null otherwise."""
    price_in_bounds = strictly_between(col("item_price"), settings.price_bounds)
    return price_in_bounds & strictly_between(col("item_cnt"), settings.unit_bounds)


def cleaning_outcome(settings: Settings = DEFAULTS) -> Column:
    """Return the first rule a sale violates, such as ``price_low``, or ``kept`` if it is valid."""

    def check_bounds(prefix: str, value: Column, bounds: tuple[float, float]) -> Column:
        return (
            when(nan_to_null(value).isNull(), f"{prefix}_missing")
            .when(value <= bounds[0], f"{prefix}_low")
            .when(value >= bounds[1], f"{prefix}_high")
        )

    return coalesce(
        check_bounds("price", col("item_price"), settings.price_bounds),
        check_bounds("units", col("item_cnt"), settings.unit_bounds),
        lit(KEPT),
    )


def canonical_shop_id(settings: Settings = DEFAULTS) -> Column:
    """Return the row's shop id with aliases resolved to the canonical id."""
    shop_id = col(SHOP)
    alias_cases = [
        when(shop_id == alias, canonical_id)
        for alias, canonical_id in settings.shop_aliases.items()
    ]
    return coalesce(*alias_cases, shop_id)


def merge_shops(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return df.withColumn(SHOP, canonical_shop_id(settings))


def clean(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter out-of-bounds sales and map shop ids to their canonical ids.

    Returns are dropped rather than netted against sales. Duplicates are kept.
    """
    return merge_shops(sales.filter(is_clean(settings)), settings)
