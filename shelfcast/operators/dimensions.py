"""Shop, category and item dimensions used by the model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from shelfcast.columns import (
    CATEGORY,
    CITY,
    FIRST_SALE_MONTH,
    ITEM,
    MAJOR_CATEGORY,
    MONTH,
    SHOP,
)
from shelfcast.functions.text import extract_city_name, first_word, category_or_other
from shelfcast.operators.checks import require_unique
from shelfcast.operators.codes import NAME_COLUMNS, CodeBook, Dictionaries
from shelfcast.operators.encoding import add_codes, pool_and_code
from shelfcast.operators.joins import materialize_lookup
from shelfcast.parallel import run_concurrently
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import DimensionTables
from shelfcast.sources.scratch import stage


def shop_cities(shops: DataFrame) -> DataFrame:
    """Return each shop's city name and code."""
    cities = shops.select(SHOP, extract_city_name("shop_name").alias("city_name"))
    return add_codes(cities, "city_name", CITY).select(SHOP, "city_name", CITY)


def major_categories(categories: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each category's major category name (its first word, unless pooled) and code."""
    word = col("major_name")
    threshold = settings.pooling_threshold
    names = categories.select(
        CATEGORY, first_word("item_category_name").alias("major_name")
    )
    if settings.pooling == "frequency":
        encoded = pool_and_code(names, "major_name", MAJOR_CATEGORY, threshold)
    else:
        pooled = names.withColumn(
            "major_name", category_or_other(word, length(word) >= threshold)
        )
        encoded = add_codes(pooled, "major_name", MAJOR_CATEGORY)
    return encoded.select(CATEGORY, "major_name", MAJOR_CATEGORY)


def first_sales(sales: DataFrame) -> DataFrame:
    """Return each sold item's first sale month, from daily sales or monthly totals."""
    return sales.groupBy(ITEM).agg(F.min(MONTH).alias(FIRST_SALE_MONTH))


def add_first_sale(
    items: DataFrame, first_months: DataFrame, forecast_month: int
) -> DataFrame:
    """Add each item's first sale month, defaulting to the forecast month if it never sold."""
    return items.join(first_months, ITEM, "left").fillna(
        {FIRST_SALE_MONTH: forecast_month}
    )


@dataclass(frozen=True)
class Dimensions:
    """Validated, label-encoded dimension tables.

    Attributes:
        shops: ``shop_id``, ``city_name`` and ``city``.
        categories: ``item_category_id``, ``major_name`` and ``major_category``.
        items: ``item_id``, ``item_category_id`` and ``major_category``.
        names: Code-to-name mappings for ``city`` and ``major_category``.
    """

    shops: DataFrame
    categories: DataFrame
    items: DataFrame
    names: Dictionaries

    @classmethod
    def prepare(
        cls,
        tables: DimensionTables,
        settings: Settings = DEFAULTS,
        codebook: CodeBook | None = None,
    ) -> Dimensions:
        """Encode the dimension tables in sorted order, or with a saved model's ``codebook``.

        Unseen values may extend the codebook. Fails if any table has duplicate ids.
        """
        tables_by_key = {
            SHOP: tables.shops,
            ITEM: tables.items,
            CATEGORY: tables.categories,
        }

        def build_lookup(df: DataFrame, feature: str) -> DataFrame:
            return materialize_lookup(
                codebook.recode(df, feature) if codebook else df, feature
            )

        def build_categories_and_items() -> tuple[DataFrame, DataFrame]:
            categories = build_lookup(
                major_categories(tables.categories, settings), MAJOR_CATEGORY
            )
            items = tables.items.join(categories, CATEGORY, "left")
            # Stage the result: Spark overestimates join sizes and would broadcast the sales instead.
            return categories, stage(
                items.select(ITEM, CATEGORY, MAJOR_CATEGORY), "items"
            )

        _, shops, (categories, items) = run_concurrently(
            lambda: require_unique(tables_by_key),
            lambda: build_lookup(shop_cities(tables.shops), CITY),
            build_categories_and_items,
        )
        names = {
            feature: df.select(NAME_COLUMNS[feature], feature).dropna().distinct()
            for feature, df in {CITY: shops, MAJOR_CATEGORY: categories}.items()
        }
        return cls(
            shops, categories, items, codebook.dictionaries() if codebook else names
        )
