"""Jobs that clean the sales data and prepare the shop, category and item dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shelfcast.columns import CATEGORY, ITEM, MONTH, SHOP
from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.text import first_word
from shelfcast.operators.checks import require_unique
from shelfcast.operators.cleaning import clean, is_clean
from shelfcast.operators.dimensions import (
    add_first_sale,
    first_sales,
    major_categories,
    shop_cities,
)
from shelfcast.operators.encoding import pool_and_code, build_sorted_dictionary
from shelfcast.parallel import with_parallelism_for_rows
from shelfcast.plans.reading import read_clean_sales
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import read_input
from shelfcast.sources.tables import Table, resolve_output_folder


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Drop returns and outliers, merge shop IDs and write the daily sales partitioned by month."""
    table = Table(resolve_output_folder(spark, out_dir) / "clean_sales", MONTH)
    sales = read_input(spark, data_dir, "daily_sales")
    with with_parallelism_for_rows(sales):
        return table.replace(clean(sales, settings)).read()


def prepare_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each shop's city from the first word of its name and label-encode it."""
    shops = read_input(spark, data_dir, "shops")
    require_unique({SHOP: shops})
    return shop_cities(shops)


def prepare_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label-encode each category's first word as its major category, pooling short words."""
    categories = read_input(spark, data_dir, "item_categories")
    require_unique({CATEGORY: categories})
    return major_categories(categories, settings)


def bucket_rare_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label-encode each category's first word as its major category, pooling rare words."""
    return prepare_categories(spark, data_dir, replace(settings, pooling="frequency"))


def prepare_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the month of each catalog item's first valid sale, defaulting to the forecast month."""
    items = read_input(spark, data_dir, "catalog_items").select(ITEM, CATEGORY)
    require_unique({ITEM: items})
    first_sale_months = first_sales(read_clean_sales(spark, data_dir, settings))
    return add_first_sale(items, first_sale_months, settings.forecast_month)


def never_sold_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the items with no valid sales, each with its count of rows rejected during cleaning."""
    items = read_input(spark, data_dir, "catalog_items")
    sales_by_item = read_input(spark, data_dir, "daily_sales").groupBy(ITEM)
    counts = sales_by_item.agg(
        count("*").alias("rows"), count_if(is_clean(settings)).alias("kept")
    )
    unsold_items = items.join(counts, ITEM, "left").filter(null_to_zero("kept") == 0)
    return unsold_items.select(
        ITEM, CATEGORY, null_to_zero("rows").alias("rejected_rows")
    )


def major_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the first words of category names by frequency, to help decide what to pool."""
    categories = read_input(spark, data_dir, "item_categories")
    item_counts = read_input(spark, data_dir, "catalog_items").groupBy(CATEGORY).count()
    word_counts = (
        categories.join(item_counts, CATEGORY, "left")
        .groupBy(first_word("item_category_name").alias("first_word"))
        .agg(
            count("*").alias("category_count"),
            null_to_zero(F.sum("count")).alias("item_count"),
        )
    )
    sort_key = (-col("category_count")).alias("rarity")
    ranked_df = build_sorted_dictionary(word_counts.select(sort_key, "*"), "place")
    return ranked_df.select(
        *word_counts.columns, (col("place") + 1).alias("frequency_rank")
    )


def encode_item_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label-encode each item name's first word, pooling rare words; cardinality is unbounded."""
    items = read_input(spark, data_dir, "catalog_items")
    words = items.select(ITEM, first_word("item_name").alias("word_class"))
    encoded_df = pool_and_code(
        words, "word_class", "word_code", settings.pooling_threshold
    )
    return encoded_df.select(ITEM, "word_class", "word_code")
