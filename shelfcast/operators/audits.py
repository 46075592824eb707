"""Data quality reports on sales, including the impact of cleaning and gaps on the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from shelfcast.columns import CATEGORY, PANEL_KEY, ITEM, MONTH, PAIR_ID, SHOP, UNITS
from shelfcast.functions.numeric import clip, null_to_zero
from shelfcast.functions.periods import month_index
from shelfcast.operators.cleaning import (
    cleaning_outcome,
    is_clean,
    merge_shops,
    canonical_shop_id,
)
from shelfcast.operators.joins import materialize_lookup, salted_lookup
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.scratch import stage


def cleaning_outcome_shares(
    sales: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly count and share of raw rows kept, or dropped by each cleaning rule."""
    by_outcome = sales.groupBy(MONTH, cleaning_outcome(settings).alias("outcome"))
    counts_df = by_outcome.agg(count("*").alias("row_count"))
    monthly_row_count = F.sum("row_count").over(Window.partitionBy(MONTH))
    return counts_df.withColumn("row_share", col("row_count") / monthly_row_count)


def find_orphan_keys(inputs: Inputs) -> DataFrame:
    """Find foreign keys missing from their dimension table, with the row count for each."""
    dimensions = inputs.listings
    foreign_keys = [
        ("daily_sales", inputs.sales, SHOP, dimensions.shops),
        ("daily_sales", inputs.sales, ITEM, dimensions.items),
        ("forecast_pairs", inputs.pairs, SHOP, dimensions.shops),
        ("forecast_pairs", inputs.pairs, ITEM, dimensions.items),
        ("catalog_items", dimensions.items, CATEGORY, dimensions.categories),
    ]

    def count_orphans(
        table_name: str, df: DataFrame, key: str, dimension_df: DataFrame
    ) -> DataFrame:
        orphans_df = df.groupBy(key).count().join(dimension_df, key, "left_anti")
        return orphans_df.select(
            lit(table_name).alias("table_name"),
            lit(key).alias("column_name"),
            col(key).alias("missing_id"),
            col("count").alias("row_count"),
        )

    return reduce(
        DataFrame.union, (count_orphans(*foreign_key) for foreign_key in foreign_keys)
    )


def duplicate_impact(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return panel cells with duplicate clean rows, with units before and after deduplication.

    Duplicates are detected before shop ids are merged, so otherwise identical rows under a shop's
    two ids count as separate sales.
    """
    dedup_key = ["sale_date", *PANEL_KEY, "item_price", "item_cnt"]
    counts_df = (
        sales.filter(is_clean(settings))
        .groupBy(*dedup_key)
        .agg(count("*").alias("copies"))
    )
    by_cell = merge_shops(counts_df, settings).groupBy(*PANEL_KEY)
    totals_df = by_cell.agg(
        F.sum(col("copies") - 1).alias("surplus_rows"),
        F.sum(col("copies") * col("item_cnt")).alias("units_all"),
        F.sum("item_cnt").alias("units_once"),
    )
    original_label = clip(col("units_all"), settings.unit_cap)
    deduped_label = clip(col("units_once"), settings.unit_cap)
    duplicates_df = totals_df.filter(col("surplus_rows") > 0)
    return duplicates_df.withColumn("label_changes", original_label != deduped_label)


def reconcile(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile monthly row counts and units from raw sales to the capped label in one scan."""
    is_valid = is_clean(settings)
    shop_id = canonical_shop_id(settings)
    units = col("units")
    # Each month's dropped rows form a single group with a null shop and item.
    group_keys = [
        MONTH,
        when(is_valid, shop_id).alias("shop"),
        when(is_valid, col(ITEM)).alias("item"),
    ]
    cells_df = sales.groupBy(*group_keys).agg(
        count("*").alias("raw_rows"),
        count_if(is_valid).alias("clean_rows"),
        count_if(is_valid & (shop_id != col(SHOP))).alias("remapped_rows"),
        F.sum(when(is_valid, col("item_cnt"))).alias("units"),
    )
    panel_rows = count_distinct("shop") * count_distinct("item")
    return cells_df.groupBy(MONTH).agg(
        *(
            F.sum(name).alias(name)
            for name in ("raw_rows", "clean_rows", "remapped_rows")
        ),
        panel_rows.alias("panel_rows"),
        (panel_rows - count(units)).alias("zero_cells"),
        count_if(units > settings.unit_cap).alias("capped_cells"),
        null_to_zero(F.sum(units)).alias("panel_units"),
        null_to_zero(F.sum(clip(units, settings.unit_cap))).alias("label_units"),
    )


def pair_coverage(pairs: DataFrame, clean_sales: DataFrame) -> DataFrame:
    """Return the last sale month of each pair, its item and its shop.

    ``pairs`` must use canonical shop ids.
    """
    pair_stats_df = clean_sales.groupBy(SHOP, ITEM).agg(
        F.max(MONTH).alias("pair_last_month"),
        count_distinct(MONTH).cast("int").alias("pair_months"),
    )
    staged_df = stage(pair_stats_df, "pair-months")
    item_stats_df = staged_df.groupBy(ITEM).agg(
        F.max("pair_last_month").alias("item_last_month")
    )
    shop_stats_df = staged_df.groupBy(SHOP).agg(
        F.max("pair_last_month").alias("shop_last_month")
    )

    def join_sales_stats(df: DataFrame) -> DataFrame:
        df = df.join(staged_df, [SHOP, ITEM], "left").join(item_stats_df, ITEM, "left")
        return df.join(materialize_lookup(shop_stats_df, "shops"), SHOP, "left")

    coverage = (
        when(col("pair_last_month").isNotNull(), "pair_sold")
        .when(col("item_last_month").isNotNull(), "sold_elsewhere")
        .otherwise("new_item")
    )
    return salted_lookup(pairs, [ITEM, SHOP], PAIR_ID, join_sales_stats).select(
        PAIR_ID,
        "pair_last_month",
        "item_last_month",
        "shop_last_month",
        null_to_zero("pair_months").alias("pair_months"),
        coverage.alias("coverage"),
    )


def series_gaps(clean_sales: DataFrame) -> DataFrame:
    """Return the first and last sale month of each shop-item series and the gaps in between."""
    previous_month = lag(MONTH).over(Window.partitionBy(ITEM, SHOP).orderBy(MONTH))
    sale_months_df = clean_sales.select(*PANEL_KEY).distinct()
    by_series = sale_months_df.withColumn(
        "gap", null_to_zero(col(MONTH) - previous_month - 1)
    ).groupBy(SHOP, ITEM)
    return by_series.agg(
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
        count("*").cast("int").alias("months_sold"),
        count_if(col("gap") > 0).cast("int").alias("gap_count"),
        F.max("gap").alias("longest_gap"),
    )


def arrival_delays(clean_sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate monthly sales by ingestion delay in months, with the cumulative share of units."""
    delay = month_index("loaded_at", settings.first_year) - col(MONTH)
    arrivals_df = clean_sales.groupBy(MONTH, delay.alias("months_late")).agg(
        count("*").alias("row_count"), F.sum("item_cnt").alias("units")
    )
    month_window = Window.partitionBy(MONTH)
    cumulative_df = arrivals_df.withColumn(
        "known", F.sum("units").over(month_window.orderBy("months_late"))
    )
    share = col("known") / max_by("known", "months_late").over(month_window)
    return cumulative_df.withColumn("known_share", share).drop("known")


def find_sudden_zeros(totals: DataFrame, min_units: float) -> DataFrame:
    """Find an item's zero-sales months at open shops, with at least ``min_units`` either side."""
    series_window = Window.partitionBy(ITEM, SHOP).orderBy(MONTH)
    skips_one_month = lead(MONTH).over(series_window) == col(MONTH) + 2
    candidates_df = totals.select(
        (col(MONTH) + 1).alias(MONTH),
        SHOP,
        ITEM,
        col(UNITS).alias("units_before"),
        when(skips_one_month, lead(UNITS).over(series_window)).alias("units_after"),
    ).filter((col("units_before") >= min_units) & (col("units_after") >= min_units))

    open_shops_df = totals.select(MONTH, SHOP).distinct()
    shop_counts_df = totals.groupBy(MONTH, ITEM).agg(count("*").alias("selling_shops"))
    zero_sales_df = candidates_df.join(
        materialize_lookup(open_shops_df, "open-shops"), [MONTH, SHOP], "left_semi"
    )
    joined_df = zero_sales_df.join(shop_counts_df, [MONTH, ITEM], "left")
    return joined_df.select(
        *candidates_df.columns, null_to_zero("selling_shops").alias("selling_shops")
    )
