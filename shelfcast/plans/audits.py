"""Data quality jobs that audit the forecast inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.columns import CATEGORY, ITEM
from shelfcast.operators import audits
from shelfcast.operators.cleaning import KEPT, clean, cleaning_outcome, merge_shops
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.profiling import quantiles, value_counts
from shelfcast.parallel import with_parallelism_for_rows
from shelfcast.plans.reading import read_clean_sales, read_monthly_units
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import Inputs, read_input, read_loaded_sales
from shelfcast.sources.scratch import stage
from shelfcast.sources.tables import Table, resolve_output_folder


def sales_rejection_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report how many rows each cleaning rule rejects per month, and write the rejected rows."""
    sales = read_input(spark, data_dir, "daily_sales")
    classified_df = sales.withColumn("outcome", cleaning_outcome(settings))
    rejected_df = classified_df.filter(col("outcome") != KEPT)
    Table(resolve_output_folder(spark, out_dir) / "rejected_sales").replace(rejected_df)
    return audits.cleaning_outcome_shares(sales, settings)


def unlisted_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop, item and category ids missing from their dimensions; they cause null features."""
    return audits.find_orphan_keys(Inputs.read(spark, data_dir))


def repeated_sales_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the cells whose units, and possibly label, are inflated by duplicate sales rows."""
    sales = read_input(spark, data_dir, "daily_sales")
    with with_parallelism_for_rows(sales):
        return stage(audits.duplicate_impact(sales, settings), "repeats")


def panel_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each month's row counts and units, from the raw sales to the capped label."""
    sales = read_input(spark, data_dir, "daily_sales")
    with with_parallelism_for_rows(sales):
        return stage(audits.reconcile(sales, settings), "reconciliation")


def forecast_pair_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how much sales history is available for each shop-item pair to forecast."""
    pairs = merge_shops(read_input(spark, data_dir, "forecast_pairs"), settings)
    return audits.pair_coverage(pairs, read_clean_sales(spark, data_dir, settings))


def series_gap_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the gaps in each shop-item sales series, since gaps produce zero-valued lags."""
    return audits.series_gaps(read_clean_sales(spark, data_dir, settings))


def suspected_stockouts(
    spark: SparkSession,
    data_dir: str,
    min_units: float = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find zero-sales months that more likely indicate a stockout than a lack of demand.

    The shop was open, and sold at least ``min_units`` of the item in both adjacent months.
    ``selling_shops`` distinguishes a local stockout from a chain-wide one, where it is 0.
    """
    return audits.find_sudden_zeros(
        read_monthly_units(spark, data_dir, settings), min_units
    )


def late_sales_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how each month's units accumulate as late rows arrive, to decide when to retrain."""
    return audits.arrival_delays(
        clean(read_loaded_sales(spark, data_dir), settings), settings
    )


def approx_outlier_quantiles(
    spark: SparkSession,
    data_dir: str,
    per_mille: Sequence[int] = (10, 500, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of raw prices and quantities per category, to check the outlier bounds."""
    sales = read_input(spark, data_dir, "daily_sales").withColumnRenamed(
        "item_cnt", "item_cnt_day"
    )
    items = read_input(spark, data_dir, "catalog_items").select(ITEM, CATEGORY)
    # Pre-aggregate to one row per item and distinct value so best sellers do not skew the join.
    counts_df = value_counts(
        sales, ["item_price", "item_cnt_day"], "measure_name", [ITEM]
    )
    enriched_df = counts_df.join(broadcast_if_small(items, items.count()), ITEM, "left")
    quantiles_df = quantiles(enriched_df, [CATEGORY, "measure_name"], per_mille, 1000)
    return quantiles_df.withColumnRenamed("level", "per_mille")
