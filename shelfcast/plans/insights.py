"""Jobs that analyze demand and profile the features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import ITEM, PAIR_ID, SHOP, UNITS
from shelfcast.operators import demand, profiling
from shelfcast.operators.splits import TRAIN, split_name
from shelfcast.plans.reading import (
    read_features,
    read_monthly_totals,
    read_monthly_units,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.inputs import read_input


def profile_feature_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the label and each feature: row, non-null and zero counts, min, max and mean."""
    features_df = read_features(spark, data_dir, settings).drop(PAIR_ID)
    return profiling.describe_columns(features_df, features_df.columns)


def preview_feature_rows(
    spark: SparkSession, data_dir: str, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first validation rows by shop and item, transposed to one row per column."""
    features_df = read_features(
        spark, data_dir, settings, [settings.validation_month]
    ).drop(PAIR_ID)
    return profiling.transpose_first_rows(
        features_df, features_df.columns, [SHOP, ITEM], count
    )


def feature_label_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's correlation with the label over the training months."""
    train_df = read_features(spark, data_dir, settings, settings.train_months)
    return profiling.correlations(train_df, settings.numeric_features, UNITS)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure numeric feature drift from the training split to the validation and forecast splits.

    Some drift is expected: historical months contain only items that sold, whereas the forecast
    month contains the requested shop-item pairs.
    """
    features_df = read_features(spark, data_dir, settings).withColumn(
        "split_name", split_name(settings)
    )
    return profiling.drift(features_df, settings.numeric_features, "split_name", TRAIN)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each numeric feature's percentiles over the training months, to help choose caps."""
    train_df = read_features(spark, data_dir, settings, settings.train_months)
    value_counts = profiling.value_counts(
        train_df, settings.numeric_features, "feature_name"
    )
    percentiles = profiling.quantiles(
        value_counts, ["feature_name"], range(1, 100), 100
    )
    return percentiles.withColumnRenamed("level", "percentile_no")


def category_season_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's seasonal index: demand by calendar month relative to its mean."""
    return demand.season_profile(_load_item_months(spark, data_dir, settings))


def item_launch_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute mean demand per category by months since item launch."""
    return demand.launch_curve(_load_item_months(spark, data_dir, settings))


def category_price_response(
    spark: SparkSession,
    data_dir: str,
    min_change: float = 0.05,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate each category's price elasticity: percent change in units per 1% change in price.

    The model uses only historical prices, so this tells planners which forecasts to adjust for a
    planned price change. Absolute log price changes up to ``min_change`` are ignored as noise. The
    estimate measures association and does not establish causation.
    """
    items = read_input(spark, data_dir, "catalog_items")
    return demand.price_elasticities(
        read_monthly_totals(spark, data_dir, settings), items, min_change
    )


def _load_item_months(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    totals = read_monthly_units(spark, data_dir, settings)
    items = read_input(spark, data_dir, "catalog_items")
    return demand.capped_item_months(totals, items, settings.unit_cap)
