"""Shared helpers for loading job inputs."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import PANEL_KEY, UNITS
from shelfcast.model.registry import PRODUCTION, ModelRegistry
from shelfcast.model.study import Study
from shelfcast.operators.cleaning import clean
from shelfcast.operators.codes import CodeBook
from shelfcast.operators.features import FeatureBuilder
from shelfcast.operators.totals import monthly_totals
from shelfcast.parallel import with_parallelism_for_rows
from shelfcast.settings import Settings
from shelfcast.sources.files import Location
from shelfcast.sources.inputs import Inputs, read_input
from shelfcast.sources.scratch import stage


def with_partitions_for_sales(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[None]:
    return with_parallelism_for_rows(read_input(spark, data_dir, "daily_sales"))


def read_clean_sales(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return clean(read_input(spark, data_dir, "daily_sales"), settings)


def read_monthly_totals(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return monthly_totals(read_clean_sales(spark, data_dir, settings))


def read_monthly_units(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return units sold by month, shop and item, materialized for jobs that reuse them."""
    with with_partitions_for_sales(spark, data_dir):
        return stage(
            read_monthly_totals(spark, data_dir, settings).select(*PANEL_KEY, UNITS),
            "units",
        )


def read_category_encodings(
    spark: SparkSession, model_dir: str | None
) -> CodeBook | None:
    """Return the production model's category encodings, or ``None`` if ``model_dir`` is not set."""
    if not model_dir:
        return None
    return ModelRegistry.under(Location(spark, str(model_dir))).code_book(PRODUCTION)


def load_feature_builder(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    months: Collection[int] | None = None,
    encodings: CodeBook | None = None,
) -> FeatureBuilder:
    return FeatureBuilder.from_inputs(
        Inputs.read(spark, data_dir), settings, months, encodings
    )


def read_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    months: Collection[int] | None = None,
) -> DataFrame:
    """Compute the features for ``months`` (all by default) without writing the feature table."""
    return load_feature_builder(spark, data_dir, settings, months).rows()


def load_experiment(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    encodings: CodeBook | None = None,
) -> Study:
    return Study.from_inputs(Inputs.read(spark, data_dir), settings, encodings)
