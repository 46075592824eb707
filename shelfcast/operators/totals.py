"""Monthly totals of daily sales."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from shelfcast.columns import (
    PANEL_KEY,
    ITEM,
    MONTH,
    PRICE,
    TRANSACTION_COUNT,
    SHOP,
    UNITS,
)
from shelfcast.parallel import with_settings
from shelfcast.sources.scratch import stage


def monthly_totals(
    sales: DataFrame, series_keys: Sequence[str] = (SHOP, ITEM)
) -> DataFrame:
    """Aggregate sales by month and series into total units, unweighted mean price and row count."""
    return sales.groupBy(MONTH, *series_keys).agg(
        F.sum("item_cnt").alias(UNITS),
        avg("item_price").alias(PRICE),
        F.count("*").alias(TRANSACTION_COUNT),
    )


def combine_totals(totals: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two sets of monthly totals, weighting mean prices by transaction count."""
    count = F.sum(TRANSACTION_COUNT)
    price = F.sum(col(PRICE) * col(TRANSACTION_COUNT)) / count
    grouped = totals.unionByName(other).groupBy(*PANEL_KEY)
    return grouped.agg(
        F.sum(UNITS).alias(UNITS), price.alias(PRICE), count.alias(TRANSACTION_COUNT)
    )


def stage_closed_months(totals: DataFrame, forecast_month: int) -> DataFrame:
    """Stage the totals and return those before the forecast month, warning if any are excluded."""
    # An item's rows share most values, so sorting by item compresses files and shuffles better.
    with with_settings(
        totals.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        totals = stage(totals.sortWithinPartitions(ITEM, MONTH, SHOP), "totals")
    is_closed = col(MONTH) < forecast_month
    if not totals.filter(~is_closed).isEmpty():
        message = (
            "sales from month %d on are left out; raise forecast_month to use them"
        )
        logging.getLogger(__name__).warning(message, forecast_month)
    return totals.filter(is_closed)
