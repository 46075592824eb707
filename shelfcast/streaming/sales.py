"""Streaming jobs that incrementally update sales tables, handling late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelfcast.columns import CATEGORY, PANEL_KEY, FIRST_SALE_MONTH, ITEM, MONTH, SHOP
from shelfcast.functions.periods import in_months
from shelfcast.operators import upserts
from shelfcast.operators.cleaning import clean, is_clean
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.parallel import (
    SMALL_SPLITS_CONF,
    with_settings,
    with_parallelism_for_rows,
)
from shelfcast.settings import DEFAULTS, Settings
from shelfcast.sources.csv_lines import MALFORMED, SALES_LINE, quarantined
from shelfcast.sources.inputs import read_input, stream_input
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import BatchCommit, Table, resolve_output_folder
from shelfcast.streaming.runner import FILES_PER_BATCH, drain


def stream_ingest_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse, clean and append incoming sales lines; quarantine invalid lines with a reason."""
    output_folder = resolve_output_folder(spark, out_dir)
    sales = Table(output_folder / "streamed_sales", MONTH)
    quarantine = Table(output_folder / "streamed_quarantine")
    reason = when(col("accepted"), "out_of_bounds").otherwise(MALFORMED)

    def write_batch(batch_df: DataFrame, commit: BatchCommit) -> None:
        is_invalid = ~is_clean(settings).eqNullSafe(True)
        parsed_df = SALES_LINE.parse(batch_df)
        parsed_df = parsed_df.withColumn(
            "line_text", when(is_invalid, col("line_text"))
        )
        with staged(parsed_df, "lines") as lines_df:
            quarantine.append(quarantined(lines_df.filter(is_invalid), reason), commit)
            valid_df = clean(lines_df, settings).select(
                "line_id", *PANEL_KEY, "item_price", "item_cnt"
            )
            sales.append(valid_df, commit)

    drain(
        stream_input(spark, data_dir, "sales_csv_lines", files_per_batch),
        sales,
        write_batch,
    )
    return sales.read()


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain sales totals by month, shop and item; late rows count toward their sale month."""
    totals = Table(resolve_output_folder(spark, out_dir) / "streamed_totals", MONTH)
    sales_df = clean(
        stream_input(spark, data_dir, "daily_sales", files_per_batch), settings
    )

    def write_batch(batch_df: DataFrame, commit: BatchCommit) -> None:
        with with_parallelism_for_rows(batch_df):
            upserts.add_to_totals(totals, batch_df, commit)

    with with_settings(spark, SMALL_SPLITS_CONF):
        drain(sales_df.drop("sale_date"), totals, write_batch)
    return upserts.stored_totals(totals).drop("load_count")


def stream_first_sale_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each catalog item's first and last sale month, updating both for late-arriving rows.

    Items missing from the catalog are also tracked, so their history is available if added later.
    Each micro-batch appends one partial aggregate per item; these are merged on read.
    """
    sale_spans = Table(resolve_output_folder(spark, out_dir) / "item_spans")

    def merge_spans(spans_df: DataFrame) -> DataFrame:
        return spans_df.groupBy(ITEM).agg(
            F.min(FIRST_SALE_MONTH).alias(FIRST_SALE_MONTH),
            F.max("last_sell_month").alias("last_sell_month"),
            F.sum("sale_rows").alias("sale_rows"),
        )

    def write_batch(batch_df: DataFrame, commit: BatchCommit) -> None:
        sale_spans.append(merge_spans(batch_df), commit, merge_spans)

    sales_df = clean(
        stream_input(spark, data_dir, "daily_sales", files_per_batch), settings
    )
    span_columns = {
        FIRST_SALE_MONTH: col(MONTH),
        "last_sell_month": col(MONTH),
        "sale_rows": lit(1),
    }
    drain(
        sales_df.withColumns(span_columns).select(ITEM, *span_columns),
        sale_spans,
        write_batch,
    )
    items_df = read_input(spark, data_dir, "catalog_items")
    return items_df.join(merge_spans(sale_spans.read()), ITEM).select(
        ITEM, CATEGORY, *span_columns
    )


def stream_item_month_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain each item's monthly mean units sold per active shop.

    A shop's first sale in a month changes the mean of every item in that month, so each
    micro-batch recomputes and overwrites the affected month partitions.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    means = Table(output_folder / "item_month_means", MONTH)
    shops = Table(output_folder / "active_shops")

    def write_batch(batch_df: DataFrame, commit: BatchCommit) -> None:
        batch_totals_df = batch_df.groupBy(*PANEL_KEY).agg(
            F.sum("item_cnt").alias("units")
        )
        with staged(batch_totals_df, "units") as staged_df:
            batch_shops_df = staged_df.select(MONTH, SHOP)
            shops.replace(
                (
                    batch_shops_df.union(shops.read())
                    if shops.exists()
                    else batch_shops_df
                ).distinct()
            )

            months = upserts.partition_values(staged_df, MONTH)
            units = staged_df.drop(SHOP)
            if means.exists():
                units = units.union(
                    means.read().filter(in_months(months)).select(*units.columns)
                )
            means.replace_partitions(
                _compute_item_means(units, shops.read(), months), delivery=commit
            )

    sales_df = clean(
        stream_input(spark, data_dir, "daily_sales", files_per_batch), settings
    )
    drain(sales_df.select(*PANEL_KEY, "item_cnt"), means, write_batch)
    return means.read()


def _compute_item_means(
    units: DataFrame, shops: DataFrame, months: list[int]
) -> DataFrame:
    shop_counts_df = (
        shops.filter(in_months(months))
        .groupBy(MONTH)
        .agg(count("*").alias("active_shops"))
    )
    item_totals_df = units.groupBy(MONTH, ITEM).agg(F.sum("units").alias("units"))
    joined_df = item_totals_df.join(
        broadcast_if_small(shop_counts_df, len(months)), MONTH
    )
    return joined_df.withColumn("mean_units", col("units") / col("active_shops"))
