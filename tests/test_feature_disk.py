"""Tests for shuffle, spill and write behavior when building and storing features."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfcast.operators import grid
from shelfcast.plans.reading import load_feature_builder
from shelfcast.settings import DEFAULTS
from shelfcast.sources.files import Location
from shelfcast.sources.tables import Table
from tests.planning import get_physical_plan


def test_item_city_and_cell_lags_reuse_one_shuffle_of_totals(spark, awkward_dir):
    lagged_df = load_feature_builder(spark, awkward_dir, DEFAULTS).lagged_rows(
        DEFAULTS.labelled_months
    )
    lagged_df.collect()
    plan_lines = (
        get_physical_plan(lagged_df).partition("== Initial Plan ==")[0].splitlines()
    )
    assert (
        sum("FileScan" in line and "item_cnt_month#" in line for line in plan_lines)
        == 1
    )


@pytest.mark.parametrize("chain", [14, 15, 34])
def test_grid_has_enough_buckets_for_any_id_range(spark, monkeypatch, chain):
    monkeypatch.setattr(grid, "MIN_BUCKET_ROWS", 10_000)
    monkeypatch.setattr(grid, "MAX_BUCKET_ROWS", 10_000)
    sales_df = spark.range(20_000).selectExpr(
        "0 AS month_id",
        f"{chain * 500} + id % 500 AS shop_id",
        f"{chain * 20_000} + id AS item_id",
    )
    assert 500 * 20_000 / grid.Grid(sales_df).bucket_count < 12_000


def test_tables_are_compressed_with_zstd(spark, out_dir):
    Table(Location(spark, out_dir)).replace(spark.range(9, numPartitions=1))
    [file] = Path(out_dir).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
