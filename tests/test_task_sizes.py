"""Tests that the task count scales with the row count to avoid spilling to disk."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelfcast import parallel
from shelfcast.operators.grid import Grid
from shelfcast.sources.tables import Table
from shelfcast.streaming import sales

SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
SCAN_TASKS = "spark.sql.files.minPartitionNum"


def test_large_grid_buckets_are_limited_to_about_one_million_cells(spark):
    sales_df = spark.range(200_000).selectExpr(
        "0 AS month_id", "id % 1000 AS shop_id", "id AS item_id"
    )
    bucket_counts_df = Grid(sales_df).by_item(sales_df).groupBy("item_bucket").count()
    assert 1_000 * bucket_counts_df.agg(F.max("count")).first()[0] < 1_500_000


@pytest.mark.parametrize(
    ("rows", "expected"), [(10, ("8", None)), (50_001, ("501", "501"))]
)
def test_parallelism_increases_only_for_large_inputs_and_is_restored_on_exit(
    spark, rows, expected
):
    def get_partition_conf():
        return spark.conf.get(SHUFFLE_TASKS), spark.conf.get(SCAN_TASKS)

    with patch.object(parallel, "TASK_ROWS", 100), parallel.with_parallelism_for_rows(
        spark.range(rows)
    ):
        assert get_partition_conf() == expected
    assert get_partition_conf() == ("8", None)
