"""Tests that approximate results stay within their documented error bounds of the exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, randn

from shelfcast.operators import joins, profiling
from shelfcast.operators.demand import estimate_grid_sizes, grid_sizes
from shelfcast.operators.profiling import quantiles, value_counts
from shelfcast.plans import audits, insights, insights_sql, panel, panel_sql
from tests.comparing import run_sql
from tests.planning import get_physical_plan, spark_settings


def assert_approx_quantile(values, actual, quantile, relative_error):
    """Assert that ``actual`` is in the sorted ``values`` at a rank close to the target quantile."""
    min_rank = values.searchsorted(actual, "left") + 1
    max_rank = values.searchsorted(actual, "right")
    margin = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - margin <= quantile * len(values) <= max_rank + margin


def query_sorted_values(input_dir, sql):
    table = run_sql(
        input_dir, f"SELECT * EXCLUDE (value), list(value) FROM ({sql}) GROUP BY ALL"
    )
    records = (list(row.values()) for row in table.to_pylist())
    return {tuple(key): np.sort(values) for *key, values in records}


def test_outlier_quantiles(spark, awkward_dir):
    groups = query_sorted_values(
        awkward_dir,
        """
        SELECT item_category_id, name, value
        FROM (UNPIVOT daily_sales ON item_price, item_cnt_day)
        LEFT JOIN catalog_items USING (item_id)
        WHERE NOT isnan(value)
        """,
    )
    rows = audits.approx_outlier_quantiles(spark, awkward_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 5 * len(groups)
    for row in rows:
        assert row.value_count == len(groups[row[:2]])
        assert_approx_quantile(
            groups[row[:2]], row.quantile_value, row.per_mille / 1000, 0.0005
        )


def test_feature_percentiles(spark, sample_dir):
    groups = query_sorted_values(
        sample_dir,
        f"""
        SELECT name, value FROM ({insights_sql.NUMERIC_FEATURE_VALUES})
        WHERE split_name = 'train' AND value IS NOT NULL
        """,
    )
    rows = insights.approx_feature_quantiles(spark, sample_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 25 * 99
    for row in rows:
        assert row.value_count == len(groups[row[:1]])
        assert_approx_quantile(
            groups[row[:1]], row.quantile_value, row.percentile_no / 100, 0.001
        )


def test_quantiles_of_large_input_merged_across_partitions(spark):
    df = spark.range(600_000, numPartitions=24).select(
        randn(1).alias("signed"), greatest(randn(2) - 1, lit(0.0)).alias("mostly_zero")
    )
    values = {
        name: np.sort(column) for name, column in df.toArrow().to_pydict().items()
    }
    counts_df = value_counts(df, df.columns, "name")
    actual = quantiles(counts_df, ["name"], range(1, 1000), 1000).collect()
    assert len(actual) == 2 * 999
    for row in actual:
        assert_approx_quantile(
            values[row.name], row.quantile_value, row.level / 1000, 0.0005
        )


def test_downsampled_summaries_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(profiling, "QUANTILE_ACCURACY", 50)
    df = spark.range(200_000).select(F.round(exp(randn(1)), 4).alias("skewed"))
    values = np.sort(df.toArrow()["skewed"])
    counts_df = value_counts(df, ["skewed"], "name")
    for row in quantiles(counts_df, ["name"], range(101), 100).collect():
        assert_approx_quantile(values, row.quantile_value, row.level / 100, 1 / 50)


def test_raw_sales_are_partially_aggregated_before_shuffle(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(audits.approx_outlier_quantiles(spark, awkward_dir))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert (
        "Broadcast" not in plan
        and "partial_count" in plan_above_scan.rpartition("Exchange")[2]
    )


def test_grid_estimates_on_small_input(spark, awkward_dir):
    exact = {
        row["month_id"]: row
        for row in run_sql(awkward_dir, panel_sql.GRID_SIZES).to_pylist()
    }
    estimates = panel.approx_grid_sizes(spark, awkward_dir).collect()
    assert sorted(row.month_id for row in estimates) == sorted(exact)
    for row in estimates:
        counts = [
            exact[row.month_id][name]
            for name in ("shop_count", "item_count", "sold_cells")
        ]
        assert row[2:5] == pytest.approx(counts, rel=0.05, abs=2)
        assert row.grid_row_estimate == row.shop_estimate * row.item_estimate


def test_grid_estimates_ignore_duplicates_order_and_partitioning(spark):
    key_exprs = (
        "int(id % 2) AS month_id",
        "id % 997 AS shop_id",
        "id % 70001 AS item_id",
    )
    sales_df = spark.range(400_000, numPartitions=1).selectExpr(*key_exprs)
    baseline, with_duplicates = (
        sorted(estimate_grid_sizes(df).drop("clean_rows").collect())
        for df in (sales_df, sales_df.union(sales_df).repartition(7))
    )
    assert baseline == with_duplicates
    for estimate, exact in zip(
        baseline, sorted(grid_sizes(sales_df).collect()), strict=True
    ):
        counts = (exact.shop_count, exact.item_count, exact.sold_cells)
        assert estimate[1:4] == pytest.approx(counts, rel=0.05)
