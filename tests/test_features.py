"""Tests for the panel and feature table: worked examples, invariants and query plans."""

import re
from itertools import takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast import Settings
from shelfcast import columns as c
from shelfcast.operators import grid, joins
from shelfcast.plans import features_sql, panel, preparation_sql
from shelfcast.plans.reading import read_features
from shelfcast.settings import DEFAULTS
from shelfcast.sources.tables import Table
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_edge_case_inputs, make_sale, write_inputs

WORKED_EXAMPLE = {
    "shops": [(0, "!North A"), (25, "East C"), (57, "North A"), (58, "North B")],
    "catalog_items": [(0, "i0", 0), (1, "i1", 0), (2, "i2", 1)],
    "item_categories": [(0, "Toys - X"), (1, "tools - Y")],
    "forecast_pairs": [(0, 0, 0), (1, 25, 2)],
    "daily_sales": [
        make_sale(27, 0, 0, 100, 2),
        make_sale(30, 57, 0, 100, 4),
        make_sale(31, 57, 0, 100, 9),
        make_sale(32, 57, 0, 100, 10),
        make_sale(32, 0, 0, 200, 20),
        make_sale(32, 57, 1, 50, 2),
        make_sale(32, 58, 1, 50, 6),
        make_sale(32, 25, 0, 100, 3),
        make_sale(33, 57, 0, 100, 25),
        make_sale(33, 57, 1, 50000, 1),
        make_sale(33, 25, 0, 100, -1),
    ],
}


def use_small_buckets(monkeypatch, rows_per_bucket):
    monkeypatch.setattr(grid, "MIN_BUCKET_ROWS", rows_per_bucket)
    monkeypatch.setattr(grid, "MAX_BUCKET_ROWS", rows_per_bucket)


def test_custom_lag_offsets_with_many_buckets(spark, awkward_dir, monkeypatch):
    use_small_buckets(monkeypatch, 400)
    features_df = read_features(spark, awkward_dir, Settings(lag_offsets=(2, 1, 12)))
    lagged_sql = features_sql.lagged_panel_sql(
        preparation_sql.MAJOR_CATEGORIES_BY_LENGTH, (2, 1, 12)
    )
    assert_same_rows(
        features_df, run_sql(awkward_dir, features_sql.feature_table_sql(lagged_sql))
    )


def test_custom_number_of_lags(spark, awkward_dir):
    settings = Settings(lag_offsets=(1, 2))
    features_df = read_features(spark, awkward_dir, settings, [33])
    assert features_df.drop(c.PAIR_ID, c.UNITS).columns == settings.features
    assert len(settings.features) == 23


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_grid_rows_are_never_shuffled(spark, awkward_dir, monkeypatch):
    use_small_buckets(monkeypatch, 1500)
    plan = get_executed_plan(
        read_features(spark, awkward_dir, DEFAULTS, DEFAULTS.labelled_months)
    )
    plan_lines = plan.splitlines()
    shuffle_indices = [i for i, line in enumerate(plan_lines) if "- Exchange " in line]
    assert shuffle_indices
    for i in shuffle_indices:
        upstream_lines = takewhile(lambda line: "FileScan" not in line, plan_lines[i:])
        assert not any("Join" in line for line in upstream_lines)
    assert not re.search("Cartesian|NestedLoop|Python|Window", plan)


def test_hot_key_is_salted_and_looked_up_once_per_salt(spark):
    pairs_df = spark.range(30_000).selectExpr("id", "if(id < 100, id, -1) AS item_id")
    key_counts = []

    def enrich_keys(keys_df):
        key_counts.append(keys_df.count())
        return keys_df.withColumn("twice", col("item_id") * 2)

    enriched_df = joins.salted_lookup(pairs_df, ["item_id"], "id", enrich_keys)
    assert enriched_df.filter("twice = 2 * item_id").count() == 30_000
    assert key_counts == [100 + joins.MAX_SALTS]


def test_lags_use_month_offsets_not_row_offsets(spark, tmp_path):
    sales = [make_sale(month, 2, 1, units=month + 1) for month in (0, 1, 2, 3, 4, 6, 7)]
    input_dir = write_inputs(tmp_path, daily_sales=sales)
    for series_keys in (["shop_id", "item_id"], ["item_id"]):
        rows = panel.period_lags(
            spark, input_dir, series=series_keys, offsets=(1, 3, 6)
        ).collect()
        lags = {row.month_id: row[-3:] for row in rows}
        assert (len(lags), lags[6], lags[7]) == (7, (0, 4, 1), (7, 5, 2))


def test_mean_encoding_with_custom_keys_matches_group_means(spark, awkward_dir):
    key_lists = [["month_id", "item_id"], ["month_id", "shop_id", "item_id"]]
    panel_pdf = panel.mean_encode_panel(spark, awkward_dir, key_lists).toPandas()
    for keys in key_lists:
        expected = panel_pdf.groupby(keys)[c.UNITS].transform("mean")
        assert panel_pdf[c.mean_column_name(keys[1:])].tolist() == pytest.approx(
            expected.tolist()
        )


@pytest.mark.parametrize(
    "keys",
    [
        ["month_id"],
        ["shop_id", "month_id"],
        ["month_id", "shop_id", "city", "item_id"],
        ["month_id", "colour"],
    ],
)
def test_mean_encoding_rejects_invalid_key_lists(spark, awkward_dir, keys):
    with pytest.raises(ValueError):
        panel.mean_encode_panel(spark, awkward_dir, [keys])


def test_file_count_stays_bounded_with_many_buckets(spark, awkward_dir, monkeypatch):
    use_small_buckets(monkeypatch, 400)
    monkeypatch.setattr(grid, "MAX_FILES_PER_MONTH", 5)
    panel_df = panel.monthly_panel(spark, awkward_dir)
    assert len(panel_df.inputFiles()) == panel_df.select("month_id").distinct().count()


def test_rerun_overwrites_panel(spark, tmp_path, out_dir):
    input_dir = write_inputs(tmp_path, **WORKED_EXAMPLE)
    panel.monthly_panel(spark, input_dir, out_dir)
    rerun_df = panel.monthly_panel(
        spark, input_dir, out_dir, Settings(unit_bounds=(5, 1000))
    )
    assert rerun_df.agg(F.min("month_id"), F.sum(c.UNITS)).first() == (31, 70)
