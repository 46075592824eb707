"""Tests for scans, shuffles and row counting with large retail chains and small lookups."""

import re

import pytest
from pyspark.sql.functions import expr

from shelfcast.operators import grid, joins, layouts
from shelfcast.operators.profiling import WriteProfiler
from shelfcast.operators.stored_history import SHARD, StoredHistory
from shelfcast.plans import panel
from shelfcast.plans.reading import load_feature_builder, read_features
from shelfcast.settings import DEFAULTS
from shelfcast.sources.files import Location
from tests.comparing import assert_same_rows
from tests.made_up import make_sale, write_inputs
from tests.planning import jobs_started, spark_settings

SHOPS, ITEMS, MONTHS = 100, 400, range(28, 34)


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write inputs for a retail chain where 1% of the grid cells have a sale."""
    return write_inputs(
        tmp_path_factory.mktemp("sparse"),
        daily_sales=[
            make_sale(m, 100 + (i + m) % SHOPS, i) for m in MONTHS for i in range(ITEMS)
        ],
        shops=[(100 + shop, f"Town{shop % 9} x") for shop in range(SHOPS)],
        catalog_items=[(item, "name", item % 3) for item in range(ITEMS)],
        item_categories=[(0, "Games")],
        forecast_pairs=[(0, 100, 0)],
    )


def get_executed_nodes(df):
    """Execute the DataFrame and yield its physical plan nodes with their metrics populated."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]


def get_metric(node, name):
    return node.metrics().apply(name).value()


@pytest.mark.parametrize("job", [panel.mean_encode_panel, panel.attribute_series_lags])
def test_grid_is_not_shuffled_when_broadcasts_are_disabled(
    spark, sparse_dir, without_broadcasts, job
):
    nodes = list(get_executed_nodes(job(spark, sparse_dir)))
    shuffle_row_counts = [
        get_metric(n, "shuffleRecordsWritten")
        for n in nodes
        if n.nodeName() == "Exchange"
    ]
    assert 0 < max(shuffle_row_counts) < SHOPS * ITEMS * len(MONTHS) / 20
    assert not any("Broadcast" in node.nodeName() for node in nodes)


def test_item_series_lags_are_never_shuffled(spark, sparse_dir):
    nodes = get_executed_nodes(
        panel.attribute_series_lags(spark, sparse_dir).filter("id IS NULL")
    )
    shuffle_outputs = [
        node.output().toString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert shuffle_outputs and not any(
        "item_city_lag" in cols and "item_bucket" in cols for cols in shuffle_outputs
    )


def test_single_large_lookup_selects_tiled_layout(spark, sparse_dir, monkeypatch):
    expected = read_features(spark, sparse_dir, DEFAULTS, [33]).toArrow()
    monkeypatch.setattr(joins, "BROADCAST_ROWS", SHOPS * len(MONTHS))
    builder = load_feature_builder(spark, sparse_dir, DEFAULTS)
    history_grid, (_, lookup_rows) = builder.history.grid, builder.history.category_lags
    assert (
        isinstance(history_grid.layout(), layouts.ItemBucketLayout)
        and history_grid.layout(lookup_rows).bands == 4
    )
    assert_same_rows(builder.rows([33]), expected)


def test_single_item_lookup_reads_one_shard(spark, sparse_dir, out_dir):
    history = load_feature_builder(spark, sparse_dir, DEFAULTS, [34]).history
    StoredHistory.write(history, folder := Location(spark, out_dir))
    assert sum(name.startswith(SHARD) for name in (folder / "totals").names()) == 16

    stored_history = StoredHistory.open(folder)
    pairs_df = spark.range(SHOPS).selectExpr(
        "id", "100 + id AS shop_id", "7L AS item_id"
    )
    result_df = stored_history.of_items(pairs_df).pair_rows(pairs_df, 34)
    assert_same_rows(result_df.select("*"), history.pair_rows(pairs_df, 34))
    scans = [
        node
        for node in get_executed_nodes(result_df)
        if node.nodeName().startswith("Scan parquet")
    ]
    item_scans = [
        node for node in scans if re.search(r"\bitem_id#", node.output().toString())
    ]
    assert {get_metric(node, "numPartitions") for node in item_scans} == {1}
    assert (
        stored_history.of_items(pairs_df.limit(0))
        .pair_rows(pairs_df.limit(0), 34)
        .isEmpty()
    )


@pytest.mark.parametrize(("size", "is_broadcast"), [(0, True), (10, True), (11, False)])
def test_lookup_is_written_and_counted_in_one_job(
    spark, monkeypatch, size, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with jobs_started(spark) as job_ids:
        lookup_df = joins.materialize_lookup(spark.range(size), "numbers")
    assert len(job_ids) == 1 and lookup_df.count() == size
    assert (
        "broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_load_is_written_and_profiled_in_one_job(spark, out_dir):
    profiler = WriteProfiler(
        spark.range(9).withColumn("name", expr("if(id < 4, 'a😀', NULL)"))
    )
    with jobs_started(spark) as job_ids:
        profiler.rows.write.parquet(out_dir)
        profile_df = profiler.by_column(
            spark.read.schema(profiler.rows.schema).parquet(out_dir)
        )
    assert len(job_ids) == 1
    assert profile_df.collect() == [("id", 9, 9, 9, None), ("name", 9, 4, 1, 8)]
