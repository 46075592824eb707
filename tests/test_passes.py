"""Tests for the resource usage of training passes and the correctness of their optimizations."""

import time
from pathlib import Path

import numpy as np
import pytest

from shelfcast import Boosting
from shelfcast.columns import UNITS
from shelfcast.model import growth, trees
from shelfcast.model.boosting import TrainingSet
from shelfcast.model.parts import EncodedColumn, Part
from shelfcast.model.trees import Node, Split
from shelfcast.parallel import SMALL_SPLITS_CONF, with_settings
from shelfcast.settings import DEFAULTS

SINGLE_SPLIT_PARAMS = Boosting(max_rounds=1, patience=None, max_leaves=2)


def training_set(spark, row_count):
    column_exprs = dict.fromkeys([*DEFAULTS.features, UNITS], "id % 3") | {
        "item_id": "id"
    }
    columns = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    df = spark.range(row_count, numPartitions=1).selectExpr(*columns)
    return TrainingSet.prepare(df, DEFAULTS.features)


def test_pass_over_few_parts_runs_one_task_per_core(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_map_parts = trees.map_parts

    def spy_map_parts(parts_df, func, schema, *args):
        task_counts.append(parts_df.rdd.getNumPartitions())
        return original_map_parts(parts_df, func, schema, *args)

    monkeypatch.setattr(growth, "_MIN_PART_ROWS", 200)
    monkeypatch.setattr(growth, "_MAX_PART_ROWS", 200)
    monkeypatch.setattr(trees, "map_parts", spy_map_parts)
    with with_settings(spark, SMALL_SPLITS_CONF):
        assert (
            training_set(spark, 600 * num_cores).fit(SINGLE_SPLIT_PARAMS).model.rounds
            == 1
        )
    assert set(task_counts) == {num_cores}


@pytest.mark.parametrize("share", [0, 0.01, 0.75, 1])
def test_histograms_are_exact_for_sparse_dense_and_repeated_values(share):
    rng, size = np.random.default_rng(0), 2_000
    dense = rng.integers(0, 400, size).astype(float)
    columns = [
        dense,
        np.sort(dense),
        dense * (rng.random(size) < 0.1),
        np.full(size, 150.0),
    ]
    bin_edges = np.array([50, 100, 300])
    row_indices = np.flatnonzero(rng.random(size) < share)
    labels = rng.integers(-20_000, 20_000, len(row_indices)) / 1024
    part = Part(0, size, [*map(EncodedColumn.of, columns)], EncodedColumn.of(dense))
    bins = [bin_edges.searchsorted(column.values) for column in part.slots]
    expected = [
        np.concatenate(
            [
                np.bincount(bin_edges.searchsorted(values[row_indices]), weights, 4)
                for values in columns
            ]
        )
        for weights in (None, labels, labels**2)
    ]
    actual = trees._histogram(part, row_indices, labels, bins, np.arange(0, 17, 4))
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("leaf_count", [2, 255, 256, 600])
def test_assigns_rows_to_correct_leaves_for_any_leaf_count(leaf_count):
    def build_tree(start, end):
        if (middle := (start + end) // 2) == start:
            return Node(np.array([1.0, start, 0]))
        return Node(
            split=Split(0, middle - 0.5),
            children=(build_tree(start, middle), build_tree(middle, end)),
        )

    values = np.random.default_rng(0).permutation(leaf_count)
    means, leaf_indices = build_tree(0, leaf_count).leaves(
        lambda feature_index: EncodedColumn.of(values)
    )
    np.testing.assert_array_equal(np.take(means, leaf_indices), values)


def test_passes_clean_up_shuffle_files_without_garbage_collection(spark, monkeypatch):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    train, retained_dfs = training_set(spark, 600), []
    original_to_arrow = type(train.examples).toArrow

    def list_shuffle_files():
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in Path(local_dir).rglob("shuffle_*")
        }

    def spy_to_arrow(df):
        retained_dfs.append(df)
        return original_to_arrow(df)

    monkeypatch.setattr(type(train.examples), "toArrow", spy_to_arrow)
    files_before = list_shuffle_files()
    assert train.fit(SINGLE_SPLIT_PARAMS).model.rounds == 1 and retained_dfs
    # Executors delete shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
