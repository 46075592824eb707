"""Tests that trees trained on stored parts match Spark ML's without caching the training data."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import lit, monotonically_increasing_id, xxhash64

from shelfcast import Boosting
from shelfcast.columns import UNITS
from shelfcast.model.boosting import TrainingSet
from shelfcast.model.draws import hashed_uniforms
from shelfcast.model.ensembles import Ensemble
from shelfcast.model.growth import Booster, apply_fixed_order
from shelfcast.model.parts import EncodedColumn, Part
from shelfcast.settings import DEFAULTS
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import stage

NUM_ROWS = 45_000


@pytest.fixture(scope="module")
def rows(spark):
    column_exprs = {
        name: f"greatest(hash(id, {index}) % {3 + index**3}, {-(index % 2)}) / 7"
        for index, name in enumerate(DEFAULTS.features)
    }
    column_exprs |= {"item_id": "id", "shop_id": "id % 41", "city": "nullif(id % 7, 3)"}
    column_exprs |= {
        "item_category_id": "id % 23",
        "major_category": "int(NULL)",
        "month": "id % 12",
    }
    column_exprs[UNITS] = (
        "double(id % 41 % 3 + id % 5 * int(id > 9000) + pmod(hash(id, 7), 2))"
    )
    columns = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return stage(spark.range(NUM_ROWS, numPartitions=2).selectExpr(*columns), "rows")


@pytest.fixture(scope="module")
def train(rows):
    return TrainingSet.prepare(rows, DEFAULTS.features)


@pytest.mark.parametrize(("tree_count", "bins"), [(1, 64), (1, 160), (1, 255), (3, 64)])
def test_trees_match_spark_random_forest_with_same_seed(rows, train, tree_count, bins):
    booster = train.booster(
        Boosting(patience=None, max_leaves=32, max_bins=bins, seed=5), None
    )
    trees = booster._grow_trees(train.examples, (), range(2, 2 + tree_count))
    actual = Ensemble.assemble(trees, booster.categories).model

    features_df = apply_fixed_order(train.encoder.transform(rows, "float"), NUM_ROWS)
    if tree_count == 1:
        indexed_df = features_df.withColumn("position", monotonically_increasing_id())
        features_df = indexed_df.filter(
            "xxhash64(position, 5, 2) / pow(2, 64) <= 0.25 OR position < 42"
        )
    expected = RandomForestRegressor(
        labelCol=UNITS,
        numTrees=tree_count,
        bootstrap=False,
        subsamplingRate=1.0 if tree_count == 1 else 0.75,
        maxDepth=5,
        featureSubsetStrategy="0.75",
        minInstancesPerNode=20,
        maxBins=bins,
        seed=5 * 1_000_003 + 2,
    ).fit(features_df)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        assert (
            actual_tree.toDebugString.splitlines()[1:]
            == expected_tree.toDebugString.splitlines()[1:]
        )
        assert actual_tree.featureImportances == expected_tree.featureImportances


def test_fit_stores_training_data_compactly_without_caching(spark, train, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    cached_before = get_cached_rdd_ids()
    cached_during = set()
    original_grow_trees = Booster._grow_trees

    def spy_grow_trees(*args):
        trees = original_grow_trees(*args)
        cached_during.update(get_cached_rdd_ids())
        return trees

    monkeypatch.setattr(Booster, "_grow_trees", spy_grow_trees)
    assert (
        train.fit(Boosting(max_rounds=2, patience=None, max_leaves=2)).model.rounds == 2
    )
    assert cached_during <= cached_before
    stored_bytes = sum(
        Location(spark, path).size() for path in train.examples.inputFiles()
    )
    assert 0 < stored_bytes < 2 * NUM_ROWS * len(DEFAULTS.features)


@pytest.mark.parametrize("seed", [42, -7, 2**40])
def test_row_sampling_hash_matches_spark_xxhash64(spark, seed):
    uniform_col = xxhash64("id", lit(seed), lit(3)) / 2.0**64 + 0.5
    ids, expected = (
        spark.range(0, 2**40, 2**33 + 1).select("id", uniform_col).toArrow().columns
    )
    np.testing.assert_array_equal(hashed_uniforms(ids.to_numpy(), seed, 3), expected)


@pytest.mark.parametrize("distinct", [1, 256, 257, 70_000])
def test_part_serialization_round_trip_is_lossless(distinct):
    column = np.random.default_rng(0).normal(size=distinct).repeat(2)
    part = Part.unpacked(
        Part(
            4, len(column), [EncodedColumn.of(column)], EncodedColumn.of(-column)
        ).packed(),
        0,
    )
    assert part[:2] == (4, len(column))
    for (values, codes), expected in ((part.slots[0], column), (part.labels, -column)):
        np.testing.assert_array_equal(values[codes], expected)
