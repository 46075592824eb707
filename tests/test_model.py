"""Tests for model training, truncation, registration, promotion and prediction intervals."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast import Boosting
from shelfcast.columns import CATEGORICAL_FEATURES, UNITS
from shelfcast.errors import DataError
from shelfcast.model.boosting import TrainingSet
from shelfcast.model.growth import stopping_rounds
from shelfcast.model.intervals import add_intervals
from shelfcast.model.registry import PRODUCTION, STAGING, ModelRegistry
from shelfcast.plans.reading import load_experiment
from shelfcast.settings import DEFAULTS
from shelfcast.sources.files import Location
from tests.comparing import assert_same_rows

SMALL_MODEL_PARAMS = Boosting(
    max_rounds=4, patience=None, max_leaves=7, learning_rate=0.3
)


@pytest.fixture(scope="module")
def study(spark, sample_dir):
    return load_experiment(spark, sample_dir, DEFAULTS)


@pytest.fixture(scope="module")
def fit(study):
    return study.fit(SMALL_MODEL_PARAMS)


def reference_rmse(model, df):
    scored_pdf = model.predict(df).toPandas()
    return np.sqrt(np.mean((scored_pdf[UNITS] - scored_pdf.prediction) ** 2))


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([3, 2, 1], (3, 3)),
        ([3, 2, 2, 2, 1], (2, 4)),
        ([3, 4, 2, 5, 1, 1], (5, 6)),
        ([1, 2, 3, 0], (1, 3)),
    ],
)
def test_early_stopping_patience_counts_from_last_strict_improvement(errors, expected):
    assert stopping_rounds(errors, patience=2) == expected


def test_increasing_max_rounds_preserves_earlier_rounds(study, fit):
    longer_fit = fit.train.fit(
        replace(SMALL_MODEL_PARAMS, max_rounds=8, patience=1), study.validation
    )
    baseline_curve = fit.model.error_curve(study.validation)
    assert longer_fit.valid_curve[:4] == pytest.approx(
        baseline_curve[: len(longer_fit.valid_curve)]
    )


def test_trees_respect_max_leaves(fit):
    assert all(
        (tree.numNodes + 1) // 2 <= SMALL_MODEL_PARAMS.max_leaves
        for tree in fit.model.trees.trees
    )


def test_training_is_deterministic_with_same_seed(spark, sample_dir, study, fit):
    refit = load_experiment(spark, sample_dir, DEFAULTS).fit(SMALL_MODEL_PARAMS)
    assert_same_rows(
        *(result.model.predict(study.validation) for result in (fit, refit))
    )


def test_reloaded_truncated_model_matches_error_curve(spark, study, fit, out_dir):
    registry = ModelRegistry(Location(spark, out_dir))
    loaded = registry.load(registry.register(fit.model.first_rounds(2)))
    curve = fit.model.error_curve(study.validation)
    assert (loaded.rounds, len(curve)) == (2, 4)
    assert reference_rmse(loaded, study.validation) == pytest.approx(curve[1])


def test_production_version_changes_only_on_promotion(spark, fit, out_dir):
    registry = ModelRegistry(Location(spark, out_dir))
    with pytest.raises(LookupError):
        registry.load(PRODUCTION)
    registry.promote(registry.register(fit.model.first_rounds(1), {"rmse": 2.0}))
    assert registry.register(fit.model) == 2
    assert (registry.marked(PRODUCTION), registry.marked(STAGING)) == (1, 2)
    assert (registry.load(PRODUCTION).rounds, registry.metrics(PRODUCTION)) == (
        1,
        {"rmse": 2.0},
    )
    registry.promote(2)
    assert (registry.marked(PRODUCTION), registry.marked(STAGING)) == (2, None)
    with pytest.raises(LookupError):
        registry.promote(3)


def test_categorical_features_stay_nominal_with_high_cardinality_shop_id(spark):
    column_exprs = dict.fromkeys(DEFAULTS.features, "0")
    column_exprs |= {
        "shop_id": "id % 5000",
        "city": "int(NULL)",
        UNITS: "double(id % 2 * 10)",
    }
    df = spark.range(10_000, numPartitions=2).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )
    train = TrainingSet.prepare(df, DEFAULTS.features)
    feature_attrs = (
        train.encoder.transform(df).schema["features"].metadata["ml_attr"]["attrs"]
    )
    assert [attr["name"] for attr in feature_attrs["nominal"]] == list(
        CATEGORICAL_FEATURES
    )
    # Only a categorical split can separate even and odd shop IDs at a single node.
    stump_params = replace(
        SMALL_MODEL_PARAMS,
        max_rounds=1,
        max_leaves=2,
        row_fraction=1,
        feature_fraction=1,
    )
    assert reference_rmse(train.fit(stump_params).model, df) == 0
    with pytest.raises(DataError, match="more training rows than shop_id"):
        TrainingSet.prepare(df.limit(10), DEFAULTS.features)


def test_empty_training_or_validation_set_fails_fast(study, fit):
    with pytest.raises(DataError, match="no rows to train"):
        study.training_set(before=3)
    with pytest.raises(DataError, match="no validation rows"):
        fit.train.fit(replace(SMALL_MODEL_PARAMS, patience=2), study.months([]))


def test_intervals_reach_target_coverage_across_prediction_ranges(spark):
    def simulate_outcomes(seed, bounds):
        rng = np.random.default_rng(seed)
        predictions = rng.uniform(*bounds, 30_000)
        units = rng.poisson(predictions).clip(0, 20).astype(float)
        return spark.createDataFrame(
            pa.table({"prediction": predictions, UNITS: units})
        )

    intervals = add_intervals(
        simulate_outcomes(1, (0, 12)), simulate_outcomes(2, (0, 10)), 0.8, 20
    ).toPandas()
    intervals["covered"] = intervals[UNITS].between(
        intervals.low_units, intervals.high_units
    )
    for bounds in ((0.7, 2.5), (2.5, 5), (5, 10)):
        covered = intervals[intervals.prediction.between(*bounds)].covered
        assert covered.mean() == pytest.approx(0.8, abs=0.02)
    uncalibrated = intervals.query("prediction > 10")
    assert set(zip(uncalibrated.low_units, uncalibrated.high_units, strict=True)) == {
        (0, 20)
    }


@pytest.mark.parametrize(
    ("coverage", "expected"), [(0.5, (4, 10)), (0.8, (3, 11)), (0.9, (0, 20))]
)
def test_intervals_are_conservative_with_few_calibration_rows(
    spark, coverage, expected
):
    calibration_df = spark.range(3, 12).selectExpr(
        "7d AS prediction", f"double(id) AS {UNITS}"
    )
    [interval] = add_intervals(
        calibration_df.limit(1), calibration_df, coverage, 20
    ).collect()
    assert (interval.low_units, interval.high_units, interval.calibration_rows) == (
        *expected,
        9,
    )
