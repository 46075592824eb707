"""Score document quality by ridge regression on random Fourier features (Rahimi and Recht, 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    floor,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)

from shelfcast.llm.arrays import to_list_array
from shelfcast.llm.document_statistics import STATISTICS, compute_document_statistics
from shelfcast.llm.workspace import Workspace

_NUM_FOLDS = 3
_ROW_BATCH_SIZE = 4_096
# Ridge scores are binned at a width of 1/256 within this range to bound the calibration curve size.
_SCORE_RANGE = (-1.0, 2.0)
_NUM_SCORE_BINS = 256
# Keeps a statistic that is nearly constant in training from blowing up when scaling other data.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scales: np.ndarray, feature_count: int, seed: int) -> FourierFeatures:
        """Sample random features for the kernel ``exp(-|(x - y) / scales|² / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(scales), feature_count)) / scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    @property
    def size(self) -> int:
        return len(self.phases) + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probability(self, statistics: Column) -> Column:
        @arrow_udf("double")
        def predict_probability(column: pa.Array) -> pa.Array:
            scores = _predict_ridge_scores(column, self.features, self.weights)
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_probabilities)
            )

        return predict_probability(statistics)


def score_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that quality is 1, for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). All labels are used for training, so exclude
    any evaluation set first. Scores depend only on the text, and null text is treated as empty.
    Null labels and labels with no matching document are ignored; multiple labels for one id are
    averaged. If there are no labels, every score defaults to 1. Each text is read once, without
    truncation. Empty input returns an empty DataFrame.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    targets = labels_by_doc.agg(avg(col("quality").cast("double")).alias("label"))
    with Workspace(docs.sparkSession) as workspace:
        doc_stats = workspace.hold(compute_document_statistics(docs), "statistics")
        examples = workspace.hold(doc_stats.join(targets, "doc_id"), "examples")
        score = fit_quality_model(examples, **options).probability(col("statistics"))
        return workspace.keep(
            doc_stats.select("doc_id", score.alias("score")), "quality"
        )


def fit_quality_model(
    examples: DataFrame,
    feature_count: int = 384,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a calibrated model on all ``examples`` (``doc_id``, ``statistics``, ``label``).

    The kernel width is ``bandwidth`` times the typical distance between standardised examples.
    The calibration curve is fitted on out-of-fold scores. The normal equations are aggregated per
    fold, so holding out a fold only requires subtracting it from the total.
    """
    stddev_exprs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    count, *stddevs = examples.agg(F.count("*"), *stddev_exprs).first()
    scales = (
        np.fmax(np.array(stddevs, float), _MIN_STDDEV)
        * bandwidth
        * np.sqrt(len(STATISTICS))
    )
    features = FourierFeatures.draw(scales, feature_count, seed)
    if not count:
        return QualityModel(features, np.zeros(features.size), np.zeros(1), np.ones(1))

    fold_equations = _aggregate_normal_equations(examples, features)
    total_equations = fold_equations.sum(axis=0)
    fold_weights = np.column_stack(
        [_solve_ridge(total_equations - fold, penalty) for fold in fold_equations]
    )
    score_bins = _compute_out_of_fold_scores(examples, features, fold_weights)
    return QualityModel(
        features,
        _solve_ridge(total_equations, penalty),
        *fit_isotonic_curve(score_bins),
    )


def fit_isotonic_curve(
    score_bins: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (mean score, mean label, row count) bins sorted by score."""
    pools = []
    for score, label, count in score_bins:
        pool = np.array([score * count, label * count, count])
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, count = np.transpose(pools)
    return score_sums / count, (label_sums / count).clip(0, 1)


def _assign_fold() -> Column:
    return pmod(xxhash64("doc_id"), lit(_NUM_FOLDS))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _predict_ridge_scores(
    statistics: pa.Array, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(
        _to_feature_matrix(statistics), len(statistics) // _ROW_BATCH_SIZE + 1
    )
    return np.concatenate([features(chunk) @ weights for chunk in chunks])


def _aggregate_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute ``Z'[Z y]`` for each fold by adding per-partition partial sums element-wise."""
    shape = (_NUM_FOLDS, features.size, features.size + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch.slice(start, _ROW_BATCH_SIZE)
                augmented = np.column_stack(
                    [features(_to_feature_matrix(chunk["statistics"])), chunk["label"]]
                )
                for fold in range(_NUM_FOLDS):
                    fold_rows = augmented[chunk["fold"].to_numpy() == fold]
                    sums[fold] += fold_rows[:, :-1].T @ fold_rows
        if sums.any():
            offsets = np.arange(0, sums.size + 1, shape[2])
            yield pa.record_batch(
                {"row": offsets[:-1], "sums": to_list_array(offsets, sums.ravel())}
            )

    examples_with_fold = examples.select(
        "statistics", "label", _assign_fold().alias("fold")
    )
    partial_sums = examples_with_fold.mapInArrow(
        sum_partition, "row long, sums array<double>"
    )
    cells = partial_sums.select("row", posexplode("sums").alias("column", "value"))
    totals = (
        cells.groupBy((col("row") + col("column")).alias("cell")).sum("value").toArrow()
    )
    equations = np.zeros(shape)
    equations.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    penalties = np.full(len(equations), penalty)
    # Barely regularise the intercept, so scores far from the training data tend to its typical label.
    penalties[-1] *= 1e-6
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _compute_out_of_fold_scores(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> list[tuple[float, float, int]]:
    @arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = _predict_ridge_scores(statistics, features, fold_weights)
        return pa.array(
            scores[np.arange(len(folds)), folds.to_numpy()].clip(*_SCORE_RANGE)
        )

    scored = examples.select(
        predict_out_of_fold("statistics", _assign_fold()).alias("score"), "label"
    )
    score_bins = scored.groupBy(floor(col("score") * _NUM_SCORE_BINS))
    bin_stats = score_bins.agg(avg("score"), avg("label"), F.count("*"))
    return [row[1:] for row in sorted(bin_stats.collect())]
