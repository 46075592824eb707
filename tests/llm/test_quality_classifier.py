import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm.document_statistics import STATISTICS, compute_document_statistics
from shelfcast.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from shelfcast.llm.queries import quality_scores, quality_training_labels
from tests.llm.corpus import collect_by_doc_id, documents, junk, prose


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(6, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    scores, labels = fit_isotonic_curve(
        [(0.0, 0.0, 1), (0.2, 1.0, 1), (0.6, 0.0, 3), (1.0, 1.0, 2)]
    )
    assert scores.tolist() == pytest.approx([0, 0.5, 1]) and labels.tolist() == [
        0,
        0.25,
        1,
    ]


def test_isotonic_fit_matches_max_min_formula():
    rng = np.random.default_rng(3)
    scores = np.sort(rng.random(40))
    counts = rng.integers(1, 9, 40)
    labels = (scores + rng.random(40)) / 2
    expected = [
        max(
            min(
                np.average(labels[start:end], weights=counts[start:end])
                for end in range(i + 1, 41)
            )
            for start in range(i + 1)
        )
        for i in range(40)
    ]
    levels = fit_isotonic_curve(list(zip(scores, labels, counts, strict=True)))[1]
    assert levels.tolist() == pytest.approx(sorted(set(expected)))


def test_document_statistics_match_hand_computed_values(spark):
    rows = collect_by_doc_id(
        compute_document_statistics(documents(spark, ["Go go 1!\nGo go 1!", None]))
    )
    actual = dict(zip(STATISTICS, np.square(rows[0].statistics), strict=True))
    expected = {"upper_case": 2 / 17, "exclamations": 2 / 17, "line_breaks": 1 / 17}
    expected |= {
        "repeated_words": 4 / 6,
        "doubled_words": 2 / 6,
        "repeated_lines": 1 / 2,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not any(rows[1].statistics)


def test_distributed_fit_matches_closed_form_ridge_and_learns_circular_boundary(spark):
    points = np.zeros((600, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(2).normal(size=(600, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.1).astype(float)
    rows = list(zip(range(600), points.tolist(), labels.tolist(), strict=True))
    df = spark.createDataFrame(
        rows, "doc_id long, statistics array<double>, label double"
    )
    model = fit_quality_model(
        df.filter("doc_id < 400"), feature_count=64, bandwidth=0.3
    )

    design = model.features(points[:400])
    penalties = np.diag([0.1] * 64 + [1e-7])
    expected_weights = np.linalg.solve(
        design.T @ design + penalties, design.T @ labels[:400]
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-8)
    held_out_df = df.filter("doc_id >= 400").select(
        model.probability(df.statistics), "label"
    )
    assert (
        np.mean([(score > 0.5) == label for score, label in held_out_df.collect()])
        > 0.93
    )


def test_scoring_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, junk(n // 5, 60 + n) if n % 5 == 0 else prose(n, 60 + n))
        for n in range(120)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(100)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, prose(1, 100_000)),
        (None, rows[1][1]),
        rows[1],
    ]
    docs_df = documents(spark, rows + edge_cases)
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    scored_df = score_quality(docs_df, labels)
    scores = {doc_id: row.score for doc_id, row in collect_by_doc_id(scored_df).items()}
    assert scored_df.count() == 125 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] >= 0.7 for n in range(100, 120)] == [
        n % 5 > 0 for n in range(100, 120)
    ]
    assert scores[200] == pytest.approx(scores[201]) and scores[None] == pytest.approx(
        scores[1]
    )
    assert {row.score for row in score_quality(docs_df, labels.limit(0)).collect()} == {
        1.0
    }
    assert score_quality(docs_df.limit(0), labels).count() == 0


def test_held_out_accuracy_on_sample(spark, large_sample_dir):
    scores = collect_by_doc_id(quality_scores(spark, large_sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scores.items()
    )
    training_labels = collect_by_doc_id(
        quality_training_labels(spark, large_sample_dir)
    )
    assert training_labels and not any(
        scores[doc_id].held_out for doc_id in training_labels
    )
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    held_out_labels = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scores[row["doc_id"]].predicted == row["quality"]
                for row in held_out_labels
            ]
        )
        > 0.97
    )
