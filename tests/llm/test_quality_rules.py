import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import quality_rules, queries, queries_sql
from shelfcast.llm.label_model import fit_class_accuracies
from shelfcast.llm.quality_rules import (
    apply_quality_rules,
    compute_document_metrics,
    build_rule_votes,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import collect_by_doc_id, documents, junk, prose, run_sql
from tests.planning import get_physical_plan


def test_document_metrics_match_hand_computed_counts(spark):
    expected_counts = {
        "a b c x a b c d": (8, 8, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "ab c d a bc d A b c": (9, 11, 0, 0, 0),
        "x\n \nx\nx \n \nx": (4, 4, 0, 2, 4),
        "😀 é\x0b<#>|\x00": (2, 8, 4, 0, 0),
        " \t\n": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
        "to be " * 100_000: (200_000, 400_000, 0, 0, 200_000),
    }
    rows = compute_document_metrics(documents(spark, list(expected_counts))).collect()
    assert [row[1:6] for row in rows] == list(expected_counts.values())


def test_rules_flag_non_latin_uppercase_stray_symbols_and_doubled_words(spark):
    # Synthetic texts, deliberately corrupted for this test.
    clean_words = prose(1, 90).split()
    rule_by_text = {
        "ЭТО ОЧЕНЬ ГРОМКИЙ ТЕКСТ": "shouting",
        "ΠΟΛΥ ΔΥΝΑΤΟ ΚΕΙΜΕΝΟ": "shouting",
        **{
            " ".join(word + symbol * 3 for word in clean_words): "stray_marks"
            for symbol in "+/<>?@^_"
        },
        **{
            " ".join(np.repeat(clean_words, repeats)): "doubled_words"
            for repeats in (2, 3)
        },
    }
    scored_df = apply_quality_rules(documents(spark, [*rule_by_text, prose(1, 90)]))
    *rows, clean_row = scored_df.sort("doc_id").collect()
    assert [
        rule
        for row, rule in zip(rows, rule_by_text.values())
        if rule not in row.failed_rules
    ] == []
    assert clean_row.failed_rules == []


def test_sentence_marks_count_only_single_word_final_punctuation(spark):
    rows = compute_document_metrics(
        documents(spark, ["Look: it works!", "1.5 a,b so..."])
    ).collect()
    assert [row.n_sentence_marks for row in rows] == [2, 0]


def test_label_model_recovers_per_class_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracy = np.array([[0.5, 0.98], [0.9, 0.9], [0.7, 0.95], [0.6, 0.6], [0.8, 0.99]])
    is_good = rng.random(40_000) < 0.75
    is_correct = rng.random((40_000, 5)) < accuracy[:, is_good.astype(int)].T
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((40_000, 5)) < 0.8
    )
    model = fit_class_accuracies(
        *np.unique(votes, axis=0, return_counts=True), prior=0.5
    )
    np.testing.assert_allclose(model.accuracy, accuracy, atol=0.03)
    assert abs(model.prior - 0.75) < 0.02


def test_posteriors_match_row_by_row_expectation_maximisation(spark):
    texts = [f"{prose(n, 5 + n % 60)} {junk(n, n % 3 * (n % 40))}" for n in range(150)]
    scored_df = apply_quality_rules(documents(spark, texts))
    rows = (
        scored_df.select("quality_probability", *build_rule_votes().values())
        .fillna(0)
        .collect()
    )
    votes = [row[1:] for row in rows]

    def estimate_accuracy(rule, correct_vote, weights):
        weighted_votes = [
            (doc_votes[rule], weight)
            for doc_votes, weight in zip(votes, weights)
            if doc_votes[rule]
        ]
        correct_weight = sum(
            weight for vote, weight in weighted_votes if vote == correct_vote
        )
        return min(
            max(
                (correct_weight + 8)
                / (sum(weight for _, weight in weighted_votes) + 10),
                0.01,
            ),
            0.999,
        )

    def likelihood(doc_votes, correct_vote, accuracies):
        return math.prod(
            a if v == correct_vote else 1 - a
            for v, a in zip(doc_votes, accuracies)
            if v
        )

    posteriors, rules = [float(doc_votes.count(-1) <= 1) for doc_votes in votes], range(
        len(votes[0])
    )
    for _ in range(300):
        sensitivity = [
            max(estimate_accuracy(rule, 1, posteriors), 0.9) for rule in rules
        ]
        specificity = [
            max(
                estimate_accuracy(r, -1, [1 - p for p in posteriors]),
                1 - sensitivity[r],
            )
            for r in rules
        ]
        prior = (sum(posteriors) + 10 * quality_rules._GOOD_QUALITY_PRIOR) / (
            len(posteriors) + 10
        )
        ratios = [
            likelihood(doc_votes, 1, sensitivity)
            / likelihood(doc_votes, -1, specificity)
            for doc_votes in votes
        ]
        posteriors = [prior * ratio / (prior * ratio + 1 - prior) for ratio in ratios]
    assert [row.quality_probability for row in rows] == pytest.approx(
        posteriors, abs=1e-6
    )
    assert any(0.05 < p < 0.95 for p in posteriors)


def test_fit_logs_non_convergence_at_max_rounds(caplog):
    votes = np.array([[1, 1, -1], [-1, -1, 1]])
    counts = np.array([50, 40])
    fit_class_accuracies(votes, counts, prior=0.5)
    assert not caplog.text
    fit_class_accuracies(votes, counts, prior=0.5, max_rounds=1)
    assert "have not converged in 1 rounds" in caplog.text


def test_single_failed_rule_does_not_reject_high_quality_text(spark):
    rows = [
        (n, junk(n // 5, 100 + n) if n % 5 == 0 else prose(n, 100 + n))
        for n in range(200)
    ]
    repeated_lines_text = prose(1, 300).replace("\n", "\nAgain.\n")
    rows += [
        (200, repeated_lines_text),
        (201, None),
        (202, ""),
        (None, prose(2, 90)),
        rows[1],
    ]
    scored_df = apply_quality_rules(documents(spark, rows))
    actual = collect_by_doc_id(scored_df)
    assert scored_df.count() == len(rows)
    assert [n for n in range(200) if actual[n].quality_probability <= 0.5] == list(
        range(0, 200, 5)
    )
    assert (
        actual[200].failed_rules == ["repeated_lines"]
        and actual[200].quality_probability > 0.9
    )
    assert actual[201].quality_probability == actual[202].quality_probability == 0
    assert apply_quality_rules(documents(spark, [])).count() == 0


def test_single_class_corpus_gets_uniform_predictions(spark):
    for generate_text, is_good in ((prose, True), (junk, False)):
        scored_df = apply_quality_rules(
            documents(spark, [generate_text(n, 100 + n) for n in range(80)])
        )
        assert {row.quality_probability > 0.5 for row in scored_df.collect()} == {
            is_good
        }


def test_metrics_plan_has_no_python_udfs_or_shuffle(spark, sample_dir):
    metrics_df = compute_document_metrics(
        queries.read_table(spark, sample_dir, "documents")
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(metrics_df))


def test_sample_results_match_sql_reference_and_labels(spark, large_sample_dir):
    results_df = queries.quality_rule_verdicts(spark, large_sample_dir)
    expected = run_sql(
        large_sample_dir, "documents", queries_sql.WORD_AND_REPEAT_COUNTS_SQL
    )
    assert_same_rows(results_df.select(*expected.column_names), expected)
    rows = collect_by_doc_id(results_df)
    assert not any(row.kept and row.base_failed for row in rows.values())
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    eligible_labels = [
        label for label in labels if not rows[label["doc_id"]].base_failed
    ]
    assert (
        np.mean(
            [
                rows[label["doc_id"]].kept == label["quality"]
                for label in eligible_labels
            ]
        )
        > 0.98
    )
