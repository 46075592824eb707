"""PII detection and redaction tests. All names, numbers, addresses and keys are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from shelfcast.llm.label_model import fit_logistic, fit_shared_accuracies, sigmoid
from shelfcast.llm.pii import find_pii, fit_span_classifier, redact_pii
from shelfcast.llm.queries import personal_data_spans, read_table
from tests.llm.corpus import collect_by_doc_id, documents, prose, read_sample_texts
from tests.planning import get_physical_plan


def find_validated_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_valid_card(match):
        luhn_digits = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        ]
        return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def classifier(spark, large_sample_dir):
    return fit_span_classifier(read_table(spark, large_sample_dir, "documents"))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random((20_000, 4)) < 0.7
    model = fit_shared_accuracies(
        *np.unique(votes, axis=0, return_counts=True), prior=0.3
    )
    np.testing.assert_allclose(model.accuracy[:, 1], accuracies, atol=0.02)


@pytest.mark.parametrize("scale", [1, 300, 10**6])
def test_label_model_converges_with_stable_accuracy_despite_rare_conflicts(
    caplog, scale
):
    votes = np.array([[1, 0], [1, -1]])
    counts = np.array([1_300, 2]) * scale
    model = fit_shared_accuracies(votes, counts, prior=0.3, max_rounds=50)
    assert not caplog.records
    assert (
        model.accuracy[0, 1] == pytest.approx(0.8, abs=0.001)
        and model.accuracy[1, 1] < 0.75
    )


def test_classifier_converges_on_billions_of_spans(caplog):
    features = np.column_stack([np.arange(8)[:, None] >> np.arange(3) & 1, np.ones(8)])
    targets = sigmoid(features @ [1.4, -0.7, 2.1, -0.8])
    counts = np.full(8, 0.01)
    counts[[3, 5]] = 4e10, 7e9
    weights = fit_logistic(features, targets, counts)
    assert not caplog.records
    np.testing.assert_allclose(
        sigmoid(features @ weights)[[3, 5]], targets[[3, 5]], atol=1e-9
    )


def test_strict_spans_match_regex_reference(spark, classifier):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "_",
        "(1)",
        "0",
        "255",
        "256",
        "10.0.01.1",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "378282246310005",
        "+1 (202) 555-0143",
        "x",
        "é",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1_500)
    ]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.999.4.5.6.7", " x 10.1.2.3" * 3_000]
    for doc_id, row in collect_by_doc_id(
        find_pii(documents(spark, texts), classifier)
    ).items():
        actual = [
            (span.kind, span.start, span.end) for span in row.spans if span.strict
        ]
        assert actual == find_validated_spans(texts[doc_id]), texts[doc_id]


def test_redacts_pii_supported_by_labeling_functions_and_preserves_other_text(
    spark, classifier
):
    expected_redactions = {
        "😀 mail ann@example.org.": "😀 mail [EMAIL].",
        "ann (at) example [dot] org": "[EMAIL]",
        "pay 9807915762804491 now": "pay [CARD] now",
        "at 10.51.17.173 9807915762804491": "at [IP] [CARD]",
        "+1 (202) 555-0143 or (202) 555-0188": "[PHONE] or [PHONE]",
        "Phone: 030 1234567": "Phone: [PHONE]",
        "+378282246310005": "[PHONE]",
        "host 2001:db8::8a2e:370:7334": "host [IP]",
        "it is 123-45-6789": "it is [SSN]",
        "to DE89 3704 0044 0532 0130 00.": "to [IBAN].",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
        "She lives at 12 Maple Street.": "She lives at [ADDRESS].",
        "Contact Maria Quenby or Dr. Ysolde Varga.": "Contact [NAME] or Dr. [NAME].",
    }
    non_pii_texts = [
        "order 123-45-6789 of 1234567890 items, 0000 0000 0000 0001x",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
        "The Apache License, Version 2.0, from New York in 2021-03-04; 999.1.1.1",
        "Anna Anna Anna at George Washington University",
        prose(1, 50_000),
        *(
            "1" * 100_001,
            "1 " * 50_001,
            "a" * 100_000 + "@",
            "a." * 50_000,
            "Aa" * 50_000 + " B",
        ),
        *("", None),
    ]
    rows = [
        *enumerate([*expected_redactions, *non_pii_texts]),
        (None, "a@b.c"),
        (None, "a@b.c"),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_pii(docs_df, classifier)
    assert redacted_df.columns == docs_df.columns
    actual = [row.text for row in redacted_df.collect()]
    assert actual[: len(expected_redactions)] == list(expected_redactions.values())
    assert [text[:80] for text in set(non_pii_texts) - set(actual)] == []
    assert actual[-2:] == ["[EMAIL]", "[EMAIL]"]


def test_empty_table_has_no_spans(spark):
    assert find_pii(documents(spark, [])).count() == 0


def test_sample_query_finds_all_strict_spans_without_python_udfs_or_shuffle(
    spark, large_sample_dir
):
    spans_df = personal_data_spans(spark, large_sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(spans_df))
    rows = collect_by_doc_id(spans_df)
    for doc_id, text in read_sample_texts(large_sample_dir).items():
        row, strict_spans = rows[doc_id], find_validated_spans(text)
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in strict_spans
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert sum(row[1:5]) == len(strict_spans) and set(serialized_spans) <= set(
            row.spans.split(",")
        )
        assert bool(row.spans) == bool(
            re.search(r"@|\d{4}|\d+(\.\d+){3}|token = ", text)
        )
        for card in re.finditer(r"\b\d{16}\b", text):
            assert f"card:{card.start()}:{card.end()}" in row.spans
