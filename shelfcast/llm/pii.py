"""Detect and redact PII with weak supervision, using only Spark's built-in functions.

Patterns generate candidate spans. Regex, gazetteer and context labelers vote on each or abstain.
Expectation-maximisation estimates their accuracies from the whole corpus, and a logistic span
classifier is trained on the resulting probabilities. Texts are read once for fitting and once for
inference, and are never shuffled.
"""

from __future__ import annotations

import json
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    from_json,
    get,
    getbit,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from shelfcast.llm.expressions import (
    select_id_and_text,
    let,
    replace_spans,
    running_totals,
)
from shelfcast.llm.label_model import fit_logistic, fit_shared_accuracies
from shelfcast.llm.pii_kinds import IMPERSONAL_CUES, PII_KINDS, PiiKind

# Span signals and their labeler votes. The last two abstain and are only classifier features.
SIGNALS = {
    "layout": 1,
    "checksum": 1,
    "listed": 1,
    "excluded": -1,
    "cue": 1,
    "impersonal_cue": -1,
    "inside_word": -1,
    "quoted": 0,
    "assigned": 0,
}
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights (``SIGNALS`` plus an intercept) and labeler accuracies for each PII kind."""

    weights: tuple[list[float], ...]
    reliabilities: dict[tuple[str, str], float]

    def spans(self, text: Column) -> Column:
        """Return the text's PII spans as (start, end, kind, strict), ordered by kind and offset.

        Offsets are zero-based code points, end exclusive. A null text has no spans.
        """

        def is_pii(candidate: Column) -> Column:
            weights = from_json(lit(json.dumps(self.weights)), "array<array<double>>")
            feature_bits = candidate["signals"] + (1 << len(SIGNALS))
            kind_weights = weights[candidate["kind"]]
            terms = transform(
                kind_weights, lambda weight, bit: weight * getbit(feature_bits, bit)
            )
            log_odds = aggregate(terms, lit(0.0), operator.add)
            return candidate["strict"] | (log_odds > 0)

        def format_span(candidate: Column) -> Column:
            return struct(
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                lit([kind.name for kind in PII_KINDS])[candidate["kind"]].alias("kind"),
                candidate["strict"].alias("strict"),
            )

        return transform(F.filter(_find_candidate_spans(text), is_pii), format_span)


def fit_span_classifier(docs: DataFrame, prior: float = 0.3) -> SpanClassifier:
    """Fit on all candidate spans. ``prior`` is the probability of PII when all labelers abstain.

    Spans are counted by kind and signals, so at most 9 * 512 combinations are collected.
    """
    candidates = select_id_and_text(docs).select(
        inline_outer(_find_candidate_spans(col("text")))
    )
    count_rows = candidates.groupBy("kind", "signals").count().collect()
    weights, reliabilities = [], {}
    for kind_index, kind in enumerate(PII_KINDS):
        signal_counts = sorted(
            row[1:] for row in count_rows if row["kind"] == kind_index
        )
        kind_weights, accuracies = _fit_kind(signal_counts, prior)
        weights.append(kind_weights)
        reliabilities |= {
            (kind.name, name): accuracies[name] for name in SIGNALS if SIGNALS[name]
        }
    return SpanClassifier(tuple(weights), reliabilities)


def _fit_kind(
    signal_counts: list[tuple[int, int]], prior: float
) -> tuple[list, dict[str, float]]:
    counts = np.zeros(1 << len(SIGNALS))
    for signals, count in signal_counts:
        counts[signals] = count
    signal_matrix = np.arange(len(counts))[:, None] >> np.arange(len(SIGNALS)) & 1
    votes = signal_matrix * np.array(list(SIGNALS.values()))
    label_model = fit_shared_accuracies(votes, counts, prior)
    features = np.column_stack([signal_matrix, np.ones(len(counts))])
    # Add a small pseudocount so that unseen signal combinations fall back to the label model.
    weights = fit_logistic(features, label_model.posterior(votes), counts + 0.01)
    return weights.tolist(), dict(
        zip(SIGNALS, label_model.accuracy[:, 1].tolist(), strict=True)
    )


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``; see ``SpanClassifier.spans``.

    If no classifier is given, one is fitted on ``docs``. Null and empty texts have no spans. Spans
    of different kinds may overlap. Ids are only passed through, so they may be null or duplicated.
    Texts are searched in full regardless of length, and empty input gives empty output.
    """
    classifier = classifier or fit_span_classifier(docs)
    return select_id_and_text(docs).select(
        "doc_id", classifier.spans(col("text")).alias("spans")
    )


def redact_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. All rows, other columns and null texts are preserved.
    """
    classifier = classifier or fit_span_classifier(docs)

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    text = col("text").cast("string")
    return docs.withColumn(
        "text", replace_spans(text, classifier.spans(text), build_placeholder)
    )


def _find_candidate_spans(text: Column) -> Column:
    """Return deduplicated candidates as (kind, start, end, strict, signals), sorted by those fields."""
    by_prefilter = {}
    for kind_index, kind in enumerate(PII_KINDS):
        for pattern in filter(None, (kind.strict, kind.loose)):
            by_prefilter.setdefault(kind.trace, []).append(
                _find_pattern_spans(text, kind_index, pattern)
            )
    candidates = [
        when(text.rlike(prefilter), concat(*span_arrays)).otherwise(array())
        for prefilter, span_arrays in by_prefilter.items()
    ]

    def deduplicate_keep_last(sorted_spans: Column) -> Column:
        def differs_from_next(span: Column, index: Column) -> Column:
            next_span = get(sorted_spans, index + 1)
            fields_equal = [
                span[field].eqNullSafe(next_span[field])
                for field in ("kind", "start", "end")
            ]
            return ~reduce(operator.and_, fields_equal)

        return F.filter(sorted_spans, differs_from_next)

    return let(sort_array(concat(*candidates)), deduplicate_keep_last)


def _find_pattern_spans(text: Column, kind_index: int, pattern: str) -> Column:
    """Return a candidate span for each match of ``pattern``.

    Spark does not return offsets for all matches, so they are derived from match and gap lengths.
    """
    kind = PII_KINDS[kind_index]

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            before = right(gaps[index], lit(_CONTEXT_CHARS))
            after = left(gaps[index + 1], lit(1))
            is_strict = pattern == kind.strict
            strict = kind.valid(match) if is_strict and kind.valid else lit(is_strict)
            return struct(
                lit(kind_index).alias("kind"),
                (ends[index] - length(match)).alias("start"),
                ends[index].alias("end"),
                strict.alias("strict"),
                let(
                    before, lambda context: _encode_signals(kind, context, match, after)
                ).alias("signals"),
            )

        return transform(matches, build_candidate)

    def locate_matches(matches: Column) -> Column:
        def locate_from_gaps(gaps: Column) -> Column:
            lengths = transform(
                matches, lambda match, index: length(gaps[index]) + length(match)
            )
            return let(
                running_totals(lengths),
                lambda ends: build_candidates(matches, gaps, ends),
            )

        candidates = let(split(text, pattern), locate_from_gaps)
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _encode_signals(
    kind: PiiKind, before: Column, span: Column, after: Column
) -> Column:
    """Encode a span's signals as a bitmask with one bit per entry in ``SIGNALS``."""

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iU)(?<!\p{{L}})(?:{cues})\b\W*+(?:\w++[^\w.\n]*+){{0,2}}\z"
        )

    signals = {
        "cue": is_preceded_by(kind.cues),
        "impersonal_cue": is_preceded_by(IMPERSONAL_CUES),
        "inside_word": before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"[\p{L}\p{N}]"),
        "quoted": before.rlike("[\"'<]\\z") & after.rlike("[\"'>]"),
        "assigned": before.rlike(r"[:=]\W*+\z"),
    }
    if kind.layout:
        signals["layout"] = (
            span.rlike(rf"\A(?:{kind.layout})\z") & ~signals["inside_word"]
        )
    if kind.checksum:
        signals["checksum"] = kind.checksum(span)
    if kind.listed:
        signals["listed"] = span.rlike(kind.listed)
    if kind.excluded:
        signals["excluded"] = span.rlike(kind.excluded)
    bits = [
        flag.cast("int") * (1 << list(SIGNALS).index(name))
        for name, flag in signals.items()
    ]
    return reduce(operator.add, bits)
