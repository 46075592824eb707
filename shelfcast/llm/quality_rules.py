"""Rule-based document quality scoring using only built-in Spark functions.

Requiring every rule to pass would drop good documents that are outliers on a single metric.
Instead, each rule votes positive, votes negative or abstains. Expectation-maximisation estimates
each rule's accuracy over the whole corpus, and the score is the posterior probability of quality.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    bitwise_not,
    call_function,
    coalesce,
    col,
    concat,
    exp,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from shelfcast.llm.expressions import WORD_PATTERN, select_id_and_text
from shelfcast.llm.label_model import LabelModel, fit_class_accuracies
from shelfcast.sources.scratch import stage

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *("and", "be", "have", "in", "is", "of", "that", "the", "to", "with"),
    *("de", "des", "du", "en", "est", "et", "la", "le", "les", "un"),
    *("das", "den", "der", "die", "ist", "mit", "nicht", "und", "von", "zu"),
    *("con", "del", "el", "las", "los", "por", "que", "se", "una", "y"),
)

# Symbols that do not appear consecutively or in isolation in normal prose.
_SYMBOL_CHARS = "!#$%&*+/<=>?@^_|~"
_GOOD_QUALITY_PRIOR = 0.8


def compute_document_metrics(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts used by the rules. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    line, and ``n_repeat_words`` the words covered by a trigram that occurs more than once.
    """
    # Substring searches and 64-bit word hashes are several times faster than regular expressions
    # and string arrays, so they are used wherever they give the same counts.
    text, parts, words, lines = map(col, ("text", "parts", "words", "lines"))
    normalized = when(
        _contains_any(text, "\t\v\f\r"), translate(text, "\t\v\f\r", "    ")
    )
    tokens = split(replace(normalized.otherwise(text), lit("\n"), lit(" ")), " ")
    stray_pattern = rf"[{_SYMBOL_CHARS}](?:[{_SYMBOL_CHARS}]++|(?<!\S.)(?!\S))"
    tokenized = select_id_and_text(docs).select(
        "doc_id",
        transform(tokens, lambda token: xxhash64(token)).alias("parts"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        length(text).alias("n_chars"),
        _count_occurrences(text, "#*$%&|<>").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}{2,}+")).alias("n_shouted_words"),
        regexp_count(text, lit(r"[.,;:?!](?<![.,;:?!]{2})(?!\S)")).alias(
            "n_sentence_marks"
        ),
        when(
            _contains_any(text, _SYMBOL_CHARS), regexp_count(text, lit(stray_pattern))
        ).alias("stray"),
    )
    tokenized = tokenized.withColumn("words", array_remove(parts, xxhash64(lit(""))))
    stop_word_hashes = array(*(xxhash64(lit(word)) for word in STOP_WORDS))
    counts = {
        "n_words": size(words),
        "word_chars": col("n_chars") - (size(parts) - 1),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeated")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_doubled_words": size(
            F.filter(words, lambda word, pos: word == get(words, pos - 1))
        ),
        "n_stop_words": size(array_intersect(words, stop_word_hashes)),
        "n_shouted_words": col("n_shouted_words"),
        "n_sentence_marks": col("n_sentence_marks"),
        "n_stray_marks": coalesce("stray", lit(0)),
    }
    with_repeats = _add_repeated_trigrams(tokenized)
    return with_repeats.select(
        "doc_id", *(n.cast("long").alias(name) for name, n in counts.items())
    )


def build_rule_votes() -> dict[str, Column]:
    """Build each rule's vote expression over the metrics: 1 (good), -1 (bad) or 0 (abstain)."""

    def per_word(count_col: str) -> Column:
        return try_divide(count_col, "n_words")

    def vote(is_good: Column, is_bad: Column) -> Column:
        return when(is_bad, -1).when(is_good, 1).otherwise(0)

    def vote_on_ratio(
        ratio: Column, pass_threshold: float, fail_threshold: float
    ) -> Column:
        return vote(ratio <= pass_threshold, ratio > fail_threshold)

    # The absence of a feature is weak evidence in a short document.
    is_long = col("n_words") >= 50
    mean_word_length = per_word("word_chars")
    punct_ratio = per_word("n_sentence_marks")
    # In prose, vocabulary size grows faster than the square root of the word count.
    lexical_diversity = try_divide("n_distinct_words", sqrt("n_words"))
    anomaly_ratio = sum(
        map(per_word, ["n_stray_marks", "n_shouted_words", "n_doubled_words"])
    )
    return {
        "ordinary_words": vote_on_ratio(anomaly_ratio, 0.1, 0.3),
        "doubled_words": vote_on_ratio(per_word("n_doubled_words"), 0.05, 0.2),
        "word_length": vote(
            mean_word_length.between(3.5, 8), ~mean_word_length.between(3, 10)
        ),
        "symbols": vote_on_ratio(per_word("n_symbols"), 0.02, 0.1),
        "stray_marks": vote_on_ratio(per_word("n_stray_marks"), 0.02, 0.1),
        "shouting": vote_on_ratio(per_word("n_shouted_words"), 0.1, 0.3),
        "repeated_lines": vote_on_ratio(try_divide("n_dup_lines", "n_lines"), 0.1, 0.3),
        "repeated_phrases": vote_on_ratio(per_word("n_repeat_words"), 0.2, 0.5),
        "vocabulary": vote(lexical_diversity >= 5, is_long & (lexical_diversity < 3.5)),
        "stop_words": vote(
            col("n_stop_words") >= 4, is_long & (col("n_stop_words") < 2)
        ),
        "sentences": vote(
            punct_ratio.between(0.04, 0.3), is_long & ~punct_ratio.between(0.02, 0.5)
        ),
    }


def fit_rule_accuracies(
    metrics: DataFrame, rules: Mapping[str, Column], max_false_alarm_rate: float = 0.1
) -> LabelModel:
    """Fit the label model on all rows, grouped into at most ``3 ** len(rules)`` vote patterns."""
    pattern_counts = metrics.groupBy(
        *(vote.alias(name) for name, vote in rules.items())
    ).count()
    table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    return fit_class_accuracies(
        table[:, :-1], table[:, -1], _GOOD_QUALITY_PRIOR, max_false_alarm_rate
    )


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return ``compute_document_metrics`` rows with ``failed_rules`` and ``quality_probability``.

    ``rules`` are vote expressions over the metric columns and default to ``build_rule_votes()``.
    A text with no words gets probability 0. Ids are only passed through, so they may be null or
    duplicated. Texts of any length are read once and never shuffled. Empty input returns an empty
    DataFrame.
    """
    rules = {
        name: coalesce(vote, lit(0))
        for name, vote in (rules or build_rule_votes()).items()
    }
    metrics = stage(compute_document_metrics(docs), "measures")
    model = fit_rule_accuracies(metrics, rules)
    log_odds = lit(model.prior_log_odds)
    for vote, neg_weight, pos_weight in zip(
        rules.values(), *model.evidence(), strict=True
    ):
        log_odds += (
            when(vote < 0, float(neg_weight))
            .when(vote > 0, float(pos_weight))
            .otherwise(0)
        )
    failed_rules = array_compact(
        array(*(when(vote < 0, name) for name, vote in rules.items()))
    )
    probability = when(col("n_words") > 0, 1 / (1 + exp(-log_odds))).otherwise(0.0)
    return metrics.withColumns(
        {"failed_rules": failed_rules, "quality_probability": probability}
    )


def _contains_any(text: Column, chars: str) -> Column:
    return reduce(operator.or_, map(text.contains, chars))


def _count_occurrences(text: Column, ascii_chars: str) -> Column:
    def count_char(char: str) -> Column:
        removed_bytes = octet_length(text) - octet_length(replace(text, lit(char)))
        return when(text.contains(char), removed_bytes).otherwise(0)

    return reduce(operator.add, map(count_char, ascii_chars))


def _add_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats`` (position pairs of equal trigrams) and ``repeated`` (their distinct positions).

    Each trigram is packed into one integer: its hash, with its position in the low bits. Sorting
    these keys makes equal trigrams adjacent, so the cost is O(n log n) even for long texts.
    """
    words, keys, hash_bits = map(col, ("words", "keys", "hash_bits"))

    def hash_trigram(pos: Column) -> Column:
        suffix_hash = shiftrightunsigned(words[pos + 1], 1).bitwiseXOR(
            shiftleft(words[pos + 2], 1)
        )
        return words[pos].bitwiseXOR(suffix_hash)

    def index_range(count: Column) -> Column:
        return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

    def matches_next_hash(rank: Column) -> Column:
        return keys[rank].bitwiseXOR(keys[rank + 1]).bitwiseAND(hash_bits) == 0

    def unpack_positions(rank: Column) -> Column:
        earlier, later = (
            keys[r].bitwiseAND(bitwise_not(hash_bits)) for r in (rank, rank + 1)
        )
        return struct(earlier.alias("earlier"), later.alias("later"))

    def pack_sort_key(pos: Column) -> Column:
        return coalesce(hash_trigram(pos).bitwiseAND(hash_bits) + pos, lit(0))

    position_bits = length(F.bin(size(words)))
    hash_mask = call_function("shiftleft", lit(-1).cast("long"), position_bits)
    pairs = transform(
        F.filter(index_range(size(keys) - 1), matches_next_hash), unpack_positions
    )
    repeats = F.filter(
        pairs, lambda pair: hash_trigram(pair["earlier"]) == hash_trigram(pair["later"])
    )
    return (
        df.withColumn("hash_bits", hash_mask)
        .withColumn(
            "keys", sort_array(transform(index_range(size(words) - 2), pack_sort_key))
        )
        .withColumn("repeats", repeats)
        .withColumn("repeated", array_union("repeats.earlier", "repeats.later"))
    )


def _count_covered_words(starts: Column) -> Column:
    second = transform(starts, lambda pos: pos + 1)
    third = transform(starts, lambda pos: pos + 2)
    return size(array_distinct(concat(starts, second, third)))
