import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import language_model, ngram_counts
from shelfcast.llm.language_model import fit_mixture_weights, score_documents
from shelfcast.llm.queries import language_model_scores
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    lower_words,
    prose,
    read_sample_texts,
)

END_TOKEN = None


def extract_ngrams(text):
    """Return each token's unigram, bigram and trigram as (context, token) pairs."""
    padded = [0, 0, *lower_words(text), END_TOKEN]
    return [
        [(tuple(padded[i - length : i]), padded[i]) for length in range(3)]
        for i in range(2, len(padded))
    ]


@pytest.mark.parametrize("fan_out", [2, 512])
def test_scores_match_brute_force_model_with_same_weights(spark, monkeypatch, fan_out):
    monkeypatch.setattr(ngram_counts, "MAX_FAN_OUT", fan_out)
    rng, fitted_weights = random.Random(1), []
    texts = [" ".join(rng.choices("abcdeFÉ", k=rng.randint(0, 12))) for _ in range(150)]
    texts += [None, "", "new words only", "a b " * 5_000]
    rows = [*enumerate(texts), (1, texts[1]), (None, "a b")]

    def fit_and_capture_weights(*args):
        fitted_weights.append(fit_mixture_weights(*args))
        return fitted_weights[0]

    monkeypatch.setattr(language_model, "fit_mixture_weights", fit_and_capture_weights)
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 4 > 0, block_bytes=4_000
    )
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 4]
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter(context for context, _ in counts.elements())
    total_tokens = context_counts[()]
    vocab_size = sum(context == () for context, _ in counts)

    def compute_probability(ngrams):
        known_context_ngrams = [ngram for ngram in ngrams if context_counts[ngram[0]]]
        bucket = (
            len(known_context_ngrams) * 24
            + context_counts[known_context_ngrams[-1][0]].bit_length()
            - 1
        )
        estimates = [
            1 / (vocab_size + 1),
            *(
                counts[ngram] / context_counts[ngram[0]]
                for ngram in known_context_ngrams
            ),
        ]
        assert sum(fitted_weights[0][bucket][: len(estimates)]) == pytest.approx(1)
        return np.dot(fitted_weights[0][bucket][: len(estimates)], estimates)

    assert scored_df.count() == len(rows)
    for doc_id, row in collect_by_doc_id(scored_df).items():
        doc_ngrams = extract_ngrams(dict(rows)[doc_id])
        unigram_counts = [counts[ngrams[0]] for ngrams in doc_ngrams]
        assert row[2:5] == (
            len(doc_ngrams),
            sum(map(bool, unigram_counts)),
            total_tokens,
        )
        base_score = sum(
            math.log10((c + 0.5) / (total_tokens + 0.5 * (vocab_size + 1)))
            for c in unigram_counts
        )
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(
            sum(math.log10(compute_probability(ngrams)) for ngrams in doc_ngrams)
        )


def test_weights_are_fitted_by_deleted_interpolation(spark, monkeypatch):
    rng, actual = random.Random(3), Counter()
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(0, 9))) for _ in range(80)]
    docs_df = documents(spark, texts)

    def capture_events_and_fit(events_df, *args):
        for *event, count in events_df.collect():
            actual[tuple(event)] += count
        return fit_mixture_weights(events_df, *args)

    monkeypatch.setattr(language_model, "fit_mixture_weights", capture_events_and_fit)
    score_documents(docs_df, col("doc_id") < 70, deleted_share=0.3, tolerance=1)
    validation_ids = set(
        collect_by_doc_id(
            docs_df.filter("doc_id < 70 AND pmod(xxhash64(doc_id), 1000) < 300")
        )
    )
    train_ngrams = [
        ngrams
        for doc_id in set(range(70)) - validation_ids
        for ngrams in extract_ngrams(texts[doc_id])
    ]
    counts = Counter(ngram for ngrams in train_ngrams for ngram in ngrams)
    context_counts = Counter(context for context, _ in counts.elements())
    expected = Counter()
    for ngrams in (
        ngrams for doc_id in validation_ids for ngrams in extract_ngrams(texts[doc_id])
    ):
        known_contexts = [context for context, _ in ngrams if context_counts[context]]
        estimates = (
            counts[ngram] / max(context_counts[ngram[0]], 1) for ngram in ngrams
        )
        expected[
            len(known_contexts) * 24
            + context_counts[known_contexts[-1]].bit_length()
            - 1,
            1 / 10,
            *estimates,
        ] += 1
    assert actual == expected and len(validation_ids) > 10


def test_weights_converge_to_true_mixture(spark):
    # Two tokens distributed as 0.25 x (0.5, 0.5) + 0.75 x (0.9, 0.1), in one unigram model bucket.
    rows = [(24, 0.5, 0.9, 800_000), (24, 0.5, 0.1, 200_000)]
    events_df = spark.createDataFrame(
        rows, "bucket int, p0 double, p1 double, n long"
    ).coalesce(1)
    weights = fit_mixture_weights(events_df.cache(), order=1, tolerance=1e-6)
    assert weights[24] == pytest.approx([0.25, 0.75], abs=0.01)
    assert weights[0].tolist() == [1, 0] and weights[25].tolist() == [0.5, 0.5]


def test_learned_word_order_generalizes_to_held_out_texts(spark):
    rng = random.Random(2)
    phrases = [prose(seed, 6) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=5)) for _ in range(200)]
    shuffled = " ".join(rng.sample(texts[-1].split(), 30))
    rows = collect_by_doc_id(
        score_documents(documents(spark, [*texts, shuffled]), col("doc_id") < 199)
    )
    assert rows[199].base_score == pytest.approx(rows[200].base_score)
    assert rows[199].score > rows[199].base_score + 20 > rows[200].score + 20


def test_handles_empty_training_set_and_empty_input(spark):
    docs_df = documents(spark, ["a b"])
    assert score_documents(docs_df, lit(False), order=2).collect() == [
        (0, False, 3, 0, 0, 0.0, 0.0)
    ]
    assert score_documents(docs_df.limit(0), lit(True), order=1).count() == 0


def test_held_out_sample_texts_score_above_unigram_baseline(spark, large_sample_dir):
    rows = collect_by_doc_id(language_model_scores(spark, large_sample_dir))
    token_counts = {
        doc_id: len(lower_words(text)) + 1
        for doc_id, text in read_sample_texts(large_sample_dir).items()
    }
    held_out_ids = {
        doc_id for doc_id in token_counts if zlib.crc32(b"%d" % doc_id) % 5 == 1
    }
    assert {doc_id: (row.held_out, row.n_tokens) for doc_id, row in rows.items()} == {
        doc_id: (doc_id in held_out_ids, count)
        for doc_id, count in token_counts.items()
    }
    assert rows[0].train_tokens == sum(
        count for doc_id, count in token_counts.items() if doc_id not in held_out_ids
    )
    assert (
        sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out_ids) > 0
    )
