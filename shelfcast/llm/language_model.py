"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980)."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from shelfcast.llm.ngram_counts import (
    DELETED,
    RETAINED,
    SCORED_ONLY,
    BlockTokens,
    count_ngrams,
    lookup_ngram_counts,
    build_token_blocks,
)
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.llm.workspace import Workspace

# Contexts are bucketed by log2 of their count; the last bucket has no upper bound.
_COUNT_BUCKETS = 24
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


class CorpusStats(NamedTuple):
    """Document and token counts of a split, and the vocabulary size of the full training set."""

    documents: int
    tokens: int
    vocabulary: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_share: float = 0.1,
    tolerance: float = 1e-4,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Train on the rows of ``docs`` where ``is_training`` is true, then score all rows.

    Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. A
    token's probability interpolates a uniform distribution, over the training vocabulary plus an
    unknown token, with the maximum-likelihood estimates of every order up to ``order``. The weights
    depend on the longest context seen in training and on its count. To fit them, ``deleted_share``
    of the training documents are held out and predicted from the counts of the rest, and
    expectation-maximisation runs until the mean log-likelihood improves by less than ``tolerance``.
    The final scores use the counts of all training documents.

    Returns one row per input row: ``doc_id``, ``trained`` (whether it was used for training),
    ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens``, ``score`` (the text's log10
    probability) and ``base_score`` (the same under a unigram model with add-half smoothing).

    A null or empty text has only the end token. Duplicate rows are counted separately, and a null
    ``is_training`` is treated as false. Without training rows, scores are 0. Empty input returns an
    empty DataFrame, and a text longer than ``block_bytes`` gets its own block.
    """
    is_held_out = pmod(xxhash64("doc_id"), lit(1_000)) < 1_000 * deleted_share
    role = when(is_training, when(is_held_out, DELETED).otherwise(RETAINED))
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        role.otherwise(SCORED_ONLY).alias("role"),
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks = workspace.hold(build_token_blocks(texts, block_bytes), "tokens")
        role_counts = np.zeros((3, 2), np.int64)
        for role_id, *counts in (
            blocks.groupBy("role")
            .agg(F.sum(size("doc_ids")), F.sum("n_tokens"))
            .collect()
        ):
            role_counts[role_id] = counts
        ngram_counts = count_ngrams(
            workspace, blocks, order, int(role_counts[:, 1].sum())
        )
        vocab_size = (
            ngram_counts.filter(col("order") == 1).agg(F.sum("n_distinct")).first()[0]
            or 0
        )
        retained = CorpusStats(*role_counts[RETAINED].tolist(), vocab_size)
        trained = CorpusStats(
            *(role_counts[RETAINED] + role_counts[DELETED]).tolist(), vocab_size
        )

        with Workspace(docs.sparkSession) as fit_workspace:
            events = fit_workspace.hold(
                _count_held_out_events(blocks, ngram_counts, retained, order), "events"
            )
            weights = fit_mixture_weights(events, order, tolerance)

        def score_block(block: dict, block_counts: pa.Table) -> pa.Table:
            return _score_block(block, block_counts, trained, weights)

        scores = workspace.keep(
            _cogroup_by_block(
                blocks, ngram_counts.drop("retained"), score_block, _SCORE_SCHEMA
            ),
            "scores",
        )
    train_tokens = lit(trained.tokens).cast("long").alias("train_tokens")
    return scores.select(*scores.columns[:4], train_tokens, "base_score", "score")


def fit_mixture_weights(events: DataFrame, order: int, tolerance: float) -> np.ndarray:
    """Fit interpolation weights per bucket and order using expectation-maximisation.

    ``events`` has a ``bucket``, probability estimates ``p0``... and a count ``n``. Each iteration
    runs one aggregation. Orders with an unseen context get zero weight, so that every mixture sums
    to 1. Add-one smoothing keeps the remaining weights positive.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    orders = np.arange(order + 1)
    order_mask = orders <= np.repeat(orders, _COUNT_BUCKETS)[:, None]
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    log_likelihood = -np.inf
    while True:
        flat_weights = from_json(lit(str(weights.ravel().tolist())), "array<double>")
        offset = col("bucket") * (order + 1)
        weighted_probs = [
            flat_weights[offset + k] * col(f"p{k}") for k in range(order + 1)
        ]
        mixture_prob, token_count = reduce(operator.add, weighted_probs), col("n")
        count_exprs = [
            F.sum(token_count * prob / mixture_prob) for prob in weighted_probs
        ]
        bucket_stats = events.groupBy("bucket").agg(
            F.sum(token_count * log(mixture_prob)), *count_exprs
        )
        sums = np.array(bucket_stats.collect()).reshape(-1, order + 3)

        expected_counts = order_mask.astype(float)
        expected_counts[sums[:, 0].astype(int)] += sums[:, 2:]
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_log_likelihood = log_likelihood
        log_likelihood = sums[:, 1].sum() / max(sums[:, 2:].sum(), 1)
        if log_likelihood - prev_log_likelihood < tolerance or not len(sums):
            break
    return weights


def _estimate_token_probabilities(
    tokens: BlockTokens,
    ngram_counts: pa.Table,
    count_column: str,
    stats: CorpusStats,
    order: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and probability estimates for orders 0 (uniform) to ``order``."""
    token_count = len(tokens.hashes)
    buckets = np.zeros(token_count, np.int32)
    estimates = [np.full(token_count, 1 / (stats.vocabulary + 1))]
    context_counts = np.full(token_count, float(stats.tokens))
    for length in range(1, order + 1):
        counts = lookup_ngram_counts(tokens, ngram_counts, length, count_column)
        estimates.append(counts / np.maximum(context_counts, 1))
        log2_counts = np.minimum(np.frexp(context_counts)[1], _COUNT_BUCKETS) - 1
        buckets = np.where(
            context_counts > 0, length * _COUNT_BUCKETS + log2_counts, buckets
        )
        # Unless it ends its text, each n-gram is the context of exactly one following token.
        context_counts = tokens.preceding(counts, stats.documents)
    return buckets, estimates


def _count_held_out_events(
    blocks: DataFrame, ngram_counts: DataFrame, retained: CorpusStats, order: int
) -> DataFrame:
    """Count held-out tokens, grouped by their bucket and estimates under the retained split."""
    prob_columns = [f"p{k}" for k in range(order + 1)]

    def count_events(block: dict, block_counts: pa.Table) -> pa.Table:
        buckets, estimates = _estimate_token_probabilities(
            BlockTokens.of(block), block_counts, "retained", retained, order
        )
        table = pa.table([buckets, *estimates], ["bucket", *prob_columns])
        grouped = table.group_by(table.column_names, use_threads=False)
        return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})

    schema = ", ".join(
        ["bucket int", *(f"{name} double" for name in prob_columns), "n long"]
    )
    held_out_blocks = blocks.filter(col("role") == DELETED)
    return _cogroup_by_block(
        held_out_blocks,
        ngram_counts.dropna(subset="retained").drop("trained"),
        count_events,
        schema,
    )


def _score_block(
    block: dict, ngram_counts: pa.Table, trained: CorpusStats, weights: np.ndarray
) -> pa.Table:
    tokens = BlockTokens.of(block)
    buckets, estimates = _estimate_token_probabilities(
        tokens, ngram_counts, "trained", trained, weights.shape[1] - 1
    )
    mixture_probs = sum(
        weights[:, k][buckets] * estimate for k, estimate in enumerate(estimates)
    )
    unigram_counts = np.rint(estimates[1] * trained.tokens)
    base_probs = (unigram_counts + 0.5) / (
        trained.tokens + 0.5 * (trained.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trained": np.full(len(tokens.starts), block["role"] != SCORED_ONLY),
            "n_tokens": np.diff(tokens.starts, append=len(unigram_counts)),
            "n_known": np.add.reduceat(
                unigram_counts > 0, tokens.starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(base_probs), tokens.starts),
            "score": np.add.reduceat(np.log10(mixture_probs), tokens.starts),
        }
    )


def _cogroup_by_block(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    func: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def apply_to_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return func(block.to_pylist()[0], block_counts)

    num_partitions = get_shuffle_partitions(blocks)
    left, right = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (blocks, ngram_counts)
    )
    return left.cogroup(right).applyInArrow(apply_to_block, schema)
