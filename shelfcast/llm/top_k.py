"""Exact top-k inner product search with term-at-a-time scoring."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shelfcast.llm.arrays import run_start_mask
from shelfcast.llm.skew import get_shuffle_partitions

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
# Queries per dense score matrix. Each matrix covers all candidates in a tile.
_QUERY_BATCH_SIZE = 64
_LONG_MAX = np.iinfo(np.int64).max


def quantize(
    vectors: DataFrame, scale: int, embedding_col: str = "embedding"
) -> DataFrame:
    """Quantize each component x to the weight ``floor(scale * x)``, using its index as the term.

    Returns ``vec_id`` and ``terms``, a sparse array of (term, weight) without zero weights. Vectors
    that are null or contain a null, NaN or infinite component are dropped. Weights are clamped to
    the int64 range.
    """

    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x.cast("double")) < math.inf, lit(False))

    def to_weighted_term(x: Column, index: Column) -> Column:
        weight = floor(x.cast("double") * scale)
        return struct(index.cast("long").alias("term"), weight.alias("weight"))

    terms = F.filter(
        transform(embedding_col, to_weighted_term), lambda term: term["weight"] != 0
    )
    return vectors.filter(forall(embedding_col, is_finite)).select(
        "vec_id", terms.alias("terms")
    )


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = 16_384
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs are sparse vectors in the ``quantize`` format, with unique terms per row. Each query
    is scored against all candidates except those with its own ID, so scores can be zero or negative.
    Ties go to the smaller ``vec_id``. Rows with a null ID or null terms are dropped, duplicate
    candidate IDs count once with their best score, and rows that share a query ID are ranked
    together. Scores are clamped to the int64 range. The result is empty if either input is empty.

    Both sides are hash-partitioned by ID into blocks of up to roughly ``tile_rows`` rows. Each task
    scores a query block against a candidate block (a tile), so neither side has to fit in memory.
    Each tile emits at most ``k`` hits per query for the final merge.
    """
    queries, candidates = (
        df["vec_id", "terms"].dropna() for df in (queries, candidates)
    )
    num_query_blocks = max(math.ceil(queries.count() / tile_rows), 1)
    num_candidate_blocks = max(
        math.ceil(candidates.count() / tile_rows),
        math.ceil(get_shuffle_partitions(candidates) / num_query_blocks),
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        tile_cols = ["query_block", "candidate_block"]
        df = df.select(
            "*", query_block.alias(tile_cols[0]), candidate_block.alias(tile_cols[1])
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        return df.repartition(get_shuffle_partitions(df), *tile_cols).groupBy(
            *tile_cols
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(tile_queries, tile_candidates, k), _HITS_SCHEMA
        )

    hits = (
        group_by_tile(
            queries,
            hash_to_block(num_query_blocks),
            explode_blocks(num_candidate_blocks),
        )
        .cogroup(
            group_by_tile(
                candidates,
                explode_blocks(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


class Postings(NamedTuple):
    """An inverted index: ``terms[i]`` occurs in ``rows[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    largest_norm: float

    def of(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(*self.bounds[term_index : term_index + 2])
        return self.rows[span], self.weights[span]


def _build_inverted_index(vectors: pa.Table) -> Postings:
    term_lists = vectors["terms"].combine_chunks()
    terms, weights = (
        term_lists.flatten().field(name).to_numpy() for name in ("term", "weight")
    )
    rows = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths().to_numpy())
    largest_norm = math.sqrt(
        np.bincount(rows, weights.astype(float) ** 2).max(initial=0)
    )
    order = np.argsort(terms, kind="stable")
    starts = np.flatnonzero(run_start_mask(terms[order]))
    ids = vectors["vec_id"].to_numpy()
    bounds = np.append(starts, len(terms))
    return Postings(
        ids, terms[order][starts], bounds, rows[order], weights[order], largest_norm
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    index = _build_inverted_index(candidates.sort_by("vec_id"))
    queries = queries.sort_by("vec_id")
    starts = np.flatnonzero(run_start_mask(queries["vec_id"].to_numpy()))[
        ::_QUERY_BATCH_SIZE
    ]
    for start, stop in zip(starts, [*starts[1:], len(queries)], strict=True):
        query_postings = _build_inverted_index(queries.slice(start, stop - start))
        vec_ids, scores = _max_score_per_id(
            index.ids, _accumulate_scores(query_postings, index)
        )
        query_ids, scores = _max_score_per_id(
            query_postings.ids, np.ascontiguousarray(scores.T)
        )
        for query_id, row in zip(query_ids, scores, strict=True):
            top_k = _select_top_k(row, np.flatnonzero(vec_ids != query_id), k)
            yield pa.record_batch(
                [np.full(len(top_k), query_id), vec_ids[top_k], row[top_k]],
                _HITS_SCHEMA,
            )


def _accumulate_scores(queries: Postings, index: Postings) -> np.ndarray:
    """Compute the candidate-by-query score matrix by scatter-adding each shared term's postings."""
    # The product of the norms bounds every partial sum. Fall back to Python ints to avoid overflow.
    score_bound = queries.largest_norm * index.largest_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(index.ids), len(queries.ids)), dtype)
    _, query_positions, index_positions = np.intersect1d(
        queries.terms, index.terms, True, return_indices=True
    )
    for query_pos, index_pos in zip(query_positions, index_positions, strict=True):
        columns, query_weights = queries.of(query_pos)
        rows, weights = index.of(index_pos)
        if 4 * len(columns) < len(queries.ids):
            products = np.outer(weights.astype(dtype), query_weights.astype(dtype))
            scores[np.ix_(rows, columns)] += products
        else:
            # When many queries contain the term, updating whole rows is faster than single cells.
            dense_weights = np.zeros(len(queries.ids), dtype)
            dense_weights[columns] = query_weights.astype(dtype)
            scores[rows] += np.outer(weights.astype(dtype), dense_weights)
    return (
        scores.clip(-_LONG_MAX - 1, _LONG_MAX) if dtype is object else scores
    ).astype(np.int64)


def _max_score_per_id(
    ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(ids))
    return ids[starts], (
        scores if len(starts) == len(ids) else np.maximum.reduceat(scores, starts)
    )


def _select_top_k(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` eligible indices with the highest scores, preferring earlier ones on ties."""
    if len(eligible) <= k:
        return eligible
    values = scores[eligible]
    threshold = np.partition(values, -k)[-k]
    return np.concatenate(
        [eligible[values > threshold], eligible[values == threshold]]
    )[:k]
