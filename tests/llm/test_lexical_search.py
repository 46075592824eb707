import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import k2_treap
from shelfcast.llm.lexical_search import (
    TERM_PATTERN,
    LexicalIndex,
    BM25Config,
    build_index,
    search,
)
from shelfcast.llm.queries import benchmark_matches
from shelfcast.llm.queries_sql import TOP_BM25_SCORES_SQL
from shelfcast.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose, run_sql

POINTS = st.dictionaries(
    st.tuples(st.integers(0, 20), st.integers(0, 40)),
    st.integers(0, 6),
    min_size=1,
    max_size=150,
)


def build_treap(points):
    rows, cols = np.array(list(points)).T
    return k2_treap.Treap.open(
        k2_treap.build(rows, cols, np.array(list(points.values())))
    )


def terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def brute_force_top_k(rows, queries, k, config=BM25Config()):
    docs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in rows
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def compute_bm25(term_freqs, query_terms):
        length_norm = (
            100 - config.b + config.b * term_freqs.total() * len(docs) // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + config.k1 * length_norm)
            )
            for term in query_terms
            if term in term_freqs
        )

    for item_id, text in queries:
        ranked = sorted(
            (-compute_bm25(term_freqs, terms(text)), doc_id)
            for doc_id, term_freqs in docs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        )


def create_queries_df(spark, queries):
    return documents(spark, queries).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(POINTS)
def test_treap_stores_each_point_once_and_satisfies_max_heap_property(points):
    treap = build_treap(points)
    assert dict(zip(zip(treap.rows, treap.cols), treap.weights)) == points
    assert len(treap.rows) == len(points)
    child_slots = np.flatnonzero(treap.children)
    assert (
        treap.weights[child_slots // 4] >= treap.weights[treap.children[child_slots]]
    ).all()


@settings(deadline=None, database=None)
@given(
    POINTS,
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(0, 3))),
)
def test_treap_search_returns_top_k_columns_including_ties(points, query_terms):
    query_terms = [entry for entry in query_terms if entry[1] <= max(points)[0]]
    scores = np.zeros((3, 41), np.int64)
    for query, row, weight in query_terms:
        scores[query] += [weight * points.get((row, col), 0) for col in range(41)]
    top_scores = np.zeros((3, 4), np.int64)
    actual = k2_treap.search(
        build_treap(points),
        *np.array(query_terms, np.int64).reshape(-1, 3).T,
        top_scores,
    )
    assert top_scores.tolist() == (-np.sort(-scores)[:, :4]).tolist()
    expected = np.argwhere(scores >= np.maximum(top_scores[:, -1:], 1))
    assert sorted(zip(*actual)) == [
        (query, col, scores[query, col]) for query, col in expected
    ]


def test_treap_search_prunes_ranges_below_top_k_threshold():
    points = {
        (row, col): 1 + (col == 2_345) * 99 for row in (0, 1) for col in range(4_096)
    }
    with patch.object(k2_treap, "_halve", wraps=k2_treap._halve) as halve_spy:
        query = (np.array([0, 0]), np.array([0, 1]), np.array([1, 1]))
        actual = k2_treap.search(
            build_treap(points), *query, np.zeros((1, 1), np.int64)
        )
    assert list(zip(*actual)) == [(0, 2_345, 200)]
    assert sum(len(call.args[1].query) for call in halve_spy.call_args_list) < 200


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_edge_case_rankings_match_brute_force_across_tiles_and_blocks(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    texts = [prose(n, rng.randint(1, 200)) for n in range(200)] + [
        "The same, THE same"
    ] * 100
    texts += [None, "", " ?! ", "É é_x\x00y’z 42", prose(999, 100_000), "la " * 50_000]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "the same"), (-5, "twice é"), (-5, "twice é")]
    queries = [
        *((n, prose(n, 12)) for n in range(30)),
        (30, "same same the"),
        (31, "É y’z twice LA"),
    ]
    queries += [(32, None), (33, "..."), (34, "unheard")]
    config = BM25Config(k1=15, b=75)
    index = build_index(
        documents(spark, rows).repartition(3), config, tile_bytes=20_000
    )
    actual_df = search(
        index,
        create_queries_df(spark, [*queries, queries[0], (None, "the")]),
        k=7,
        block_terms=100,
    )
    assert sorted(actual_df.collect()) == sorted(
        brute_force_top_k(rows, queries, 7, config)
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    index = build_index(documents(spark, ["all"] * 2_000 + ["all rare"]))
    actual = search(index, create_queries_df(spark, ["all", "rare all"])).collect()
    assert [row[:3] for row in actual] == [(1, 1, 2_000)]


def test_saved_index_is_searchable_without_source_documents(spark, out_dir):
    rows = [(n, prose(n, 40)) for n in range(30)]
    build_index(documents(spark, rows)).tiles.write.parquet(out_dir)
    actual_df = search(
        LexicalIndex.of_tiles(spark.read.parquet(out_dir)),
        create_queries_df(spark, rows[:3]),
        k=2,
    )
    assert sorted(actual_df.collect()) == sorted(brute_force_top_k(rows, rows[:3], 2))


def test_empty_index_or_queries_return_no_matches(spark):
    for texts, queries in [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]:
        assert (
            search(
                build_index(documents(spark, texts)), create_queries_df(spark, queries)
            ).count()
            == 0
        )


def test_sample_matches_reference_sql(spark, large_sample_dir):
    expected = run_sql(large_sample_dir, "documents benchmark", TOP_BM25_SCORES_SQL)
    assert_same_rows(benchmark_matches(spark, large_sample_dir), expected)
