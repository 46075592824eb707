import math
import random

from pyspark.sql.functions import lit

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.top_k import quantize, search_top_k
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_sql

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<struct<term: long, weight: long>>"


def test_sparse_vectors_across_many_tiles_match_brute_force(spark):
    rng = random.Random(1)
    vectors = {
        n: {term: rng.choice([-2, -1, 1, 2]) for term in rng.sample(range(40), n % 5)}
        for n in range(300)
    }
    df = spark.createDataFrame(
        [(n, list(terms.items())) for n, terms in vectors.items()], SPARSE_VECTOR_SCHEMA
    )
    expected = []
    for query_id in range(0, 300, 3):
        dot_products = {
            n: sum(w * vectors[query_id].get(t, 0) for t, w in vectors[n].items())
            for n in vectors
        }
        top_k = sorted(
            (-score, n) for n, score in dot_products.items() if n != query_id
        )[:4]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    actual_df = search_top_k(df.filter("vec_id % 3 = 0"), df, 4, tile_rows=32)
    assert sorted(actual_df.collect()) == expected


def test_edge_case_vectors(spark):
    rows = [
        *[(0, [1.0, -0.001])] * 2,
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
    ]
    rows += [
        (4, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
        (5, []),
        (6, [-1.0]),
        (7, [0.5, 1.0, 3.0]),
    ]
    rows += [(7, [0.5, 1.0, 3.0]), (8, [3e38, 0.0]), (9, [2.0**30, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = quantize(
        df.withColumn("terms", lit("mine")).withColumn("score", lit(1)), 256
    )
    assert sorted(
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 9).collect()
    ) == [
        (0, 1, 8, 2**63 - 1),
        (0, 2, 9, 2**46),
        (0, 3, 7, 256 * 128 - 256),
        (0, 4, 5, 0),
        (0, 5, 6, -(256**2)),
    ]
    assert search_top_k(vectors_df.limit(0), vectors_df, 5).count() == 0
    assert search_top_k(vectors_df, vectors_df.limit(0), 5).count() == 0


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, "embeddings", queries_sql.TOP_INNER_PRODUCTS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample_dir), expected)
