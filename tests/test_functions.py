"""Edge-case tests for column expressions."""

import pytest
from pyspark.sql.functions import col
from shelfcast.functions.numeric import clip, differs, ratio_or_zero
from shelfcast.functions.text import extract_city_name, first_word

A, B = "a", "b"


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_first_word_splits_on_any_whitespace(spark):
    cases = {"  a b": "a", "a\tb": "a", "a b": "a", " a\nb": "a"}
    cases |= {"a\u200bb": "a\u200bb", "": None, "  ": None, None: None}
    assert evaluate(spark, first_word(A), zip(cases), "a string") == list(
        cases.values()
    )


def test_extract_city_name_strips_one_leading_exclamation_mark(spark):
    cases = {"!Юг 1": "Юг", "!!Юг": "!Юг", "Юг!": "Юг!", "! Юг": None, None: None}
    assert evaluate(spark, extract_city_name(A), zip(cases), "a string") == list(
        cases.values()
    )


def test_clip_preserves_null(spark):
    rows = [(-1.0,), (0.0,), (20.0,), (21.0,), (None,)]
    assert evaluate(spark, clip(col(A), 20), rows, "a double") == [0, 0, 20, 20, None]


def test_ratio_is_zero_for_zero_divisor(spark):
    ratio = ratio_or_zero(col(A), col(B))
    assert evaluate(spark, ratio, [(4, 2), (4, 0), (0, 0)], "a int, b int") == [2, 0, 0]


def test_differs_is_null_safe(spark):
    rows = [(1.0, 1.0 + 1e-12), (1.0, 1.1), (None, 1.0), (None, None)]
    actual = evaluate(spark, differs(col(A), col(B), 1e-9), rows, "a double, b double")
    assert actual == [False, True, True, False]
