"""Tests for data cleaning, rare category bucketing, label encoding and input validation."""

import random

import pytest

from shelfcast import Boosting, Settings
from shelfcast.errors import DataError
from shelfcast.operators import encoding
from shelfcast.operators.checks import require_one_row_per_key
from shelfcast.plans import preparation
from shelfcast.sources.inputs import read_input
from tests.made_up import NAN, make_edge_case_inputs, make_sale, write_inputs


def collect_cleaned_values(spark, input_dir, sales, column, **options):
    cleaned_df = preparation.clean_sales(
        spark, write_inputs(input_dir, daily_sales=sales), **options
    )
    return sorted(row[column] for row in cleaned_df.collect())


def test_price_bounds_are_exclusive(spark, tmp_path):
    sales = [
        make_sale(0, 2, 1, price) for price in (-1, 0, 0.01, 49999.99, 50000, None, NAN)
    ]
    assert collect_cleaned_values(spark, tmp_path, sales, "item_price") == [
        0.01,
        49999.99,
    ]


def test_drops_returns_and_keeps_duplicates(spark, tmp_path):
    sales = [
        make_sale(0, 2, 1, units=units) for units in (-1, 0, 1, 1, 999, 1000, None, NAN)
    ]
    assert collect_cleaned_values(spark, tmp_path, sales, "item_cnt") == [1, 1, 999]


def test_maps_shop_aliases_to_canonical_ids(spark, tmp_path):
    sales = [make_sale(0, shop, 1) for shop in (0, 1, 10, 11, 39, 5)]
    assert collect_cleaned_values(spark, tmp_path, sales, "shop_id") == [
        5,
        11,
        11,
        40,
        57,
        58,
    ]


def test_applies_custom_bounds_and_non_transitive_aliases(spark, tmp_path):
    settings = Settings(unit_bounds=(-5, 3), shop_aliases={1: 2, 2: 3})
    sales = [
        make_sale(0, 1, 1, units=-1),
        make_sale(0, 2, 1),
        make_sale(0, 0, 1),
        make_sale(0, 9, 1, units=3),
    ]
    assert collect_cleaned_values(
        spark, tmp_path, sales, "shop_id", settings=settings
    ) == [0, 2, 3]


def test_category_bucketing_differs_by_name_length_and_frequency(spark, tmp_path):
    names = ["Toys x"] * 5 + ["Tickets x"] * 4
    input_dir = write_inputs(tmp_path, item_categories=enumerate(names))
    by_length = sorted(preparation.prepare_categories(spark, input_dir).collect())
    by_frequency = sorted(
        preparation.bucket_rare_categories(spark, input_dir).collect()
    )
    assert [row[1:] for row in by_length] == [("etc", 1)] * 5 + [("Tickets", 0)] * 4
    assert [row[1:] for row in by_frequency] == [("Toys", 0)] * 5 + [("etc", 1)] * 4


def test_first_sale_month_joins_on_item_id_not_row_position(spark, tmp_path):
    items = [(2, "c", 0), (0, "a", None), (1, "b", 0)]
    sales = [
        make_sale(6, 2, 0),
        make_sale(5, 2, 0),
        make_sale(7, 2, 2),
        make_sale(1, 2, 2, units=-1),
        make_sale(1, 2, 9),
    ]
    input_dir = write_inputs(tmp_path, catalog_items=items, daily_sales=sales)
    actual = preparation.prepare_items(spark, input_dir).collect()
    assert sorted(actual) == [(0, None, 5), (1, 0, 34), (2, 0, 7)]


@pytest.mark.parametrize("in_memory_limit", [3, 10_000])
def test_label_encoding_uses_code_point_order_at_any_cardinality(
    spark, monkeypatch, in_memory_limit
):
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", in_memory_limit)
    rng = random.Random(1)
    words = ["".join(rng.choices("aZСа￠😀", k=rng.randint(1, 4))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate([*words, None])), "row int, word string")
    categories = [word if words.count(word) >= 2 else "etc" for word in words]
    vocabulary = sorted(set(categories))

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        encoded_rows = (
            encoding.pool_and_code(df, "word", "code", 2).orderBy("row").collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [(name, vocabulary.index(name)) for name in categories]
    assert [(row.word, row.code) for row in encoded_rows] == [*expected, (None, None)]


def test_read_input_reports_schema_mismatches_and_missing_tables(spark, tmp_path):
    spark.sql("SELECT '7' AS shop_id").write.parquet(str(tmp_path / "shops.parquet"))
    with pytest.raises(
        DataError, match="shop_id should be bigint but is string.*name.*missing"
    ):
        read_input(spark, tmp_path, "shops")
    with pytest.raises(DataError, match="no table daily_sales"):
        read_input(spark, tmp_path, "daily_sales")


@pytest.mark.parametrize("found", [[1], [1, 2, 2], [1, 2, 3], [1, 1]])
def test_requires_exactly_one_row_per_key(spark, found):
    expected_df = spark.range(1, 3)
    invalid_df = spark.createDataFrame([(n,) for n in found], "id long")
    require_one_row_per_key(expected_df, expected_df, "id")
    with pytest.raises(DataError):
        require_one_row_per_key(expected_df, invalid_df, "id")


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Settings, {"lag_offsets": (0, 1)}),
        (Settings, {"validation_month": 34}),
        (Settings, {"pooling": "size"}),
        (Settings, {"price_bounds": (5, 1)}),
        (Boosting, {"learning_rate": 0}),
        (Boosting, {"patience": 0}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
