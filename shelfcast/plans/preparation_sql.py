"""DuckDB reference queries for the ``preparation`` jobs under the default settings."""

IS_CLEAN = (
    "item_price > 0 AND item_price < 50000 AND item_cnt_day > 0 AND item_cnt_day < 1000"
)

CANONICAL_SHOP_ID = """
CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 WHEN 39 THEN 40 ELSE shop_id END
"""

_WORD_PATTERN = r"'[^\pZ\t-\r\x{85}]+'"

CLEAN_LOADED_SALES = f"""
SELECT sale_date, date_block_num AS month_id, {CANONICAL_SHOP_ID} AS shop_id, item_id, item_price,
       item_cnt_day AS item_cnt, loaded_at
FROM daily_sales
WHERE {IS_CLEAN}
"""

CLEAN_SALES = f"SELECT * EXCLUDE (loaded_at) FROM ({CLEAN_LOADED_SALES})"


def _add_codes_sql(source_sql: str, input_column: str, output_column: str) -> str:
    return f"""
    SELECT *, if({input_column} IS NULL, NULL, dense_rank() OVER (ORDER BY {input_column} NULLS LAST) - 1)::INT
              AS {output_column}
    FROM ({source_sql})
    """


def _first_words_sql(table: str, key_column: str, text_column: str) -> str:
    return f"SELECT {key_column}, nullif(regexp_extract({text_column}, {_WORD_PATTERN}), '') AS word FROM {table}"


def _pool_words_sql(words_sql: str, metric_expr: str, output_column: str) -> str:
    return f"""
    SELECT * EXCLUDE (word), if(word IS NULL OR {metric_expr} >= 5, word, 'etc') AS {output_column}
    FROM ({words_sql})
    """


_CATEGORY_WORDS = _first_words_sql(
    "item_categories", "item_category_id", "item_category_name"
)
_ITEM_WORDS = _first_words_sql("catalog_items", "item_id", "item_name")
_SHOP_WORDS = _first_words_sql("shops", "shop_id", "shop_name")
_FREQUENCY = "count(*) OVER (PARTITION BY word)"

SHOP_CITIES = _add_codes_sql(
    f"SELECT shop_id, nullif(regexp_replace(word, '^!', ''), '') AS city_name FROM ({_SHOP_WORDS})",
    "city_name",
    "city",
)

MAJOR_CATEGORIES_BY_LENGTH = _add_codes_sql(
    _pool_words_sql(_CATEGORY_WORDS, "length(word)", "major_name"),
    "major_name",
    "major_category",
)

MAJOR_CATEGORIES_BY_FREQUENCY = _add_codes_sql(
    _pool_words_sql(_CATEGORY_WORDS, _FREQUENCY, "major_name"),
    "major_name",
    "major_category",
)

ITEM_WORD_CODES = _add_codes_sql(
    _pool_words_sql(_ITEM_WORDS, _FREQUENCY, "word_class"), "word_class", "word_code"
)

ITEM_FIRST_SALES = f"""
SELECT item_id, item_category_id, coalesce(min(month_id), 34) AS first_sell_month
FROM catalog_items LEFT JOIN ({CLEAN_SALES}) USING (item_id)
GROUP BY item_id, item_category_id
"""

NEVER_SOLD_ITEMS = f"""
SELECT item_id, item_category_id, count(shop_id) AS rejected_rows
FROM catalog_items LEFT JOIN daily_sales USING (item_id)
WHERE item_id NOT IN (SELECT item_id FROM ({CLEAN_SALES}))
GROUP BY item_id, item_category_id
"""

MAJOR_CATEGORY_COUNTS = f"""
SELECT word AS first_word, count(DISTINCT item_category_id) AS category_count,
       count(item_id) AS item_count,
       row_number() OVER (ORDER BY count(DISTINCT item_category_id) DESC, word)::INT
           AS frequency_rank
FROM ({_CATEGORY_WORDS}) LEFT JOIN catalog_items USING (item_category_id)
WHERE word IS NOT NULL
GROUP BY word
"""
