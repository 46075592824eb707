"""Column expressions for shop, category and item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, regexp_substr, when

# Fallback for words that are too short or too rare to be their own category.
OTHER_CATEGORY = "etc"


def first_word(name: Column | str) -> Column:
    """Extract the first word delimited by Unicode whitespace, or null if there is none."""
    return regexp_substr(name, lit(r"\P{IsWhite_Space}+"))


def extract_city_name(shop_name: Column | str) -> Column:
    """Extract a shop name's first word, stripping the leading ``!`` found in some names."""
    return nullif(regexp_replace(first_word(shop_name), "^!", ""), lit(""))


def category_or_other(word: Column, is_category: Column) -> Column:
    """Return ``word`` if ``is_category`` is true, else ``OTHER_CATEGORY``. Nulls are preserved."""
    return when(word.isNull() | is_category, word).otherwise(OTHER_CATEGORY)
