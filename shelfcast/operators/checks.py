"""Validation checks that fail a job before it writes incorrect results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import BooleanType, NumericType

from shelfcast.errors import DataError


def require_numeric_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail unless all the given columns exist and are numeric or boolean."""
    dtypes = {field.name: field.dataType for field in df.schema}
    invalid_columns = [
        name
        for name in columns
        if not isinstance(dtypes.get(name), NumericType | BooleanType)
    ]
    if invalid_columns:
        raise DataError(f"missing or not numeric: {', '.join(invalid_columns)}")


def require_unchanged(
    recorded: Mapping[str, str], current: Mapping[str, str], artifact_name: str
) -> None:
    """Fail unless all current settings or fingerprints match their recorded values."""
    if changed := [
        name for name, value in current.items() if recorded.get(name) != value
    ]:
        raise DataError(f"{artifact_name} was made with other {', '.join(changed)}")


def require_unique(tables_by_key: Mapping[str, DataFrame]) -> None:
    """Fail if any table has duplicates in the column named by its mapping key.

    Duplicate keys in a dimension table would silently cause join fan-out.
    """
    key_dfs = [
        df.select(lit(key).alias("key"), col(key).alias("value"))
        for key, df in tables_by_key.items()
    ]
    counts_df = reduce(DataFrame.union, key_dfs).groupBy("key", "value").count()
    duplicate = counts_df.filter(col("count") > 1).first()
    if duplicate:
        raise DataError(
            f"{duplicate.key} {duplicate.value} occurs {duplicate['count']} times"
        )


def require_one_row_per_key(
    expected_df: DataFrame, actual_df: DataFrame, key: str
) -> None:
    """Fail unless ``actual_df`` has exactly one row per key in ``expected_df``, and no others."""
    tagged_df = expected_df.select(key, lit(0).alias("found")).union(
        actual_df.select(key, lit(1))
    )
    counts_df = tagged_df.groupBy(key).agg(
        F.sum("found").alias("found"), count("*").alias("marks")
    )
    mismatch = counts_df.filter((col("found") != 1) | (col("marks") != 2)).first()
    if mismatch:
        expected_count = mismatch.marks - mismatch.found
        raise DataError(
            f"{key} {mismatch[key]} has {mismatch.found} rows instead of {expected_count}"
        )
