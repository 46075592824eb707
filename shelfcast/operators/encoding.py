"""Rare-category pooling and label encoding in sorted order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
)

from shelfcast.functions.text import OTHER_CATEGORY, category_or_other
from shelfcast.operators.joins import MAX_SALTS, SALT
from shelfcast.sources.scratch import stage, create_summary_df

# Maximum cardinality to index on the driver; larger dictionaries use a distributed sort.
SMALL_DICTIONARY = 2_000


def build_sorted_dictionary(values: DataFrame, code_col: str) -> DataFrame:
    """Index distinct null-free rows from 0 in ascending order. Strings sort by code point."""
    distinct = values.dropna().distinct()
    small_dictionary = _index_if_small(distinct, code_col)
    return (
        _index_by_range(distinct, code_col)
        if small_dictionary is None
        else small_dictionary
    )


def _index_if_small(distinct: DataFrame, code_col: str) -> DataFrame | None:
    head = distinct.limit(SMALL_DICTIONARY + 1).toArrow()
    if head.num_rows > SMALL_DICTIONARY:
        return None
    ordered = head.sort_by([(name, "ascending") for name in head.column_names])
    indexed = ordered.append_column(
        code_col, pa.array(np.arange(head.num_rows, dtype="int32"))
    )
    return broadcast(distinct.sparkSession.createDataFrame(indexed))


def _index_by_range(distinct: DataFrame, code_col: str) -> DataFrame:
    """Sort globally, index each range partition, and offset by the preceding partitions' sizes.

    The sorted rows are staged because recomputing them could sample different range boundaries.
    """
    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    ordered = stage(
        distinct.orderBy(*distinct.columns).withColumns(position_cols), "dictionary"
    )
    partition_stats = ordered.groupBy("part").agg(F.min("serial"), count("*")).collect()
    offsets, preceding_rows = [], 0
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets.append((partition_id, preceding_rows - first_serial))
        preceding_rows += row_count
    offsets_df = create_summary_df(
        distinct.sparkSession, offsets, "part int, shift bigint"
    )
    index = (col("serial") + col("shift")).cast("int").alias(code_col)
    return ordered.join(broadcast(offsets_df), "part").select(*distinct.columns, index)


def _join_codes(
    rows: DataFrame, values: DataFrame, value_col: str, code_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the encoded rows and the dictionary of ``values``. Large ones use a salted join."""
    distinct = values.dropna().distinct()
    if (small_dictionary := _index_if_small(distinct, code_col)) is not None:
        return rows.join(small_dictionary, value_col, "left"), small_dictionary
    dictionary = _index_by_range(distinct, code_col)
    salted = rows.withColumn(SALT, pmod(F.hash(*rows.columns), lit(MAX_SALTS)))
    salted_codes = salted.select(value_col, SALT).distinct().join(dictionary, value_col)
    return salted.join(salted_codes, [value_col, SALT], "left").drop(SALT), dictionary


def add_codes(rows: DataFrame, value_col: str, code_col: str) -> DataFrame:
    """Add each value's index among the column's sorted distinct values, preserving nulls."""
    return _join_codes(rows, rows.select(value_col), value_col, code_col)[0]


def pool_and_code(
    rows: DataFrame, value_col: str, code_col: str, min_rows: int
) -> DataFrame:
    """Pool values that occur in fewer than ``min_rows`` rows, then encode as in ``add_codes``.

    The rows are joined once, to the frequent values only. Unmatched rows form the pooled category,
    which is often by far the largest, so it never becomes a skewed join key.
    """
    value = col(value_col)
    counts = rows.groupBy(value_col).count()
    labels = counts.select(
        category_or_other(value, col("count") >= min_rows).alias(value_col)
    )
    encoded, dictionary = _join_codes(rows, labels, value_col, code_col)
    pooled_code = (
        dictionary.filter(value == OTHER_CATEGORY).select(F.max(code_col)).scalar()
    )
    return encoded.withColumns(
        {
            value_col: category_or_other(value, col(code_col).isNotNull()),
            code_col: when(value.isNotNull(), coalesce(code_col, pooled_code)),
        }
    )
