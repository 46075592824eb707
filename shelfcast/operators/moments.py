"""Counts, means and standard deviations of many columns, computed per block and merged by Spark.

A single aggregate over all columns would have hundreds of fields, which Spark updates row by row
without whole-stage code generation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, try_divide, when
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

# Pickle this module by value so shelfcast need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 8
_COUNT_FIELDS = ("rows", "filled", "zeros")
_STAT_FIELDS = ("low", "high", "mean", "squares")


def column_moments(
    df: DataFrame,
    columns: Sequence[str],
    group: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return one row of statistics per column ``name`` and non-empty ``group``.

    ``rows``, ``filled`` and ``zeros`` are the total, non-null and zero counts, and ``spread`` is
    the population standard deviation around the ``mean``. Given a ``target`` without nulls,
    ``target_spread`` and ``covariance`` are computed over the rows where the column is non-null.
    """
    key = col(group) if group else lit(0)
    names = [*columns, *filter(None, [target])]
    prefixes = ("", "target_") if target else ("",)
    double_cols = (
        col(name).cast("double").alias(f"_{i}") for i, name in enumerate(names)
    )
    projected_df = df.select(*double_cols, key.alias("group"))
    schema = pa.schema(
        {
            "name": pa.string(),
            "group": to_arrow_type(projected_df.schema["group"].dataType),
        }
        | dict.fromkeys(_COUNT_FIELDS, pa.int64())
        | {prefix + stat: pa.float64() for prefix in prefixes for stat in _STAT_FIELDS}
        | {"products": pa.float64()}
    )

    def summarize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in concat_into_blocks(batches):
            groups = block["group"].dictionary_encode("encode")
            for code, value in enumerate(groups.dictionary.to_pylist()):
                arrays = block.filter(pc.equal(groups.indices, code)).columns[:-1]
                records = [
                    {"name": name, "group": value}
                    | _summarize_column(arrays[i], *arrays[len(columns) :])
                    for i, name in enumerate(columns)
                ]
                yield pa.RecordBatch.from_pylist(records, schema)

    def merge_stddev(prefix: str) -> Column:
        """Return the overall standard deviation: exactly 0 if constant, despite rounding error."""
        is_constant = F.min(f"{prefix}low") == F.max(f"{prefix}high")
        delta = col(f"{prefix}gap")
        variance = average_over_non_null(
            col(f"{prefix}squares") + non_null_count * delta * delta
        )
        return when(is_constant, 0.0).otherwise(sqrt(variance)).alias(f"{prefix}spread")

    def average_over_non_null(partial_sum: Column) -> Column:
        return try_divide(F.sum(partial_sum), F.sum(non_null_count))

    block_stats = projected_df.mapInArrow(summarize_blocks, from_arrow_schema(schema))
    non_null_count = col("filled")
    window = Window.partitionBy("name", "group")
    for prefix in prefixes:
        mean = col(f"{prefix}mean")
        group_mean = try_divide(
            F.sum(non_null_count * mean).over(window),
            F.sum(non_null_count).over(window),
        )
        block_stats = block_stats.withColumn(f"{prefix}gap", mean - group_mean)
    comoment = col("products") + non_null_count * col("gap") * col(f"{prefixes[-1]}gap")
    return block_stats.groupBy("name", "group").agg(
        *(F.sum(name).alias(name) for name in _COUNT_FIELDS),
        average_over_non_null(non_null_count * col("mean")).alias("mean"),
        *map(merge_stddev, prefixes),
        average_over_non_null(comoment).alias("covariance"),
    )


def block_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per block and column index (``place``)."""

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in concat_into_blocks(batches):
            for i, column in enumerate(block.columns):
                values, counts = column.value_counts().flatten()
                column_indices = np.full(len(values), i, np.int32)
                yield pa.record_batch(
                    {"place": column_indices, "value": values, "count": counts}
                )

    double_cols = (
        col(name).cast("double").alias(f"_{i}") for i, name in enumerate(columns)
    )
    return df.select(*double_cols).mapInArrow(
        count_values, "place int, value double, count long"
    )


def concat_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK))


def _summarize_column(
    column: pa.Array, target: pa.Array | None = None
) -> dict[str, float]:
    values = column.drop_null().to_numpy()
    summary = {
        "rows": len(column),
        "filled": len(values),
        "zeros": np.count_nonzero(values == 0),
    }
    if not len(values):
        return summary

    def summarize_and_center(prefix: str, array: np.ndarray) -> np.ndarray:
        deviations = array - (mean := array.mean())
        # As in Spark, NaN is the greatest value.
        stats = (np.fmin.reduce(array), array.max(), mean, np.square(deviations).sum())
        summary.update(
            {
                prefix + name: value
                for name, value in zip(_STAT_FIELDS, stats, strict=True)
            }
        )
        return deviations

    deviations = summarize_and_center("", values)
    if target is not None:
        target_values = target.filter(column.is_valid()).to_numpy(zero_copy_only=False)
        summary["products"] = (
            deviations * summarize_and_center("target_", target_values)
        ).sum()
    return summary
