"""Column profiling: statistics for many columns in a single pass, one result row per column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.numeric import clip, null_to_zero
from shelfcast.operators.joins import MAX_SALTS, SALT
from shelfcast.operators.moments import block_value_counts, column_moments

Statistics = Callable[[Column], Mapping[str, Column]]

# Approximate quantiles have a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    statistics: Statistics,
    name_col: str,
    by: Sequence = (),
) -> DataFrame:
    """Aggregate each column as a double, with the column's name in ``name_col`` of the result."""
    summaries = [
        struct(
            lit(name).alias(name_col),
            *(
                value.alias(key)
                for key, value in statistics(col(name).cast("double")).items()
            ),
        )
        for name in columns
    ]
    wide_df = rows.groupBy(*by).agg(array(*summaries).alias("summaries"))
    return wide_df.select(*by, inline("summaries"))


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, non-null and zero counts, and its min, max and mean."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "filled_count": F.count(value),
            "zero_count": count_if(value == 0),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "mean_value": avg(value),
        }

    return aggregate_per_column(rows, columns, build_aggregates, "column_name")


class WriteProfiler:
    """Observes column counts while a DataFrame is written and computes distinct counts afterwards.

    Attributes:
        rows: The observed DataFrame, to be written instead of the original.
    """

    def __init__(self, rows: DataFrame) -> None:
        def build_metrics(name: str, dtype: str) -> Column:
            length = (
                null_to_zero(F.sum(F.length(name))) if dtype == "string" else lit(None)
            )
            return array(F.count("*"), F.count(name), length.cast("bigint")).alias(name)

        self._seen = Observation()
        self.rows = rows.observe(
            self._seen, *(build_metrics(*column) for column in rows.dtypes)
        )

    def by_column(self, written_df: DataFrame) -> DataFrame:
        """Return each column's row, non-null and exact distinct counts, and total string length.

        Only the distinct counts require a scan of ``written_df``, and only if they are used.
        """

        def profile_column(name: str, metrics: Sequence[int | None]) -> DataFrame:
            row_count, non_null_count, length = (
                lit(count).cast("bigint") for count in metrics
            )
            return written_df.agg(count_distinct(name).alias("distinct_count")).select(
                lit(name).alias("column_name"),
                *(
                    row_count.alias("row_count"),
                    non_null_count.alias("filled_count"),
                    "distinct_count",
                ),
                length.alias("text_length"),
            )

        return reduce(
            DataFrame.union,
            (profile_column(*column) for column in self._seen.get.items()),
        )


def correlations(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Return each column's Pearson correlation with a non-null target; null if either is constant."""
    names = rows.sparkSession.range(1).select(explode(lit(list(columns))).alias("name"))
    correlation = try_divide("covariance", col("spread") * col("target_spread"))
    return names.join(
        column_moments(rows, columns, target=target), "name", "left"
    ).select(
        col("name").alias("feature_name"),
        null_to_zero("filled").alias("row_count"),
        clip(correlation, high=1, low=-1).alias("correlation"),
    )


def drift(
    rows: DataFrame, columns: Sequence[str], group: str, baseline: str
) -> DataFrame:
    """Summarize each column per group, with its mean shift in baseline standard deviations."""

    def get_baseline_stat(name: str) -> Column:
        value = when(col(group) == baseline, col(name))
        return F.max(value).over(Window.partitionBy("feature_name"))

    summary = column_moments(rows, columns, group).select(
        col("name").alias("feature_name"),
        col("group").alias(group),
        ((col("rows") - col("filled")) / col("rows")).alias("null_share"),
        (col("zeros") / col("rows")).alias("zero_share"),
        col("mean").alias("mean_value"),
        col("spread").alias("std_value"),
    )
    shift = try_divide(
        col("mean_value") - get_baseline_stat("mean_value"),
        get_baseline_stat("std_value"),
    )
    stat_columns = summary.drop("feature_name", group).columns
    return summary.select(
        "feature_name", group, *stat_columns, shift.alias("mean_shift")
    )


def value_counts(
    rows: DataFrame, columns: Sequence[str], name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value`` per column, excluding null and NaN. ``name_col`` holds column names."""
    if by:
        double_cols = [col(name).cast("double") for name in columns]
        values = rows.select(
            *by, posexplode(array(*double_cols)).alias(name_col, "value")
        )
        counts_df = (
            values.dropna(subset="value").groupBy(*by, name_col, "value").count()
        )
    else:
        values = block_value_counts(rows, columns).withColumnRenamed("place", name_col)
        by_value = values.dropna(subset="value").groupBy(name_col, "value")
        counts_df = by_value.agg(F.sum("count").alias("count"))
    return counts_df.withColumn(name_col, lit(list(columns))[col(name_col)])


def quantiles(
    counts_df: DataFrame, by: Sequence[str], levels: Sequence[int], scale: int
) -> DataFrame:
    """Approximate each group's ``quantile_value`` at each ``level``, e.g. 99 on a scale of 100.

    ``counts_df`` has ``value`` and ``count`` columns. Each group is salted, and each salt bucket
    is compressed to at most ``QUANTILE_ACCURACY`` bins holding their maximum value and total count.
    Only these bins are merged in a single task, regardless of the number of input rows and tasks.
    """
    count = col("count")

    def with_cumulative_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys)
        running_window = window.orderBy("value").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        count_below = F.sum(count).over(running_window) - count
        total = F.sum(count).over(window)
        return rows.withColumns({"below": count_below, "value_count": total})

    def rank_to_level(rank: Column) -> Column:
        return call_function("div", rank * scale, col("value_count"))

    salted_df = counts_df.withColumn(
        SALT, pmod(F.hash(*counts_df.columns), lit(MAX_SALTS))
    )
    bin_id = floor(col("below") / col("value_count") * QUANTILE_ACCURACY)
    bins = with_cumulative_counts(salted_df, [*by, SALT]).groupBy(*by, SALT, bin_id)
    sketch_df = bins.agg(F.max("value").alias("value"), F.sum(count).alias("count"))
    min_level = when(col("below") > 0, rank_to_level(col("below")) + 1).otherwise(0)
    max_level = rank_to_level(col("below") + count)
    candidates_df = with_cumulative_counts(sketch_df, by).filter(min_level <= max_level)
    level = explode(
        F.filter(lit(list(levels)), lambda x: x.between(min_level, max_level))
    )
    value = col("value").alias("quantile_value")
    return candidates_df.select(*by, level.alias("level"), "value_count", value)


def transpose_first_rows(
    rows: DataFrame, columns: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Transpose the first ``count`` rows into ``row_1``, ``row_2``, ..., one row per column."""
    values = array(*(col(name).cast("double") for name in columns))
    record = struct(*order, values.alias("values"))
    head_df = (
        rows.orderBy(*order)
        .limit(count)
        .agg(sort_array(collect_list(record)).alias("head"))
    )
    exploded_df = head_df.select(
        "head", posexplode(lit(list(columns))).alias("position", "column_name")
    )
    row_values = [get("head", i)["values"][col("position")] for i in range(count)]
    return exploded_df.select(
        "column_name",
        *(value.alias(f"row_{number}") for number, value in enumerate(row_values, 1)),
    )
