"""Column expressions shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PREFIX_SUM_BLOCK_SIZE = 128
# Spark locates a code point by linear scan. Above this many spans, it is cheaper to split the
# text into characters once.
_SPAN_COUNT_THRESHOLD = 64


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    # Aggregating an empty array binds the value. Unlike ``transform``, it does not copy the result.
    return aggregate(array(), value, lambda acc, _: acc, body)


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return an integer array's inclusive prefix sums, using block sums to limit quadratic cost."""

    def scan_with_block_sums(values: Column, sums: Column) -> Column:
        def prefix_sum_at(_: Column, index: Column) -> Column:
            offset = index % _PREFIX_SUM_BLOCK_SIZE
            preceding_sums = F.slice(
                sums, 1, (index / _PREFIX_SUM_BLOCK_SIZE).cast("int")
            )
            return total(preceding_sums) + total(
                F.slice(values, index - offset + 1, offset + 1)
            )

        return transform(values, prefix_sum_at)

    def compute_prefix_sums(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_PREFIX_SUM_BLOCK_SIZE))
        sums = transform(
            starts, lambda start: total(F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE))
        )
        return let(sums, lambda block_sums: scan_with_block_sums(values, block_sums))

    return let(numbers, compute_prefix_sums)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span of ``text`` with ``replacement(span)``.

    Spans are structs with ``start`` as their first field and an ``end`` field, both zero-based
    code point offsets. Overlapping spans are merged and use the first span's replacement. If there
    are no spans, the text is returned unchanged, even if null.
    """

    def apply_replacements(state: Column) -> Column:
        chars = state["chars"]
        sorted_spans = state["ordered"]
        ends = state["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            joined = array_join(F.slice(chars, start + 1, end - start), "")
            return coalesce(joined, substring(text, start + 1, end - start))

        # Starts and ends are sorted independently, so there is a gap between spans wherever a
        # start comes after the previous end.
        def render_segment(span: Column, index: Column) -> Column:
            segment = concat(slice_text(ends[index], span["start"]), replacement(span))
            return when(span["start"] >= ends[index], segment)

        tail = slice_text(element_at(ends, -1), length(text))
        return concat(array_join(transform(sorted_spans, render_segment), ""), tail)

    def replace_if_nonempty(span_array: Column) -> Column:
        ends = sort_array(
            array_prepend(transform(span_array, lambda span: span["end"]), 0)
        )
        state = struct(
            when(size(span_array) > _SPAN_COUNT_THRESHOLD, split(text, "")).alias(
                "chars"
            ),
            sort_array(span_array).alias("ordered"),
            ends.alias("ends"),
        )
        return when(size(span_array) > 0, let(state, apply_replacements)).otherwise(
            text
        )

    return let(spans, replace_if_nonempty)
