"""Read CSV files with multiline quoted fields in parallel, instead of one task per file.

Spark's built-in reader cannot split such a file, because a task that starts mid-file does not know
whether it is inside quotes. This module derives that from the parity of the preceding quotes, which
can be counted per split in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.errors import DataError
from shelfcast.operators.joins import materialize_lookup
from shelfcast.sources.csv_lines import TEXT_FIELD, unquote
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import stage

# A record's lines are collected into one row, so two stray quotes would merge all lines in between.
MAX_RECORD_BYTES = 8 << 20

_SPLIT_KEYS = ["file", "split"]


def has_odd_quote_count(line: Column) -> Column:
    """Check whether a line has an odd quote count, and so opens or closes a multiline record."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def read_fields(
    source: Location, header: Sequence[str], max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse the records after each file's header into string columns. Empty fields become null.

    An unclosed quote or a multiline record larger than ``max_record_bytes`` fails immediately.
    A wrong header or a malformed record fails when the rows are read.
    """
    record, fields = col("record"), col("fields")
    field_pattern = lit(rf"\G({TEXT_FIELD}),")
    matches = regexp_extract_all(concat(record, lit(",")), field_pattern)
    records = (
        _read_records(source, max_record_bytes)
        .filter(record != "")
        .withColumn("fields", matches)
    )

    is_well_formed = (size(fields) == len(header)) & (array_join(fields, ",") == record)
    is_header = lower(replace(record, lit('"'))) == ",".join(header).lower()
    parse_error = raise_error(
        concat("file", lit(" has a wrong header or record: "), record)
    )
    is_not_first = ~col("is_first")
    is_data = when(is_well_formed & (is_header | is_not_first), is_not_first).otherwise(
        parse_error
    )
    columns = [
        unquote(get(fields, index)).alias(name) for index, name in enumerate(header)
    ]
    return records.filter(is_data).select(*columns)


def _read_records(source: Location, max_record_bytes: int) -> DataFrame:
    """Return one row per record: ``file``, ``record`` (no line ending) and ``is_first`` in file."""
    lines = source.spark.read.text(source.path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        has_odd_quote_count(col("value")).cast("bigint").alias("toggles"),
        (octet_length("value") + 1).alias("bytes"),
        "value",
    )
    lines = stage(lines, "lines")
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("serial")
    toggles_before = (
        col("earlier_toggles") + F.sum("toggles").over(split_window) - col("toggles")
    )
    is_first = (col("split") == 0) & (row_number().over(split_window) == 1)
    lines = lines.join(_count_preceding_quote_toggles(lines), _SPLIT_KEYS)
    lines = lines.withColumns({"toggles_before": toggles_before, "is_first": is_first})

    is_multiline = (col("toggles") == 1) | (col("toggles_before") % 2 == 1)
    lines_by_record = lines.filter(is_multiline).groupBy(
        "file", shiftright("toggles_before", 1)
    )
    _validate_record_sizes(lines_by_record, max_record_bytes)
    sorted_lines = sort_array(collect_list(struct("split", "serial", "value")))["value"]
    merged = lines_by_record.agg(
        array_join(sorted_lines, "\n").alias("value"),
        bool_or("is_first").alias("is_first"),
    )
    columns = ["file", regexp_replace("value", r"\r\z", "").alias("record"), "is_first"]
    return lines.filter(~is_multiline).select(*columns).union(merged.select(*columns))


def _validate_record_sizes(lines_by_record: GroupedData, max_record_bytes: int) -> None:
    """Fail on oversized records, using line lengths so that no text is collected first."""
    sizes = lines_by_record.agg(
        F.sum("bytes").alias("bytes"), count("*").alias("lines")
    )
    if oversized := sizes.filter(col("bytes") > max_record_bytes).first():
        raise DataError(
            f"{oversized.file} has a record of {oversized.lines} lines and {oversized.bytes} bytes; "
            "look for stray quotes, or raise max_record_bytes"
        )


def _count_preceding_quote_toggles(lines: DataFrame) -> DataFrame:
    """For each split, count the lines that open or close quotes in the file's earlier splits."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(F.sum("toggles").alias("own"))
    file_window = Window.partitionBy("file")
    window_columns = {
        "earlier_toggles": F.sum("own").over(file_window.orderBy("split")) - col("own"),
        "is_unclosed": F.sum("own").over(file_window) % 2 == 1,
    }
    toggle_counts = materialize_lookup(splits.withColumns(window_columns), "splits")
    if unclosed := toggle_counts.filter("is_unclosed").first():
        raise DataError(f"{unclosed.file} ends inside quotes")
    return toggle_counts.select(*_SPLIT_KEYS, "earlier_toggles")
