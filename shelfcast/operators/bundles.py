"""Shuffle wide numeric rows as compressed Arrow batches (bundles).

Spark's row-based shuffle inflates a feature row to several times its stored size. A bundle holds
the rows that one task sends to one group in columnar format, where repeated values compress well.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so shelfcast need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP = "group_no"
# A task flushes its buffer into bundles once it holds this many rows.
_ROWS_PER_TABLE = 400_000


def pack_columns_by_type(
    df: DataFrame,
) -> tuple[DataFrame, Callable[[pa.RecordBatch], pa.RecordBatch]]:
    """Return ``df`` packed into one array per data type, and a function to unpack it in tasks."""
    # Spark transfers a few array columns to Python much faster than many scalar columns.
    schema = to_arrow_schema(df.schema)
    columns_by_type = {}
    for name, dtype in df.dtypes:
        columns_by_type.setdefault(dtype, []).append(name)
    packed_df = df.select(
        *(array(*names).alias(dtype) for dtype, names in columns_by_type.items())
    )

    def unpack_columns(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {}
        for dtype, names in columns_by_type.items():
            values, row_offsets = batch[dtype].flatten(), np.arange(len(batch)) * len(
                names
            )
            columns |= {
                name: values.take(row_offsets + i) for i, name in enumerate(names)
            }
        return pa.record_batch([columns[name] for name in schema.names], schema=schema)

    return packed_df, unpack_columns


def bundle_rows(
    df: DataFrame, group_count: int, assign_groups: Callable[[pa.Table], np.ndarray]
) -> tuple[DataFrame, Callable[[pa.Table], pa.Table]]:
    """Return bundles with one partition per ``GROUP``, and a function to decompress them in tasks.

    ``assign_groups`` returns a zero-based group id for each row of an Arrow table.
    """
    schema, (packed_df, unpack_columns) = to_arrow_schema(
        df.schema
    ), pack_columns_by_type(df)

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(map(unpack_columns, batches)):
            group_ids = assign_groups(table)
            [sorted_batch] = (
                table.take(np.argsort(group_ids, kind="stable"))
                .combine_chunks()
                .to_batches()
            )
            unique_ids, sizes = np.unique(group_ids, return_counts=True)
            columns = {GROUP: unique_ids.astype(np.int32), "length": [], "content": []}
            for start, size in zip(sizes.cumsum() - sizes, sizes, strict=True):
                buffer = sorted_batch.slice(start, size).serialize()
                columns["length"].append(buffer.size)
                columns["content"].append(pa.compress(buffer, "zstd", asbytes=True))
            yield pa.record_batch(columns)

    def decompress_bundles(bundles: pa.Table) -> pa.Table:
        payloads = zip(bundles["content"], bundles["length"].to_pylist(), strict=True)
        buffers = (
            pa.decompress(content.as_buffer(), length, "zstd")
            for content, length in payloads
        )
        batches = [pa.ipc.read_record_batch(buffer, schema) for buffer in buffers]
        return pa.Table.from_batches(batches, schema)

    bundles_df = packed_df.mapInArrow(
        compress_batches, f"{GROUP} int, length long, content binary"
    )
    return bundles_df.repartitionById(group_count, GROUP), decompress_bundles


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered_batches, row_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_TABLE:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffered_batches)
