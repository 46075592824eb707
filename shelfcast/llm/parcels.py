"""Shuffle many small records as compressed payloads to avoid per-row overhead.

In a large corpus, splitting a block across all shards at once would produce single-record payloads.
Records are therefore routed in multiple levels, one digit of the shard id at a time, and coalesced
into full blocks between levels. A block never produces more than ``MAX_FAN_OUT`` payloads.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfcast.llm.arrays import sizes_to_offsets, release_memory
from shelfcast.llm.skew import get_shuffle_partitions

MAX_FAN_OUT = 512
_BLOCK_BYTES = 16 << 20
_PAYLOAD_SCHEMA = "shard long, size long, parcel binary"

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]


def serialize_by_shard(source: DataFrame, producer: Producer, shards: int) -> DataFrame:
    """Serialize records into rows of ``shard``, ``parcel`` payload and uncompressed byte ``size``.

    ``producer`` converts a partition of ``source`` into blocks of records with a ``shard`` column.
    """
    levels = max(math.ceil(math.log(shards, MAX_FAN_OUT) - 1e-9), 1)
    fan_out = next(n for n in range(1, MAX_FAN_OUT + 1) if n**levels >= shards)

    def serialize_level(
        df: DataFrame, block_producer: Producer, span: int
    ) -> DataFrame:
        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in block_producer(batches):
                yield from _divided(block, span, fan_out)

        return df.mapInArrow(split_blocks, _PAYLOAD_SCHEMA)

    def rebuild_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (
            block
            for _, tables in deserialize_groups(batches)
            for block in coalesce_tables(tables)
        )

    payloads = serialize_level(source, producer, fan_out ** (levels - 1))
    for digit in reversed(range(levels - 1)):
        # Any task can split a payload further, so salt each range of N shards across N tasks.
        salt = pmod(xxhash64("parcel"), lit(fan_out ** (digit + 1)))
        payloads = serialize_level(
            shuffle_payloads(payloads, col("shard") + salt),
            rebuild_blocks,
            fan_out**digit,
        )
    return payloads


def shuffle_payloads(payloads: DataFrame, group: Column, *order: str) -> DataFrame:
    """Repartition and sort payloads so each integer ``group`` is contiguous in one partition."""
    num_partitions = get_shuffle_partitions(payloads)
    grouped = payloads.withColumn("group", group)
    partitioned = grouped.repartitionById(
        num_partitions, pmod("group", lit(num_partitions)).cast("int")
    )
    return partitioned.sortWithinPartitions("group", *order).select("group", "parcel")


def deserialize_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.Table]]]:
    """Yield each group in a partition of ``shuffle_payloads`` output, with one table per payload."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["group"].to_pylist(), batch["parcel"])
    )
    for group, group_rows in groupby(rows, itemgetter(0)):
        yield group, (_open(payload.as_buffer()) for _, payload in group_rows)
        release_memory()


def coalesce_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into fewer tables of bounded size."""
    buffered, size = [], 0
    for table in tables:
        buffered.append(table)
        if (size := size + table.nbytes) >= _BLOCK_BYTES:
            block = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            size = 0
            yield block
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def _divided(block: pa.Table, span: int, fan_out: int) -> Iterator[pa.RecordBatch]:
    """Split a block into one payload per range of ``span`` shards, preserving record order.

    Each payload is keyed by the first shard in its range.
    """
    range_ids = block["shard"].to_numpy() // span
    digits = (range_ids % fan_out).astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    rows = []
    ordered = block.take(order)
    for start, stop in pairwise(sizes_to_offsets(np.bincount(digits)).tolist()):
        if start < stop:
            records = ordered.slice(start, stop - start)
            first_shard = int(range_ids[order[start]]) * span
            rows.append(
                {
                    "shard": first_shard,
                    "size": records.nbytes,
                    "parcel": _serialize_records(records),
                }
            )
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1), use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _open(parcel: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
