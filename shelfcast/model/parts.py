"""Columnar storage for training data, with one compressed part per DataFrame row.

Columns are dictionary-encoded as sorted distinct values plus a small code per row. The encoding is
lossless, and computations on a feature run once per distinct value.

Each part holds a sorted key range, so adjacent rows share most values and compress well. Sampling
uses a separate ordering by logical partition (the ``lane`` column); see ``PartitionOffsets``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from shelfcast.operators.bundles import GROUP, bundle_rows, pack_columns_by_type
from shelfcast.operators.features import RangePartitionedRows
from shelfcast.operators.layouts import BUCKET
from shelfcast.sources.scratch import stage

# Pickle this module by value so shelfcast does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS_SCHEMA = "number long, size long, columns binary"
# A row's position is (logical partition ID << PARTITION_SHIFT) + its offset in that partition.
PARTITION_SHIFT = 33
# Number of keys sampled per part to estimate the range boundaries.
_KEYS_PER_PART = 100
# Parts are written once and read on every pass, so a higher compression level pays off.
_ZSTD_LEVEL = 7


class EncodedColumn(NamedTuple):
    """A dictionary-encoded column, where row ``n`` has the value ``values[codes[n]]``."""

    values: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> EncodedColumn:
        encoded = pa.array(column).dictionary_encode()
        values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        codes = ranks.astype(np.min_scalar_type(len(values) - 1)).take(
            encoded.indices.to_numpy()
        )
        return cls(values.astype(np.float64), codes)

    def at(self, row_indices: np.ndarray) -> EncodedColumn:
        return EncodedColumn(self.values, self.codes.take(row_indices))


class PartitionOffsets(NamedTuple):
    """Maps a part's rows to their positions in the key-sorted logical partitions.

    Attributes:
        starts: Position of the part's first row in each logical partition it spans, ascending.
        codes: For each row, the index of its logical partition in ``starts``.
    """

    starts: np.ndarray
    codes: np.ndarray

    def positions(self) -> np.ndarray:
        row_indices, sorted_positions = self._by_position()
        positions = np.empty_like(sorted_positions)
        positions[row_indices] = sorted_positions
        return positions

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        row_indices, sorted_positions = self._by_position()
        return row_indices.take(np.searchsorted(sorted_positions, positions))

    def _by_position(self) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.bincount(self.codes)
        offsets = np.repeat(self.starts - (sizes.cumsum() - sizes), sizes)
        return np.argsort(self.codes, kind="stable"), offsets + np.arange(len(offsets))


class Part(NamedTuple):
    """A chunk of rows sorted by one task, with one encoded column per feature.

    A part stored without ``lanes`` is read as the entire logical partition with ID ``number``.
    """

    number: int
    size: int
    slots: list[EncodedColumn]
    labels: EncodedColumn
    lanes: PartitionOffsets | None = None

    def packed(self) -> pa.RecordBatch:
        columns = {
            str(i): column for i, column in enumerate([*self.slots, self.labels])
        }
        columns |= {"lanes": self.lanes} if self.lanes else {}
        arrays = {
            name: pa.DictionaryArray.from_arrays(codes, values)
            for name, (values, codes) in columns.items()
        }
        batch = pa.record_batch(arrays)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", _ZSTD_LEVEL), use_threads=False
        )
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        payload = sink.getvalue().to_pybytes()
        return pa.record_batch(
            {"number": [self.number], "size": [self.size], "columns": [payload]}
        )

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, row_idx: int) -> Part:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        [part_batch] = pa.ipc.open_stream(
            batch["columns"][row_idx].as_buffer(), options=options
        )
        part_id = batch["number"][row_idx].as_py()
        size = len(part_batch)
        columns = {
            name: (array.dictionary.to_numpy(), array.indices.to_numpy())
            for name, array in zip(
                part_batch.column_names, part_batch.columns, strict=True
            )
        }
        offsets = columns.pop(
            "lanes", (np.full(1, part_id << PARTITION_SHIFT), np.zeros(size, np.uint8))
        )
        *features, labels = (EncodedColumn(*column) for column in columns.values())
        return cls(part_id, size, features, labels, PartitionOffsets(*offsets))


class RowOrder(NamedTuple):
    """A row ordering: a logical partition ID (``lane``) and a sort ``key`` of bigint columns."""

    row_count: int
    lane_count: int
    lane: Column
    key: Sequence[Column]


def pack_parts(
    df: DataFrame, order: RowOrder, features: Sequence[Column], label: Column
) -> DataFrame:
    """Pack rows into as many parts as there are logical partitions, using one batched shuffle."""
    columns, key_names, value_names = _select_pack_columns(order, features, label)
    df = df.select(*columns)
    bounds = _range_boundaries(df.select(*key_names), order.row_count, order.lane_count)
    bundles_df, unbundle = bundle_rows(
        df,
        order.lane_count,
        lambda table: bounds.searchsorted(_to_sortable_bytes(table.select(key_names))),
    )

    def count_rows(group: pa.Table) -> pa.Table:
        partition_ids, sizes = np.unique(
            unbundle(group)["lane"].to_numpy(), return_counts=True
        )
        group_ids = np.full(len(partition_ids), group[GROUP][0].as_py(), np.int32)
        return pa.table(
            {GROUP: group_ids, "lane": partition_ids.astype(np.int64), "size": sizes}
        )

    def pack_group(group: pa.Table, starts: pa.Table) -> pa.Table:
        table = unbundle(group)
        *features, labels, partitions = _encode_columns(
            table, key_names, [*value_names, "lane"]
        )
        partitions = PartitionOffsets(
            np.sort(starts["start"].to_numpy()), partitions.codes
        )
        part = Part(group[GROUP][0].as_py(), len(table), features, labels, partitions)
        return pa.Table.from_batches([part.packed()])

    sizes_df = bundles_df.groupBy(GROUP).applyInArrow(
        count_rows, f"{GROUP} int, lane long, size long"
    )
    starts_by_part = _partition_starts(sizes_df, GROUP, order.lane_count).groupBy(GROUP)
    return (
        bundles_df.groupBy(GROUP)
        .cogroup(starts_by_part)
        .applyInArrow(pack_group, PARTS_SCHEMA)
    )


def pack_without_shuffle(
    source: RangePartitionedRows,
    order: RowOrder,
    features: Sequence[Column],
    label: Column,
) -> list[DataFrame]:
    """Pack each range partition into one part in the task that builds its rows, avoiding a shuffle.

    Returns one DataFrame per batch in ``source.waves``. The sort key must start with the item.
    """
    by_partition = source.outline.groupBy(BUCKET, order.lane.alias("lane"))
    sizes_df = by_partition.agg(count("*").alias("size"))
    if len(source.waves) > 1:
        sizes_df = stage(sizes_df, "lane-sizes")
    starts_df = _partition_starts(sizes_df, BUCKET, source.count)
    return [_pack_batch(df, starts_df, order, features, label) for df in source.waves]


def _pack_batch(
    df: DataFrame,
    starts_df: DataFrame,
    order: RowOrder,
    features: Sequence[Column],
    label: Column,
) -> DataFrame:
    columns, key_names, value_names = _select_pack_columns(order, features, label)
    # Spark generates a separate method for the operators after this join. Computing the features
    # before the join would make the row-building method too large for the JVM to JIT-compile.
    df = df.withColumn("lane", order.lane)
    df = df.join(starts_df.hint("shuffle_hash"), [BUCKET, "lane"], "left")
    part_id_col = F.col(BUCKET).cast("long").alias("number")
    arrays_df, unpack_columns = pack_columns_by_type(
        df.select(part_id_col, "start", *columns).drop("lane")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if unpacked_batches := [unpack_columns(batch) for batch in batches]:
            table = pa.Table.from_batches(unpacked_batches)
            *features, labels, starts = _encode_columns(
                table, key_names, [*value_names, "start"]
            )
            [part_id] = table["number"].unique().to_pylist()
            offsets = PartitionOffsets(starts.values.astype(np.int64), starts.codes)
            yield Part(part_id, len(table), features, labels, offsets).packed()

    return arrays_df.mapInArrow(pack_partition, PARTS_SCHEMA)


def label_mean(parts: DataFrame) -> float:
    def sum_labels(part: Part) -> Iterator[pa.RecordBatch]:
        values, codes = part.labels
        yield pa.record_batch(
            {"size": [part.size], "total": [values.take(codes).sum()]}
        )

    sums_df = map_parts(parts, sum_labels, "size long, total double")
    return sums_df.agg(F.sum("total") / F.sum("size")).first()[0]


def build_partition_index(parts: DataFrame, num_partitions: int) -> DataFrame:
    """Return each logical partition's ``size``, part ``numbers`` and ``starts`` in those parts."""

    def list_segments(part: Part) -> Iterator[pa.RecordBatch]:
        starts, codes = part.lanes
        part_ids = np.full(len(starts), part.number)
        yield pa.record_batch(
            {"start": starts, "number": part_ids, "size": np.bincount(codes)}
        )

    segments_df = map_parts(parts, list_segments, "start long, number long, size long")
    segments_df = segments_df.withColumn(
        "lane", shiftright("start", PARTITION_SHIFT).cast("int")
    )
    sorted_segments = sort_array(collect_list(struct("start", "number")))
    return (
        segments_df.repartitionById(num_partitions, "lane")
        .groupBy("lane")
        .agg(
            F.sum("size").alias("size"),
            sorted_segments["number"].alias("numbers"),
            sorted_segments["start"].alias("starts"),
        )
    )


def map_parts(
    parts: DataFrame,
    work: Callable[..., Iterable[pa.RecordBatch]],
    schema: str,
    *more: str,
) -> DataFrame:
    """Apply ``work`` to each part, passing the values of any ``more`` columns as extra arguments.

    Each task deserializes one part at a time.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from work(
                    Part.unpacked(batch, i), *(batch[name][i].as_py() for name in more)
                )

    return parts.mapInArrow(process_batches, schema)


def _select_pack_columns(
    order: RowOrder, features: Sequence[Column], label: Column
) -> tuple[list[Column], list[str], list[str]]:
    """Return the key, ``lane`` and value columns to pack, plus the key and value column names."""
    keys = {f"key_{i}": coalesce(col, lit(-(2**63))) for i, col in enumerate(order.key)}
    values = {f"value_{i}": col for i, col in enumerate([*features, label])}
    columns = [
        col.alias(name) for name, col in {**keys, "lane": order.lane, **values}.items()
    ]
    return columns, list(keys), list(values)


def _encode_columns(
    table: pa.Table, key_names: Sequence[str], names: Sequence[str]
) -> list[EncodedColumn]:
    """Dictionary-encode the named columns, with rows sorted by key."""
    sort_indices = np.argsort(
        _to_sortable_bytes(table.select(key_names)), kind="stable"
    )
    columns = [
        EncodedColumn.of(table[name].to_numpy().take(sort_indices)) for name in names
    ]
    if not all(np.isfinite(column.values).all() for column in columns):
        raise ValueError("features and labels must not be null, NaN or infinite")
    return columns


def _partition_starts(sizes_df: DataFrame, part_col: str, num_parts: int) -> DataFrame:
    """Compute each logical partition's ``start`` position per part, and repartition by part."""
    offset = F.sum("size").over(Window.partitionBy("lane").orderBy(part_col)) - F.col(
        "size"
    )
    start = shiftleft(F.col("lane").cast("long"), PARTITION_SHIFT) + offset
    return sizes_df.select(part_col, "lane", start.alias("start")).repartitionById(
        num_parts, part_col
    )


def _range_boundaries(keys_df: DataFrame, row_count: int, num_parts: int) -> np.ndarray:
    """Sample boundary keys that split the rows about evenly. They affect only storage layout."""
    step = max(row_count // (num_parts * _KEYS_PER_PART), 1)
    sample = np.sort(
        _to_sortable_bytes(
            keys_df.filter(F.hash(*keys_df.columns) % step == 0).toArrow()
        )
    )
    return (
        sample[np.arange(1, num_parts) * len(sample) // num_parts]
        if len(sample)
        else sample
    )


def _to_sortable_bytes(keys: pa.Table) -> np.ndarray:
    """Encode each row of int64 keys as an order-preserving byte string."""
    unsigned = (
        np.column_stack([col.to_numpy() for col in keys.columns]).view(np.uint64)
        ^ 2**63
    )
    return unsigned.astype(">u8").view(f"S{8 * keys.num_columns}").ravel()
