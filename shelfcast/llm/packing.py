"""Best-fit bin packing of pieces into training sequences, with repacking and optimality checks."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.bins import best_fit_decreasing, bin_count_lower_bound
from shelfcast.llm.expressions import unique_column_name
from shelfcast.llm.workspace import Workspace

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "certified")
_PLACEMENT_SCHEMA = (
    "row long, tiebreak long, length long, sequence_id long, offset long, certified boolean, "
    "sequence_key long, filled long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    max_exchanges: float = math.inf,
) -> DataFrame:
    """Bin-pack pieces into sequences, assigning each a ``sequence_id`` and a contiguous ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced
    by ``tokenize_and_split``. Other columns are preserved unless they share a name with an output
    column. Duplicate rows are packed separately, and empty input gives empty output.

    Full-length pieces form their own sequences. The rest are hash-partitioned into groups of about
    ``partition_pieces``, and each group is packed by best-fit decreasing. A partition that meets its
    lower bound is optimal, and its pieces are marked ``certified``. Other partitions keep their full
    sequences and exchange the rest, which are reshuffled and repacked wherever that reduces the
    sequence count. Packing stops when an exchange brings no reduction, only one partition remains,
    or ``max_exchanges`` is reached. Packing shuffles only the piece lengths, not their token ids.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    row_id_col = unique_column_name(pieces, "row")
    with Workspace(pieces.sparkSession) as workspace:
        pieces = workspace.keep(
            pieces.withColumn(row_id_col, monotonically_increasing_id()), "pieces"
        )
        if not pieces.filter(
            ~col("length").between(1, capacity).eqNullSafe(True)
        ).isEmpty():
            raise ValueError(f"every piece must have a length from 1 to {capacity}")
        is_full = col("length") == capacity
        defaults = dict(
            zip(
                _PLACEMENT_COLUMNS,
                (col(row_id_col), lit(0).cast("long"), lit(True)),
                strict=True,
            )
        )

        # Each piece starts in its own sequence.
        tiebreak = xxhash64("doc_id", "piece")
        pending = pieces.filter(~is_full).select(
            col(row_id_col).alias("row"),
            tiebreak.alias("tiebreak"),
            col("length").cast("long"),
            *(value.alias(name) for name, value in defaults.items()),
            tiebreak.alias("sequence_key"),
            col("length").cast("long").alias("filled"),
        )
        assigned = _pack_and_exchange(
            workspace, pending, capacity, partition_pieces, max_exchanges
        )
        placements = workspace.keep(
            assigned.select(col("row").alias(row_id_col), *_PLACEMENT_COLUMNS), "places"
        )

    packed = pieces.filter(~is_full).join(placements, row_id_col)
    return (
        pieces.filter(is_full)
        .withColumns(defaults)
        .unionByName(packed)
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _pack_and_exchange(
    workspace: Workspace,
    pending: DataFrame,
    capacity: int,
    partition_pieces: int,
    max_exchanges: float,
) -> DataFrame:
    finalized = []
    while len(finalized) <= max_exchanges:
        piece_count, sequence_count = pending.agg(
            count("*"), count_if(col("offset") == 0)
        ).first()
        if not piece_count:
            break
        num_partitions = math.ceil(piece_count / partition_pieces)
        partition_id = pmod(
            xxhash64("sequence_key", lit(len(finalized))), lit(num_partitions)
        )
        by_partition = pending.withColumn("partition", partition_id).groupBy(
            "partition"
        )
        pending = workspace.hold(
            by_partition.applyInArrow(_make_repacker(capacity), _PLACEMENT_SCHEMA),
            "packed",
        )
        if (
            num_partitions == 1
            or pending.filter(col("offset") == 0).count() == sequence_count
        ):
            break
        is_final = col("certified") | (col("filled") == capacity)
        finalized.append(pending.filter(is_final))
        pending = pending.filter(~is_final)
    return reduce(DataFrame.unionByName, finalized, pending)


def _make_repacker(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def repack(partition: pa.Table) -> pa.Table:
        """Repack a partition of whole sequences if that reduces the sequence count."""
        ordered = partition.drop_columns("partition").sort_by("tiebreak")
        columns = {name: ordered[name].to_numpy() for name in ordered.column_names}
        lengths = columns["length"]
        bins, offsets = best_fit_decreasing(lengths, capacity)
        sequence_starts = np.flatnonzero(offsets == 0)
        if len(sequence_starts) < np.count_nonzero(columns["offset"] == 0):
            # Identify each sequence by its first piece, which is unique to it.
            first_piece = sequence_starts[np.argsort(bins[sequence_starts])][bins]
            columns["sequence_id"] = columns["row"][first_piece]
            columns["sequence_key"] = columns["tiebreak"][first_piece]
            columns["offset"] = offsets
            columns["filled"] = np.bincount(bins, lengths).astype(np.int64)[bins]
        is_optimal = np.count_nonzero(columns["offset"] == 0) == bin_count_lower_bound(
            lengths, capacity
        )
        columns["certified"] = np.full(len(lengths), is_optimal)
        return pa.table(columns)

    return repack
