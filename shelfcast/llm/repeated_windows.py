"""Exact substring deduplication (Lee et al., 2022) using a sharded, depth-limited suffix array.

A window is the first ``width`` bytes of a suffix. Its anchor is its minimizer: the smallest hash of
its byte n-grams. Equal windows share an anchor, as do most adjacent windows. Suffixes are sharded
by anchor, and adjacent ones are shuffled together as one text segment. Each shard's suffixes are
radix-sorted to a depth of ``width``; the groups that stay equal are exactly the repeated windows.
Anchors only determine shard assignment and do not affect the result.

A shard that is oversized because of frequent text is split and sorted in parts. Windows that no
part removes are retried with longer anchors, eventually the whole window, which evens out the skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm import parcels
from shelfcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    sliding_uint64_keys,
    extend_hash,
    run_start_mask,
    mix_hashes,
    sliding_minima,
    concat_ranges,
    iter_text_blocks,
)
from shelfcast.llm.expressions import select_id_and_text, let
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.llm.suffix_sort import group_by_prefix
from shelfcast.llm.workspace import Workspace
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import stage_counted

# Anchor length per round, as a fraction of the window width. The last round never splits shards.
_ANCHOR_SHARES = (0.4, 0.7, 1.0, 1.0)
# A shard is oversized above this multiple of the mean size, unless it is far below ``shard_bytes``.
_OVERFULL, _SMALL_SHARE = 2, 1 / 16
# Batch sizes for hashing (in bytes) and sorting (in suffixes), chosen to fit in the CPU cache.
_HASHED_AT_ONCE, _SORTED_AT_ONCE = 1 << 17, 30_000
_SEGMENT_OVERHEAD = 37

# A text span beginning at byte ``start``. For a known duplicate, ``repeated`` holds its length and
# the text is omitted. ``variant`` distinguishes texts that share an id.
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "repeated": pa.int32(),
        "text": pa.binary(),
    }
)


class _Wave(NamedTuple):
    """Pass ``number`` of ``count`` in a round, hashing its subset of anchors into ``shards``."""

    width: int
    anchor_bytes: int
    number: int
    count: int
    shards: int


def remove_repeated_windows(
    docs: DataFrame, width: int = 50, waves: int = 3, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every ``width``-byte window that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, before any removal. Repeats within a document, or between
    rows with the same id, do not count as duplicates.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (0-based ``start``,
    exclusive ``end``) and the ``kept`` bytes, which may contain partial characters. Null text is
    treated as empty. Texts shorter than ``width`` and rows with a null id are left intact and do
    not affect other rows. Rows that share an id are evaluated independently, and empty input gives
    empty output. Task memory grows with the longest text. Other columns are not read.

    Shards are sorted in up to ``waves`` passes, each of which rereads the texts. More waves reduce
    peak disk usage: in total, the segments are about twice the size of the uncompressed texts.
    """
    if width < 1 or waves < 1:
        raise ValueError("width and waves must be at least 1")
    texts = select_id_and_text(docs).withColumn("text", col("text").cast("binary"))
    has_duplicate_ids = texts.agg(F.count("doc_id") > count_distinct("doc_id")).first()[
        0
    ]
    # A constant column takes no space in compressed payloads.
    variant = xxhash64("text") if has_duplicate_ids else lit(0).cast("long")
    texts = texts.withColumn("variant", variant)

    with Workspace(docs.sparkSession) as work:
        pending, repeats = texts.dropna().withColumn("start", lit(0)), []
        for round_num, fraction in enumerate(_ANCHOR_SHARES, 1):
            small_bytes = (
                _SMALL_SHARE * shard_bytes
                if round_num < len(_ANCHOR_SHARES)
                else math.inf
            )
            wave_plan = _plan_waves(
                pending, width, math.ceil(fraction * width), waves, shard_bytes
            )
            results = reduce(
                DataFrame.union,
                (_sort(work, pending, w, small_bytes) for w in wave_plan),
            )
            repeats.append(results.where(col("repeated") > 0))
            pending = results.where(col("repeated") == 0)
            if pending.isEmpty():
                break
        spans, span_count = stage_counted(
            _merge_repeated_spans(reduce(DataFrame.union, repeats)), "spans"
        )

    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    spans_by_doc = broadcast_if_small(
        spans.groupBy("doc_id", "variant").agg(sorted_spans), span_count
    )
    removed_spans = coalesce("spans", array())
    return texts.join(spans_by_doc, ["doc_id", "variant"], "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("spans"),
        _remove_spans(col("text"), removed_spans).alias("kept"),
    )


def _plan_waves(
    stretches: DataFrame, width: int, anchor_bytes: int, most: int, shard_bytes: int
) -> list[_Wave]:
    n_bytes = stretches.agg(F.sum(octet_length("text"))).first()[0] or 1
    windows_per_segment = (width - anchor_bytes + 2) / 2
    estimated_bytes = n_bytes * (1 + (width + _SEGMENT_OVERHEAD) / windows_per_segment)
    n_partitions = get_shuffle_partitions(stretches)
    shards_per_partition = math.ceil(estimated_bytes / shard_bytes / n_partitions)
    n_waves = min(most, math.ceil(estimated_bytes / shard_bytes))
    shards = n_partitions * math.ceil(shards_per_partition / n_waves)
    return [
        _Wave(width, anchor_bytes, index, n_waves, shards) for index in range(n_waves)
    ]


def _sort(
    work: Workspace, stretches: DataFrame, wave: _Wave, small_bytes: float
) -> DataFrame:
    """Return the wave's repeated spans, plus the unresolved spans from oversized shards."""

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        segments = (
            _build_segments(block, wave)
            for block in iter_text_blocks(batches, _HASHED_AT_ONCE)
        )
        return (
            _combine_duplicate_segments(block, wave.shards)
            for block in parcels.coalesce_tables(segments)
        )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, tables in parcels.deserialize_groups(batches):
            yield from _find_shard_repeats(
                pa.concat_tables(tables), wave.width, group >= wave.shards
            )

    with Workspace(stretches.sparkSession) as scratch:
        payloads = scratch.hold(
            parcels.serialize_by_shard(stretches, emit_segments, wave.shards),
            "segments",
        )
        mean_size = (payloads.agg(F.sum("size")).first()[0] or 0) / wave.shards
        size_ratio = col("sum(size)") / max(mean_size, small_bytes / _OVERFULL)
        oversized = payloads.groupBy("shard").sum("size").where(size_ratio > _OVERFULL)
        part_counts = broadcast_if_small(
            oversized.select("shard", ceil(size_ratio).alias("parts")), wave.shards
        )
        part_id = coalesce(pmod(xxhash64("parcel"), "parts") + 1, lit(0))
        group = col("shard") + part_id * (wave.shards + 1)
        shuffled = parcels.shuffle_payloads(
            payloads.join(part_counts, "shard", "left"), group
        )
        return work.hold(
            shuffled.mapInArrow(find_repeats, from_arrow_schema(_SPAN_SCHEMA)),
            "stretches",
        )


def _compute_anchors(data: np.ndarray, width: int, anchor_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each byte offset."""
    words = sliding_uint64_keys(data).astype(np.uint64)
    count = max(len(data) - anchor_bytes + 1, 0)
    hashes = words[:count] >> 8 * max(8 - anchor_bytes, 0)
    for offset in range(anchor_bytes - 8, 0, -8):
        hashes = extend_hash(hashes, words[offset : offset + count])
    return sliding_minima(mix_hashes(hashes), width - anchor_bytes + 1)


def _build_segments(block: pa.RecordBatch, wave: _Wave) -> pa.Table:
    """Build the wave's runs of same-anchor windows, each with a ``shard`` and sub-shard ``lane``."""
    data, bounds = flatten_bytes(block["text"])
    anchors = _compute_anchors(data, wave.width, wave.anchor_bytes)
    window_ends = np.maximum(bounds[1:] - wave.width + 1, bounds[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(anchors)] = run_start_mask(anchors)
    is_boundary[bounds] = is_boundary[window_ends] = True
    run_bounds = np.flatnonzero(is_boundary)
    row_idx = np.searchsorted(bounds, run_bounds[:-1], "right") - 1

    runs = np.flatnonzero(run_bounds[:-1] < window_ends[row_idx])
    shard_keys = (mix_hashes(anchors[run_bounds[runs]]) >> 1).astype(np.int64)
    in_wave = shard_keys % wave.count == wave.number
    runs, (shard_keys, lanes) = runs[in_wave], np.divmod(
        shard_keys[in_wave] // wave.count, 256
    )
    row_idx = row_idx[runs]
    lengths = run_bounds[runs + 1] - run_bounds[runs] + wave.width - 1
    segments = _slice_spans(
        block, row_idx, run_bounds[runs] - bounds[row_idx], lengths, np.False_
    )
    shard_columns = {"shard": shard_keys % wave.shards, "lane": lanes.astype(np.uint8)}
    return pa.table(
        dict(zip(segments.column_names, segments.columns, strict=True)) | shard_columns
    )


def _slice_spans(
    source: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    is_repeated: np.ndarray,
) -> pa.RecordBatch:
    """Slice the spans in ``source`` by row index, offset within the row and length."""
    data, bounds = flatten_bytes(source["text"])
    doc_ids, variants, starts = (
        source[name].to_numpy()[row_idx] for name in _SPAN_SCHEMA.names[:3]
    )
    sizes = lengths * ~is_repeated
    texts = to_binary_array(
        sizes_to_offsets(sizes), data[concat_ranges(bounds[row_idx] + offsets, sizes)]
    )
    span_columns = [
        (starts + offsets).astype(np.int32),
        (lengths - sizes).astype(np.int32),
    ]
    return pa.record_batch([doc_ids, variants, *span_columns, texts], _SPAN_SCHEMA)


def _combine_duplicate_segments(segments: pa.Table, shards: int) -> pa.Table:
    """Mark a block's duplicate segments map-side; only those with the smallest id need sorting."""
    texts = segments["text"].combine_chunks()
    doc_ids = segments["doc_id"].to_numpy()
    codes = texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = doc_ids.copy()
    min_doc_ids[codes] = doc_ids
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    updates = {
        "repeated": pc.binary_length(texts).to_numpy() * is_duplicate,
        "text": pc.if_else(is_duplicate, b"", texts),
        "shard": np.where(
            is_duplicate, np.arange(len(codes)) % shards, segments["shard"].to_numpy()
        ),
    }
    return pa.table(
        {name: updates.get(name, segments[name]) for name in segments.column_names}
    )


def _find_shard_repeats(
    segments: pa.Table, width: int, is_split: bool
) -> Iterator[pa.RecordBatch]:
    lanes = segments["lane"].to_numpy()
    [segments] = segments.select(_SPAN_SCHEMA.names).combine_chunks().to_batches()
    is_repeated = segments["repeated"].to_numpy() > 0
    yield segments.filter(is_repeated)

    pending = np.flatnonzero(~is_repeated)
    pending = pending[np.argsort(lanes[pending], kind="stable")]
    lane_starts = np.flatnonzero(run_start_mask(lanes[pending]))
    suffix_offsets = sizes_to_offsets(
        pc.binary_length(segments["text"]).to_numpy()[pending] - width + 1
    )
    batch_starts = lane_starts[
        run_start_mask(suffix_offsets[lane_starts] // _SORTED_AT_ONCE)
    ]
    for start, stop in pairwise([*batch_starts.tolist(), len(pending)]):
        yield _find_window_repeats(segments.take(pending[start:stop]), width, is_split)


def _find_window_repeats(
    segments: pa.RecordBatch, width: int, is_split: bool
) -> pa.RecordBatch:
    """Return runs of windows also found under a smaller id, plus all other runs in a split shard."""
    data, bounds = flatten_bytes(segments["text"])
    window_counts = np.diff(bounds) - width + 1
    members, is_first = group_by_prefix(
        sliding_uint64_keys(data), concat_ranges(bounds[:-1], window_counts), width
    )
    doc_ids = segments["doc_id"].to_numpy().repeat(window_counts)[members]
    group_starts = np.flatnonzero(is_first)
    min_doc_ids = np.minimum.reduceat(doc_ids, group_starts).repeat(
        np.diff(group_starts, append=len(members))
    )
    window_offsets = sizes_to_offsets(window_counts)
    is_repeated = np.zeros(window_offsets[-1] + 1, bool)
    is_repeated[members] = doc_ids > min_doc_ids

    is_boundary = run_start_mask(is_repeated)
    is_boundary[window_offsets] = True
    run_bounds = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(is_repeated[run_bounds[:-1]] | is_split)
    starts = run_bounds[runs]
    lengths = run_bounds[runs + 1] - run_bounds[runs] + width - 1
    row_idx = np.searchsorted(window_offsets, starts, "right") - 1
    return _slice_spans(
        segments,
        row_idx,
        starts - window_offsets[row_idx],
        lengths,
        is_repeated[starts],
    )


def _merge_repeated_spans(repeats: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent repeated spans within each text."""
    keys = ["doc_id", "variant"]
    window_spec = Window.partitionBy(*keys).orderBy("start")
    spans = repeats.select(
        *keys, "start", (col("start") + col("repeated")).alias("end")
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = spans.withColumn("is_apart", col("start") > prev_max_end).withColumn(
        "run",
        count_if("is_apart").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    merged = with_run_ids.groupBy(*keys, "run").agg(F.min("start"), F.max("end"))
    return merged.drop("run").toDF(*keys, "start", "end")


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        def slice_gap(end: Column, index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            # Spark can only concatenate strings in linear time. The casts preserve the bytes.
            return substring(data, start + 1, end - start).cast("string")

        ends = array_append(spans["start"], octet_length(data))
        return array_join(transform(ends, slice_gap), "").cast("binary")

    return let(text, concat_gaps)
