"""Match seeds taken at every word offset, short enough that every passage has several unedited.

One row per word would be many times the size of the texts, so seeds are shuffled as serialized
payloads bucketed by hash, and their matches as payloads bucketed by document. Only runs of matches
are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm import parcels
from shelfcast.llm.arrays import (
    to_list_array,
    distinct,
    extend_hash,
    hash_words,
    positions_in_runs,
    run_start_mask,
    mix_hashes,
    concat_ranges,
    iter_text_blocks,
    hash_windows,
)
from shelfcast.llm.chaining import SeedRun
from shelfcast.llm.seeds import ROUNDING_TOLERANCE, SEED_BATCH_SIZE, MatchConfig
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.operators.joins import materialize_lookup, broadcast_if_small

_RUN_TYPE = pa.struct({name: pa.int32() for name in SeedRun._fields})
SHARED_RUNS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "source_id": pa.int64(), "runs": pa.list_(_RUN_TYPE)}
)

# Bytes of text per bucket, so that bucket size does not grow with the corpus.
_BUCKET_BYTES = 4 << 20
# A hot seed can repeat without bound, so buckets are salted into lanes of about this many repeats.
_LANE_SEEDS = 2_000_000
# Fraction of texts sampled to estimate lane counts. Affects only partitioning, not the matches.
_SAMPLED_SHARE = 0.01
# Known passages are shuffled with the matches, encoded as ``covered`` words starting at ``at``.
_MATCHES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "source_id")}
    | {name: pa.int32() for name in ("at", "source_at", "covered")}
)


class _Seeds(NamedTuple):
    """Seed columns. ``places`` is twice the word offset, plus 1 for a probe (needs a source lookup)."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def take(self, indexer: np.ndarray) -> _Seeds:
        return _Seeds(*(column[indexer] for column in self))


def find_short_seed_runs(
    texts: DataFrame, passages: DataFrame, extra_matches: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find runs of short seeds outside ``passages``, with one row per document and source region.

    Each seed is matched with its first occurrence, if that is in an earlier document.
    ``extra_matches`` supplies additional matches to consider.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = n_bytes // _BUCKET_BYTES + 1

    def shard_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for block in parcels.coalesce_tables(
            pa.table(batch).cast(_MATCHES_SCHEMA) for batch in batches
        ):
            shards = mix_hashes(block["doc_id"].to_numpy().view(np.uint64)) % np.uint64(
                buckets
            )
            yield block.append_column("shard", pa.array(shards.astype(np.uint32)))

    def match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        lane_matches = (
            _match_partition(tables, group < buckets)
            for group, tables in parcels.deserialize_groups(batches)
        )
        return shard_by_document(chain.from_iterable(lane_matches))

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_runs(pa.concat_tables(tables), config)
            for _, tables in parcels.deserialize_groups(batches)
        )

    ranges = collect_list(array("first_word", "n_words")).alias("covers")
    covered_ranges = broadcast_if_small(
        passages.groupBy("doc_id").agg(ranges), passages.count()
    )
    seeds = _partition_seeds(
        texts.join(covered_ranges, "doc_id", "left"), buckets, config
    )
    matches = parcels.serialize_by_shard(seeds, match_seeds, buckets)
    known_matches = passages.select(
        "doc_id", "source_id", "first_word", lit(0), "n_words"
    )
    known_matches = (
        extra_matches.withColumn("covered", lit(0))
        .select(_MATCHES_SCHEMA.names)
        .union(known_matches)
    )
    payloads = matches.union(
        parcels.serialize_by_shard(known_matches, shard_by_document, buckets)
    )
    return parcels.shuffle_payloads(payloads, col("shard")).mapInArrow(
        emit_runs, from_arrow_schema(SHARED_RUNS_SCHEMA)
    )


def _partition_seeds(texts: DataFrame, buckets: int, config: MatchConfig) -> DataFrame:
    """Shuffle all seed payloads into groups. Groups below ``buckets`` are each bucket's first lane.

    A skewed bucket's repeats are salted across lanes, with its first occurrences replicated to each.
    """

    def shard_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        blocks = (
            block.sort_by("doc_id")
            for block in iter_text_blocks(batches, SEED_BATCH_SIZE)
        )
        return parcels.coalesce_tables(
            _assign_shards(_extract_block_seeds(block, config), buckets)
            for block in blocks
        )

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in shard_seeds(batches):
            shards = block["shard"].to_numpy().astype(np.int64)
            bucket_ids, counts = np.unique(
                shards[shards & 1 == 1] >> 1, return_counts=True
            )
            yield pa.record_batch({"bucket": bucket_ids, "seeds": counts})

    # A hot seed also has one first occurrence per block. Lane capacity grows with the block count,
    # so that replicating those to every lane never costs more than the repeats themselves.
    lane_capacity = _LANE_SEEDS + buckets * _BUCKET_BYTES // SEED_BATCH_SIZE
    sampled_counts = texts.sample(_SAMPLED_SHARE, seed=0).mapInArrow(
        count_repeats, "bucket long, seeds long"
    )
    n_lanes = ceil(F.sum("seeds") / (_SAMPLED_SHARE * lane_capacity)).alias("lanes")
    skewed_buckets = materialize_lookup(
        sampled_counts.groupBy("bucket").agg(n_lanes).where("lanes > 1"),
        "crowded-buckets",
    )

    target_lanes = (
        when(isnull("lanes"), array(lit(0)))
        .when(col("shard") % 2 == 1, array(pmod(xxhash64("parcel"), "lanes")))
        .otherwise(sequence(lit(0), col("lanes") - 1))
    )
    salted = (
        parcels.serialize_by_shard(texts, shard_seeds, 2 * buckets)
        .withColumn("bucket", shiftright("shard", 1))
        .join(skewed_buckets, "bucket", "left")
        .withColumn("lane", explode(target_lanes))
    )
    n_partitions = get_shuffle_partitions(texts)
    lane_stride = (buckets // n_partitions + 1) * n_partitions + 1
    return parcels.shuffle_payloads(
        salted, col("bucket") + col("lane") * lane_stride, "shard"
    )


def _covered_seed_positions(
    starts: np.ndarray, lengths: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return the positions of seeds fully covered by the given ranges, which may overlap."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    is_new_range = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    sizes = (
        ends[np.roll(is_new_range, -1)]
        - starts[is_new_range]
        - config.short_seed_words
        + 1
    )
    return concat_ranges(starts[is_new_range], np.maximum(sizes, 0))


def _extract_block_seeds(block: pa.RecordBatch, config: MatchConfig) -> _Seeds:
    (words, bounds), width = hash_words(block["text"]), config.short_seed_words
    sizes = np.diff(bounds)
    covered_ranges = block["covers"]
    range_starts, lengths = (
        covered_ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
    )
    range_starts = (
        range_starts + bounds[covered_ranges.value_parent_indices().to_numpy()]
    )
    is_probe = np.repeat(sizes >= config.min_words, sizes)
    is_probe[_covered_seed_positions(range_starts, lengths, config)] = False

    counts = np.where(sizes >= max(config.shortest_source, width), sizes - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    hashes = hash_windows(words, width)[starts]
    offsets = starts - bounds[:-1].repeat(counts)
    packed_offsets = (2 * offsets + is_probe[starts]).astype(np.uint32)
    seeds = _Seeds(hashes, block["doc_id"].to_numpy().repeat(counts), packed_offsets)
    # In a run of one repeated word, also hash seeds with their index to match an equally long run.
    repeats = np.flatnonzero(~run_start_mask(hashes) & (offsets > 0))
    occurrence = positions_in_runs(repeats - np.arange(len(repeats))) + 1
    repeat_hashes = mix_hashes(extend_hash(hashes[repeats], occurrence.view(np.uint64)))
    return _Seeds(
        *map(np.append, seeds, seeds.take(repeats)._replace(hashes=repeat_hashes))
    )


def _assign_shards(seeds: _Seeds, buckets: int) -> pa.Table:
    """Assign seeds to two shards per bucket: the block's first occurrences and its repeated probes."""
    order = np.argsort(seeds.hashes)
    first_idx = np.minimum.reduceat(
        order, np.flatnonzero(run_start_mask(seeds.hashes[order]))
    )
    is_repeat = np.ones(len(order), bool)
    is_repeat[first_idx] = False
    shards = (seeds.hashes >> 32).astype(np.uint32) % np.uint32(buckets) * 2 + is_repeat
    truncated = seeds._replace(hashes=seeds.hashes.astype(np.uint32))
    should_emit = ~is_repeat | (truncated.places & 1 == 1)
    return pa.table({"shard": shards, **truncated._asdict()}).filter(should_emit)


def _match_partition(
    tables: Iterator[pa.Table], is_first_lane: bool
) -> Iterator[pa.RecordBatch]:
    """Match a lane's probe seeds to their first occurrences in earlier documents.

    At most one occurrence of a seed per block is held in memory; repeats are streamed. Occurrences
    replicated to all lanes of a bucket are matched only in the first lane.
    """
    for shard, group in groupby(tables, lambda table: table["shard"][0].as_py()):
        is_repeat = shard & 1
        for block in (
            parcels.coalesce_tables(group) if is_repeat else [pa.concat_tables(group)]
        ):
            seeds = _Seeds(*(block[name].to_numpy() for name in _Seeds._fields))
            if not is_repeat:
                first_occurrences, seeds = _split_first_occurrences(seeds)
                if not is_first_lane:
                    continue
            seeds = seeds.take(seeds.places & 1 == 1)
            sources = first_occurrences.take(
                np.searchsorted(first_occurrences.hashes, seeds.hashes)
            )
            span_columns = [
                seeds.places >> 1,
                sources.places >> 1,
                np.zeros_like(seeds.places),
            ]
            matches = pa.record_batch(
                [seeds.doc_ids, sources.doc_ids, *span_columns], _MATCHES_SCHEMA
            )
            yield matches.filter(sources.doc_ids < seeds.doc_ids)


def _split_first_occurrences(seeds: _Seeds) -> tuple[_Seeds, _Seeds]:
    """Split seeds into each hash's occurrence with the smallest id (sorted by hash) and the rest."""
    id_order = np.argsort(seeds.doc_ids, kind="stable")
    ranks = np.arange(len(id_order), dtype=np.uint64)
    keys = np.sort(seeds.hashes[id_order].astype(np.uint64) << 32 | ranks)
    order = id_order[keys.astype(np.uint32)]
    is_first = run_start_mask(keys >> 32)
    return seeds.take(order[is_first]), seeds.take(order[~is_first])


def _build_runs(bucket: pa.Table, config: MatchConfig) -> pa.RecordBatch:
    """Group a document bucket's matches into ``SHARED_RUNS_SCHEMA`` rows."""
    doc_ids, source_ids, doc_pos, source_pos, covered = (
        bucket[n].to_numpy() for n in _MATCHES_SCHEMA.names
    )
    positions = _factorize(doc_ids) << 32 | doc_pos
    matches = np.flatnonzero(covered == 0)
    passages = np.flatnonzero(covered)
    covered_positions = _covered_seed_positions(
        positions[passages], covered[passages], config
    )
    repeated_positions = distinct(np.append(positions[matches], covered_positions))
    is_dense = _dense_seed_mask(repeated_positions, config)
    matches = matches[is_dense[np.searchsorted(repeated_positions, positions[matches])]]

    # Merge nearby matches on the same diagonal into runs.
    pair_ids = _factorize(
        positions[matches] >> 32 << 32 | _factorize(source_ids[matches])
    )
    diagonals = (pair_ids << 32) + (doc_pos - source_pos)[matches]
    order = np.lexsort((doc_pos[matches], diagonals))
    matches = matches[order]
    pair_ids = pair_ids[order]
    is_first = run_start_mask(diagonals[order])
    is_first[1:] |= np.diff(doc_pos[matches]) > config.short_seed_words
    runs = matches[is_first]
    pair_ids = pair_ids[is_first]
    extents = doc_pos[matches[np.roll(is_first, -1)]] - doc_pos[runs]

    # Group runs that are close in the source into regions, so their words are fetched only once.
    starts = pair_ids << 32 | source_pos[runs]
    order = np.argsort(starts, kind="stable")
    runs = runs[order]
    extents = extents[order]
    starts = starts[order]
    gaps = starts[1:] - np.maximum.accumulate(starts + extents)[:-1]
    regions = np.flatnonzero(
        np.append(True, gaps > 2 * config.search_words)[: len(runs)]
    )
    run_structs = pa.StructArray.from_arrays(
        [doc_pos[runs], source_pos[runs], extents], SeedRun._fields
    )
    run_lists = to_list_array(np.append(regions, len(runs)), run_structs)
    return pa.record_batch(
        [doc_ids[runs[regions]], source_ids[runs[regions]], run_lists],
        SHARED_RUNS_SCHEMA,
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _dense_seed_mask(positions: np.ndarray, config: MatchConfig) -> np.ndarray:
    """Flag repeated seeds that are dense enough to form a passage, regardless of source.

    ``positions`` must be sorted, with the text index in the upper 32 bits.

    An edit invalidates at most ``width`` seeds, so a passage of n words retains at least
    ``n * density - width + 1`` (Jokinen and Ukkonen, 1991). None of those seeds is rejected here.
    """
    width = config.short_seed_words
    is_dense = np.zeros(len(positions), bool)
    density = 1 - width * (1 - config.min_identity)
    min_seeds = config.min_words * density - width + 1 - ROUNDING_TOLERANCE
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(positions >> 32)).tolist(), len(positions)]
    ):
        if stop - start >= min_seeds:
            ranks = np.arange(stop - start)
            deficit = (positions[start:stop] - positions[start]) * density - ranks
            suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
            stops = np.searchsorted(
                suffix_min, deficit + (width * (1 - density) + ROUNDING_TOLERANCE)
            )
            stops[stops - ranks < min_seeds] = 0
            is_dense[start:stop] = ranks < np.maximum.accumulate(stops)
    return is_dense
