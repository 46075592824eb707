"""Exact-match pass after chaining, for passages whose seeds point to the wrong source document.

A seed maps to its first occurrence, which may be a quotation below the minimum passage length.
The seeds of such a passage are still close together and fall outside all aligned passages. Windows
of the minimum passage length are compared only around these seeds, in the document itself and in
all earlier documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    collect_set,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import (
    iter_text_blocks,
    hash_windows,
    word_spans,
    iter_word_hashes,
)
from shelfcast.llm.seeds import MatchConfig, find_shared_seeds
from shelfcast.llm.skew import filter_by_ids, skew_aware_join, with_text
from shelfcast.llm.workspace import Workspace

# Fallback sources per seed besides its first occurrence, and the target number of documents per
# salt bucket for frequent seeds.
_NEIGHBOURS, _HOLDERS_AT_ONCE = 2, 1_000

_WINDOW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "seed": pa.int64(),
        "at": pa.int32(),
        "is_first": pa.bool_(),
        "is_asked": pa.bool_(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def find_missed_passages(
    workspace: Workspace,
    texts: DataFrame,
    matches: DataFrame,
    aligned: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Find exact-match passages around unaligned seeds, with the same schema as ``aligned``."""
    unaligned_seeds = workspace.hold(
        _find_unaligned_seeds(matches, aligned, config), "unexplained"
    )
    if unaligned_seeds.isEmpty():
        return aligned.limit(0)
    ranges = workspace.hold(
        _compute_window_ranges(workspace, matches, unaligned_seeds), "ranges"
    )
    windows = _generate_windows(
        with_text(ranges, filter_by_ids(texts, ranges)), config.min_words
    )
    shared_windows = find_shared_seeds(workspace, windows, asks=col("is_asked"))
    return workspace.keep(
        _merge_adjacent_windows(shared_windows, config.min_words), "passages"
    )


def find_fallback_sources(
    matches: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    """For each uncovered seed, find the nearest earlier documents where it is also uncovered.

    A seed is uncovered if it lies outside ``passages``. The results are extra candidate sources for
    edited passages, which have no exactly matching window. Returns ``doc_id``, ``at``,
    ``source_id`` and ``source_at``.
    """
    salt = pmod(F.hash("doc_id"), ceil(col("count") / _HOLDERS_AT_ONCE))
    by_seed = Window.partitionBy("seed", salt).orderBy("doc_id")
    occurrence = struct(col("doc_id").alias("id"), "at")
    nearest = array(
        *(lag(occurrence, offset).over(by_seed) for offset in range(1, _NEIGHBOURS + 1))
    )
    return (
        _filter_uncovered_seeds(matches.where("is_first"), passages, config)
        .withColumn("nearest", array_compact(nearest))
        .select("doc_id", "at", inline("nearest").alias("source_id", "source_at"))
    )


def _find_unaligned_seeds(
    matches: DataFrame, aligned: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return unaligned seeds, with bounds on how far before each a duplicate window could start.

    All seeds in such a window occur in earlier documents and are at most ``config.window`` apart.
    """
    position, slack = col("at"), config.window - 1
    max_offset = config.min_words - config.seed_words
    by_doc = Window.partitionBy("doc_id").orderBy("at")
    by_run = Window.partitionBy("doc_id", "stretch")
    dist_to_first = position - F.min(position).over(by_run)
    dist_to_last = F.max(position).over(by_run) - position
    seeds = (
        matches.where(col("doc_id") > col("source_id"))
        .select(
            "doc_id",
            "seed",
            "count",
            "at",
            (position - lag(position).over(by_doc)).alias("step"),
        )
        .withColumn("stretch", count_if(col("step") > config.window).over(by_doc))
        .withColumn("furthest", least(dist_to_first + slack, lit(max_offset)))
        .withColumn("nearest", greatest(max_offset - dist_to_last - slack, lit(0)))
        .where(col("nearest") <= col("furthest"))
    )
    return _filter_uncovered_seeds(seeds, aligned, config).drop("step", "stretch")


def _filter_uncovered_seeds(
    seeds: DataFrame, passages: DataFrame, config: MatchConfig
) -> DataFrame:
    covered_spans = passages.select(
        col("doc_id").alias("covered_id"), "first_word", "n_words"
    )
    offset = col("at") - col("first_word")
    max_offset = col("n_words") - config.seed_words
    is_covered = (col("doc_id") == col("covered_id")) & offset.between(0, max_offset)
    return seeds.join(covered_spans, is_covered, "left_anti")


def _compute_window_ranges(
    workspace: Workspace, matches: DataFrame, unaligned_seeds: DataFrame
) -> DataFrame:
    """Collect each document's start position ranges for query and candidate source windows."""
    seed_bounds = unaligned_seeds.groupBy("seed", "count").agg(
        F.max("furthest").alias("furthest"),
        F.min("nearest").alias("nearest"),
        F.max("doc_id").alias("last"),
    )
    sources = skew_aware_join(
        matches["doc_id", "seed", "at"], workspace.hold(seed_bounds, "wanted"), "seed"
    )
    sources = sources.where(col("doc_id") < col("last"))

    def select_start_ranges(seeds: DataFrame, is_query: bool) -> DataFrame:
        first = greatest(col("at") - col("furthest"), lit(0)).alias("first")
        stop = greatest(col("at") - col("nearest") + 1, lit(0)).alias("stop")
        start_range = struct(first, stop, lit(is_query).alias("is_asked"))
        return seeds.select("doc_id", start_range.alias("range"))

    ranges = select_start_ranges(unaligned_seeds, True).union(
        select_start_ranges(sources, False)
    )
    return ranges.groupBy("doc_id").agg(collect_set("range").alias("ranges"))


def _generate_windows(docs: DataFrame, width: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashed_docs = zip(
                block.to_pylist(), iter_word_hashes(block["text"]), strict=True
            )
            columns = zip(
                *(
                    _build_document_windows(doc, hashes, width)
                    for doc, hashes in hashed_docs
                ),
                strict=True,
            )
            yield pa.record_batch(
                [np.concatenate(chunks) for chunks in columns], _WINDOW_SCHEMA
            )

    return docs.mapInArrow(hash_batches, from_arrow_schema(_WINDOW_SCHEMA))


def _build_document_windows(
    doc: dict, word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Build the ``_WINDOW_SCHEMA`` columns for one document."""
    hashes = hash_windows(word_hashes, width).view(np.int64)
    is_needed, is_query = np.zeros((2, len(hashes)), bool)
    for start_range in doc["ranges"]:
        is_needed[start_range["first"] : start_range["stop"]] = True
        is_query[start_range["first"] : start_range["stop"]] |= start_range["is_asked"]
    starts = np.flatnonzero(is_needed)
    is_first = np.zeros(len(starts), bool)
    is_first[np.unique(hashes[starts], return_index=True)[1]] = True
    doc_ids = np.full(len(starts), doc["doc_id"])
    spans = word_spans(doc["text"])
    return (
        doc_ids,
        hashes[starts],
        starts,
        is_first,
        is_query[starts],
        spans[starts, 0],
        spans[starts + width - 1, 1],
    )


def _merge_adjacent_windows(windows: DataFrame, width: int) -> DataFrame:
    """Merge windows that are consecutive in both a document and its source into one passage.

    In highly repetitive text every window has the same source. Redundant interior passages are
    dropped: the first and last window of a run, plus one every ``width`` words, cover all of it.
    """
    position = col("at")
    by_doc = Window.partitionBy("doc_id").orderBy("at")
    is_interior = (lead(position).over(by_doc) - lag(position).over(by_doc)).eqNullSafe(
        2
    )
    by_diagonal = Window.partitionBy("doc_id", "source_id", "diagonal").orderBy("at")
    length = F.max(position) - F.min(position) + width
    return (
        windows.where(col("doc_id") > col("source_id"))
        .withColumn("is_needed", ~is_interior | (position % width == 0))
        .withColumn("diagonal", position - col("source_at"))
        .withColumn("run", position - row_number().over(by_diagonal))
        .groupBy("doc_id", "source_id", "diagonal", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min(position).alias("first_word"),
            length.alias("n_words"),
            F.min("source_at").alias("source_first_word"),
            length.alias("source_n_words"),
            lit(1.0).alias("identity"),
            F.max("is_needed").alias("is_needed"),
        )
        .where("is_needed")
        .drop("diagonal", "run", "is_needed")
    )
