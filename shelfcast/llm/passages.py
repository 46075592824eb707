"""Detect exact and near-duplicate passages across documents using seed-chain-align."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import iter_text_blocks, word_spans, iter_word_hashes
from shelfcast.llm.chaining import (
    Alignment,
    SeedRun,
    extract_best_chains,
    find_valid_alignments,
    find_diagonal_runs,
)
from shelfcast.llm.expressions import (
    select_id_and_text,
    replace_spans,
    unique_column_name,
)
from shelfcast.llm.hidden_passages import find_missed_passages, find_fallback_sources
from shelfcast.llm.screening import filter_candidate_runs
from shelfcast.llm.seed_search import searched_alignments
from shelfcast.llm.seeds import MatchConfig, find_shared_seeds, extract_seeds
from shelfcast.llm.short_seeds import SHARED_RUNS_SCHEMA, find_short_seed_runs
from shelfcast.llm.skew import filter_by_ids, get_shuffle_partitions
from shelfcast.llm.stretches import with_source_excerpts
from shelfcast.llm.workspace import Workspace
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import stage

_Aligner = Callable[[list, list, list[SeedRun], MatchConfig], Iterator[Alignment]]
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "first_word": pa.int32(),
        "n_words": pa.int32(),
        "source_id": pa.int64(),
        "source_first_word": pa.int32(),
        "source_n_words": pa.int32(),
        "identity": pa.float64(),
    }
)


def find_repeated_passages(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id.

    ``start`` and ``end`` are zero-based code point offsets, end exclusive. ``first_word`` and
    ``n_words`` give the same range in words, and the ``source_`` columns give the range it
    duplicates. Passages may overlap. If several sources match, the earliest is reported.

    Words are split on ASCII whitespace, with A to Z lowercased. Null, blank and short texts, rows
    with a null id, and repeats within one document produce no passages. Duplicate rows count once.
    Ids with conflicting texts are excluded because their passage offsets would be ambiguous. Empty
    input gives empty output. Task memory grows with the longest text.

    Each seed is matched only with its first occurrence in the corpus, so the number of chains is
    linear rather than quadratic in the number of copies, and the first copy has none. Where seeds
    match scattered quotations instead of the source, an exact check follows. For exact duplicates
    of at least ``min_words``, only fragments shorter than the seed ``window`` can go undetected.

    Edits can break all of these seeds, so unmatched text is reseeded at every word, with seeds short
    enough that several survive in each passage. A single one that matches the source is enough. Long
    seeds in unmatched text are also matched with the nearest earlier documents that contain them. An
    edited passage is thus missed only if all its seeds first occur elsewhere and each surviving long
    seed is also quoted more than once between the source and the copy.
    """
    texts = _drop_conflicting_ids(select_id_and_text(docs).dropna())
    with Workspace(docs.sparkSession) as workspace:
        matches = find_shared_seeds(workspace, extract_seeds(texts, matching))
        chains = workspace.hold(_chain_matches(matches, matching), "chains")
        candidates = with_source_excerpts(chains, texts, matching.margin)
        aligned = workspace.keep(
            _align_passages(candidates, matching, _align_seed_chain), "passages"
        )
        passages = aligned.unionByName(
            find_missed_passages(workspace, texts, matches, aligned, matching)
        )
        fallback_sources = workspace.keep(
            find_fallback_sources(matches, passages, matching), "holders"
        )
    with Workspace(docs.sparkSession) as workspace:
        runs = workspace.hold(
            find_short_seed_runs(texts, passages, fallback_sources, matching), "runs"
        )
        runs = workspace.hold(
            filter_candidate_runs(workspace, runs, texts, matching), "runs"
        )
        candidates = with_source_excerpts(runs, texts, matching.search_words)
        near_duplicates = workspace.keep(
            _align_passages(candidates, matching, searched_alignments), "passages"
        )
        return passages.unionByName(near_duplicates)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text``, preserving all rows, other columns and null texts."""
    spans_col = unique_column_name(docs, "cuts")
    by_doc = passages.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias(spans_col)
    )
    span_lookup = broadcast_if_small(by_doc, passages.count()).alias("listed")
    joined = docs.alias("docs").join(
        span_lookup, col("docs.doc_id") == col("listed.doc_id"), "left"
    )
    valid_spans = F.filter(spans_col, lambda span: span["end"] <= octet_length("text"))
    text = replace_spans(col("text"), valid_spans, lambda _: lit(""))
    return joined.select("docs.*", spans_col).withColumn("text", text).drop(spans_col)


def _drop_conflicting_ids(texts: DataFrame) -> DataFrame:
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    if duplicate_ids.isEmpty():
        return texts
    digests = (
        filter_by_ids(texts, duplicate_ids)
        .select("doc_id", xxhash64("text"))
        .distinct()
    )
    conflicting_ids = stage(
        digests.groupBy("doc_id").count().where("count > 1"), "ambiguous"
    )
    return filter_by_ids(texts, conflicting_ids, "left_anti")


def _chain_matches(matches: DataFrame, matching: MatchConfig) -> DataFrame:
    # A document has at most two matches per word, which bounds the size of the collected lists.
    pairs = (
        matches.where(col("doc_id") > col("source_id"))
        .repartition(get_shuffle_partitions(matches), "doc_id")
        .groupBy("doc_id", "source_id")
        .agg(collect_list(struct("at", "source_at")).alias("matches"))
        .where(array_max("matches.at") - array_min("matches.at") >= matching.min_reach)
    )

    def build_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_iter_chain_rows(batch, matching)), SHARED_RUNS_SCHEMA
            )

    return pairs.mapInArrow(build_chains, from_arrow_schema(SHARED_RUNS_SCHEMA))


def _iter_chain_rows(pairs: pa.RecordBatch, matching: MatchConfig) -> Iterator[dict]:
    match_lists = pairs["matches"]
    positions, source_positions = (
        match_lists.values.field(name).to_numpy() for name in ("at", "source_at")
    )
    id_pairs = pairs.select(["doc_id", "source_id"]).to_pylist()
    for pair, (start, stop) in zip(
        id_pairs, pairwise(match_lists.offsets.to_pylist()), strict=True
    ):
        matches = zip(
            positions[start:stop].tolist(),
            source_positions[start:stop].tolist(),
            strict=True,
        )
        for runs in extract_best_chains(
            find_diagonal_runs(matches, matching.window), matching.seed_words
        ):
            if runs[-1].at + runs[-1].reach - runs[0].at >= matching.min_reach:
                yield pair | {"runs": [tuple(run) for run in runs]}


def _align_seed_chain(
    words: list, source: list, chain: list[SeedRun], matching: MatchConfig
) -> Iterator[Alignment]:
    return find_valid_alignments(
        words, source, chain, matching.min_words, matching.min_identity
    )


def _align_passages(
    candidates: DataFrame, matching: MatchConfig, aligner: _Aligner
) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            rows = list(_iter_passage_rows(block, matching, aligner))
            yield pa.RecordBatch.from_pylist(rows, _PASSAGE_SCHEMA)

    return candidates.mapInArrow(align, from_arrow_schema(_PASSAGE_SCHEMA))


def _iter_passage_rows(
    block: pa.RecordBatch, matching: MatchConfig, aligner: _Aligner
) -> Iterator[dict]:
    excerpts = iter_word_hashes(block["chains"].flatten().field("stretch"))
    for doc, hashes in zip(
        block.to_pylist(), iter_word_hashes(block["text"]), strict=True
    ):
        words, passages = hashes.tolist(), set()
        for chain in doc["chains"]:
            source, offset = next(excerpts).tolist(), chain["offset"]
            runs = [
                SeedRun(**run | {"source_at": run["source_at"] - offset})
                for run in chain["runs"]
            ]
            for alignment in aligner(words, source, runs, matching):
                source_range = (
                    alignment.source_start + offset,
                    alignment.source_end + offset,
                )
                passages.add(
                    (
                        *alignment[:2],
                        chain["source_id"],
                        *source_range,
                        alignment.identity,
                    )
                )

        spans = word_spans(doc["text"] if passages else "")
        earliest_by_range = {
            passage[:2]: passage for passage in sorted(passages, reverse=True)
        }
        for start, end, source_id, source_start, source_end, identity in sorted(
            earliest_by_range.values()
        ):
            yield {
                "doc_id": doc["doc_id"],
                "start": spans[start, 0],
                "end": spans[end - 1, 1],
                "first_word": start,
                "n_words": end - start,
                "source_id": source_id,
                "source_first_word": source_start,
                "source_n_words": source_end - source_start,
                "identity": identity,
            }
