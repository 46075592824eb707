"""Vectorized prefilter for short seeds that match only by chance.

Nearly all short-seed matches are false positives. They are tested on sketches with one byte per
word. Equal words hash to equal bytes, so aligning sketches never takes more edits than aligning the
words, and a seed inside a passage is never rejected. Only the remaining candidates have their texts
shuffled and are aligned individually.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    distinct,
    release_memory,
    mix_hashes,
    concat_ranges,
    iter_text_blocks,
)
from shelfcast.llm.seeds import ROUNDING_TOLERANCE, MatchConfig
from shelfcast.llm.short_seeds import SHARED_RUNS_SCHEMA
from shelfcast.llm.stretches import with_source_excerpts
from shelfcast.llm.workspace import Workspace

# Each byte's contribution to its word's hash. Only whitespace maps to 0.
_BYTE_HASHES = (mix_hashes(np.arange(256, dtype=np.uint64)) % 255 + 1).tolist()
_BYTE_HASH_TABLE = bytes(
    0 if bytes([b]).isspace() else _BYTE_HASHES[b] for b in bytes(range(256)).lower()
)
# Seeds per batch, and the interval in words at which seeds over the edit limit are pruned.
_AT_ONCE, _WORDS_PER_LOOK = 4_096, 8


def filter_candidate_runs(
    work: Workspace, runs: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Keep the rows of ``runs`` with at least one run that could be part of a passage."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_filter_candidate_chains(batch, config) for batch in batches)
        release_memory()

    sketches = work.hold(
        texts.mapInArrow(_build_sketches, "doc_id long, text binary"), "sketches"
    )
    runs_with_excerpts = with_source_excerpts(runs, sketches, config.search_words)
    return runs_with_excerpts.mapInArrow(
        filter_batches, from_arrow_schema(SHARED_RUNS_SCHEMA)
    )


def _build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, bounds = flatten_bytes(block["text"])
        byte_hashes = np.frombuffer(
            data.tobytes().translate(_BYTE_HASH_TABLE) + b"\0", np.uint8
        )
        can_start_word = np.roll(byte_hashes == 0, 1)
        can_start_word[bounds] = True
        starts = np.flatnonzero(can_start_word & (byte_hashes > 0))
        word_hashes = np.add.reduceat(byte_hashes, starts, dtype=np.uint8)
        sketches = to_binary_array(np.searchsorted(starts, bounds), word_hashes)
        yield pa.record_batch({"doc_id": block["doc_id"], "text": sketches})


def _filter_candidate_chains(
    docs: pa.RecordBatch, config: MatchConfig
) -> pa.RecordBatch:
    chains = docs["chains"].flatten()
    doc_idx = docs["chains"].value_parent_indices().to_numpy()
    runs = chains.field("runs").flatten()
    chain_idx = chains.field("runs").value_parent_indices()
    chain_idx = chain_idx.to_numpy()
    radius = config.search_words + config.search_edits
    doc_windows, text_starts = _context_windows(docs["text"], radius, 0)
    source_windows, excerpt_starts = _context_windows(
        chains.field("stretch"), radius, 1
    )
    doc_pos = text_starts[doc_idx][chain_idx] + runs.field("at").to_numpy()
    source_starts = excerpt_starts - chains.field("offset").to_numpy()
    source_pos = source_starts[chain_idx] + runs.field("source_at").to_numpy()

    is_candidate = np.zeros(len(doc_pos), bool)
    for chunk in (
        slice(start, start + _AT_ONCE) for start in range(0, len(doc_pos), _AT_ONCE)
    ):
        is_candidate[chunk] = is_candidate_passage(
            doc_windows[doc_pos[chunk]], source_windows[source_pos[chunk]], config
        )
    candidate_idx = distinct(chain_idx[is_candidate])
    columns = [chains.field(name).take(candidate_idx) for name in ("source_id", "runs")]
    return pa.record_batch(
        [docs["doc_id"].take(doc_idx[candidate_idx]), *columns],
        SHARED_RUNS_SCHEMA.names,
    )


def _context_windows(
    sketches: pa.Array, radius: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``radius`` words on either side of each word, and each sketch's first row index."""
    data, bounds = flatten_bytes(sketches)
    starts = bounds[:-1] + radius * np.arange(len(sketches))
    padded = np.full(len(data) + radius * (len(sketches) + 2), pad_value, np.uint8)
    padded[concat_ranges(starts + radius, np.diff(bounds))] = data
    return sliding_window_view(padded, 2 * radius), starts


def is_candidate_passage(
    doc_windows: np.ndarray, source_windows: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Check, for each pair of rows, whether an alignment through their centres could be a passage.

    With n document words and e edits, the longer text has at most n + e words. A passage therefore
    needs ``n * (1 - identity) >= e * identity``, to which each direction contributes independently.
    """
    midpoint = doc_windows.shape[1] // 2
    word_counts = np.arange(config.search_words + 1)[:, None]
    edit_budget = (
        word_counts * (1 / config.min_identity - 1) + ROUNDING_TOLERANCE
    ).astype(np.float32)
    backward, forward = (
        edit_budget
        - _min_edit_distances(
            doc_windows[:, side].T.copy(), source_windows[:, side].T.copy(), config
        )
        for side in (slice(midpoint - 1, None, -1), slice(midpoint, None))
    )
    for length in reversed(range(config.search_words)):
        np.maximum(forward[length], forward[length + 1], out=forward[length])
    return (
        backward + forward[np.maximum(config.min_words - word_counts[:, 0], 0)] > -1e-3
    ).any(axis=0)


def _min_edit_distances(
    doc_words: np.ndarray, source_words: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Return the minimum edits of an extension ending in a match, per prefix length and column.

    Computes a banded edit distance matrix row by row, covering only the diagonals reachable within
    the edit limit. Entries that exceed the limit are infinite.
    """
    max_edits = config.search_edits
    n_pairs = doc_words.shape[1]
    dtype = np.min_scalar_type(config.search_words + 3 * (max_edits + 1))
    distances = np.full((config.search_words + 1, n_pairs), np.inf, np.float32)
    distances[0], active = 0, np.arange(n_pairs)
    source_words = np.concatenate(
        [np.zeros((max_edits, n_pairs), np.uint8), source_words]
    )
    row = np.array([max_edits + 1] * max_edits + [*range(max_edits + 1)], dtype)[
        :, None
    ].repeat(n_pairs, axis=1)
    for pos in range(config.search_words):
        mismatches = (source_words[pos : pos + len(row)] != doc_words[pos]).view(
            np.uint8
        )
        match_costs = (row + mismatches * dtype.type(max_edits + 1)).min(axis=0)
        distances[pos + 1, active] = np.where(
            match_costs <= max_edits, match_costs, np.float32(np.inf)
        )
        prev_row, row = row, row + mismatches
        np.minimum(row[:-1], prev_row[1:] + 1, out=row[:-1])
        for gap in (1 << power for power in range(max_edits.bit_length())):
            np.minimum(row[gap:], row[:-gap] + gap, out=row[gap:])
        if pos >= max_edits and pos % _WORDS_PER_LOOK == 0:
            viable_idx = np.flatnonzero(row.min(axis=0) <= max_edits)
            active, row, doc_words, source_words = (
                arr.take(viable_idx, -1)
                for arr in (active, row, doc_words, source_words)
            )
            if not len(viable_idx):
                break
    return distances
