"""Extract seeds (word n-gram fingerprints) and find their first occurrences in the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, when

from shelfcast.llm.arrays import (
    extend_hash,
    hash_words,
    positions_in_runs,
    run_start_mask,
    mix_hashes,
    sliding_minima,
    concat_ranges,
    iter_text_blocks,
    hash_windows,
)
from shelfcast.llm.skew import skew_aware_join
from shelfcast.llm.workspace import Workspace

# Floating-point tolerance for comparing a fraction of the words with an integer count.
ROUNDING_TOLERANCE = 1e-6
# Text per batch, chosen so that the working arrays fit in the CPU cache.
SEED_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings: a passage needs at least ``min_words`` words, ``min_identity`` unedited.

    A seed is the n-gram of ``seed_words`` words with the smallest hash among ``window`` consecutive
    n-grams. Identical spans of ``seed_words + window - 1`` words therefore always share a seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 12

    @property
    def shortest_source(self) -> int:
        """Minimum length, in words, of a source span that a passage can match."""
        return math.ceil(self.min_words * self.min_identity - ROUNDING_TOLERANCE)

    @property
    def min_reach(self) -> int:
        """Minimum chain span; short seeds handle the rest. Unedited passages span twice this."""
        return max(self.min_words - self.seed_words - 2 * (self.window - 1), 0) // 2

    @property
    def margin(self) -> int:
        """Maximum number of words a chain can be extended beyond its outermost seeds."""
        return 4 * (self.seed_words + self.window)

    @property
    def short_seed_words(self) -> int:
        """Number of consecutive unedited words in every passage, regardless of edit positions."""
        max_exact_runs = self.min_words * (1 - self.min_identity) + 1
        longest_run = math.ceil(
            self.min_words * self.min_identity / max_exact_runs - ROUNDING_TOLERANCE
        )
        return max(min(longest_run, self.seed_words), 1)

    @property
    def search_words(self) -> int:
        """Maximum alignment length, in words, searched exhaustively around a short seed."""
        return 2 * self.min_words

    @property
    def search_edits(self) -> int:
        """Maximum number of edits in a passage of ``search_words`` words."""
        return int(self.search_words * (1 - self.min_identity) + ROUNDING_TOLERANCE)


def extract_seeds(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each text's seeds with their word offset ``at`` and a per-text first-occurrence flag."""

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, SEED_BATCH_SIZE):
            doc_idx, seeds, offsets, is_first = select_seeds(
                *hash_words(block["text"]), config
            )
            columns = {
                "doc_id": block["doc_id"].take(doc_idx),
                "seed": seeds.view(np.int64),
            }
            yield pa.record_batch(
                columns | {"at": offsets.astype(np.int32), "is_first": is_first}
            )

    return texts.mapInArrow(
        extract_from_batches, "doc_id long, seed long, at int, is_first boolean"
    )


def select_seeds(
    words: np.ndarray, bounds: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, ...]:
    """Select seeds from a batch of texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    Returns each seed's text index, hash, word offset and per-text first-occurrence flag.

    A seed that repeats within a text is also emitted rehashed with its occurrence index. This lets
    periodic passages align, as their seeds would otherwise all match the same position.
    """
    min_length = max(config.shortest_source, config.seed_words)
    window = min(config.window, min_length - config.seed_words + 1)
    sizes = np.diff(bounds)
    hashes = hash_windows(words, config.seed_words)
    position_bits = len(words).bit_length()
    # Order by the upper 32 bits of the hash, breaking ties by earliest position.
    keys = hashes >> 32 << position_bits | np.arange(len(hashes), dtype=np.uint64)
    counts = np.where(sizes >= min_length, sizes - config.seed_words - window + 2, 0)
    minimizers = sliding_minima(keys, window)[concat_ranges(bounds[:-1], counts)]
    positions = (
        minimizers[run_start_mask(minimizers)].view(np.int64) & (1 << position_bits) - 1
    )
    doc_idx = np.searchsorted(bounds, positions, "right") - 1
    seeds = hashes[positions]
    offsets = positions - bounds[doc_idx]

    # A run of one repeated word selects every position; keep only one per window, plus the last.
    doc_seed_keys = extend_hash(seeds, doc_idx.view(np.uint64))
    run_offsets = np.minimum(
        positions_in_runs(doc_seed_keys),
        positions_in_runs(positions - np.arange(len(positions))),
    )
    selected = np.flatnonzero(
        np.roll(run_start_mask(doc_seed_keys), -1) | (run_offsets % window == 0)
    )
    selected = selected[np.argsort(doc_seed_keys[selected], kind="stable")]
    occurrence = np.full(len(positions), -1)
    occurrence[selected] = positions_in_runs(doc_seed_keys[selected])

    selected = np.flatnonzero(occurrence >= 0)
    repeats = np.flatnonzero(occurrence > 0)
    repeat_hashes = mix_hashes(
        extend_hash(seeds[repeats], occurrence[repeats].view(np.uint64))
    )
    output_idx = np.append(selected, repeats)
    is_first = np.append(occurrence[selected] == 0, occurrence[repeats] > 0)
    return (
        doc_idx[output_idx],
        np.append(seeds[selected], repeat_hashes),
        offsets[output_idx],
        is_first,
    )


def find_shared_seeds(
    work: Workspace, seeds: DataFrame, asks: Column | None = None
) -> DataFrame:
    """Return seeds shared by multiple documents, with their first occurrence and ``count``.

    Rows that fail the optional ``asks`` predicate are only used as first occurrences.
    """
    asks = lit(True) if asks is None else asks
    with Workspace(seeds.sparkSession) as scratch:
        seeds = scratch.hold(seeds, "seeds")
        first_occurrences = scratch.hold(_first_occurrences(seeds, asks), "origins")
        return work.hold(
            skew_aware_join(seeds.filter(asks), first_occurrences, "seed"), "matches"
        )


def _first_occurrences(seeds: DataFrame, asks: Column) -> DataFrame:
    summary = seeds.groupBy("seed").agg(
        F.min("doc_id").alias("source_id"),
        min_by("at", when(col("is_first"), col("doc_id"))).alias("source_at"),
        F.max(when(asks, col("doc_id"))).alias("last"),
        count_if(asks).alias("count"),
    )
    return summary.filter(col("source_id") < col("last")).drop("last")
