"""Seed-and-extend alignment for short seeds, including passages that barely meet the thresholds.

A chain's best-scoring alignment can fail the length or identity threshold even though another
alignment through the same seeds passes. All endpoints are therefore tried around uncovered seeds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from shelfcast.llm.chaining import (
    EDIT_COST,
    Alignment,
    SeedRun,
    extract_best_chains,
    find_valid_alignments,
)
from shelfcast.llm.seeds import ROUNDING_TOLERANCE, MatchConfig


def searched_alignments(
    words: list, source: list, runs: Sequence[SeedRun], matching: MatchConfig
) -> Iterator[Alignment]:
    """Yield passage alignments through runs of matching words. The runs need not be collinear."""
    thresholds = (matching.min_words, matching.min_identity)
    source_vocab, covered = set(source), set()

    def has_uncovered_words(run: SeedRun) -> bool:
        return not covered.issuperset(
            range(run.at, run.at + run.reach + matching.short_seed_words)
        )

    def is_candidate(run: SeedRun) -> bool:
        start = max(run.at - matching.search_words, 0)
        context = words[start : run.at + run.reach + matching.search_words]
        return _has_enough_known_words(source_vocab, context, matching)

    def align_chain(chain: list[SeedRun]) -> Iterator[Alignment]:
        if any(map(is_candidate, filter(has_uncovered_words, chain))):
            yield from find_valid_alignments(words, source, chain, *thresholds)
            for run in filter(is_candidate, filter(has_uncovered_words, chain)):
                yield from _best_passage(words, source, run, matching)

    if not any(map(is_candidate, runs)):
        return
    for chain in extract_best_chains(sorted(runs), matching.short_seed_words):
        for alignment in align_chain(chain):
            covered.update(range(alignment.start, alignment.end))
            yield alignment


def _has_enough_known_words(vocab: set, words: list, matching: MatchConfig) -> bool:
    """Check whether any passage-length range has at least ``min_identity`` of its words in ``vocab``."""
    in_vocab = np.frombuffer(bytes([0, *map(vocab.__contains__, words)]), np.uint8)
    prefix_sums = (in_vocab - matching.min_identity).cumsum()
    running_min = np.minimum.accumulate(prefix_sums[: -matching.min_words])
    return bool(
        (prefix_sums[matching.min_words :] - running_min > -ROUNDING_TOLERANCE).any()
    )


def _best_passage(
    words: list, source: list, run: SeedRun, matching: MatchConfig
) -> Iterator[Alignment]:
    """Yield the best-scoring passage through ``run`` that starts and ends on a match, if any."""
    backward = _find_extensions(
        words, source, run.at - 1, run.source_at - 1, -1, matching.search_edits
    )
    forward = _find_extensions(
        words, source, run.at, run.source_at, 1, matching.search_edits
    )
    doc_lengths, source_lengths, edits = backward[:, :, None] + forward[:, None, :]
    identity = 1 - edits / np.maximum(doc_lengths, source_lengths).clip(1)
    is_passage = (doc_lengths >= matching.min_words) & (
        identity >= matching.min_identity
    )
    if is_passage.any():
        scores = np.where(
            is_passage,
            np.minimum(doc_lengths, source_lengths) - EDIT_COST * edits,
            -np.inf,
        )
        best = np.unravel_index(scores.argmax(), scores.shape)
        start, source_start = run[:2] - backward[:2, best[0]]
        end, source_end = run[:2] + forward[:2, best[1]]
        yield Alignment(*map(int, (start, end, source_start, source_end, edits[best])))


def _find_extensions(
    words: list, source: list, doc_pos: int, source_pos: int, step: int, max_edits: int
) -> np.ndarray:
    """Return extensions ending in a match as three rows: document length, source length and edits.

    Only the longest extension is returned for each diagonal and edit count.
    """
    doc_limit, source_limit = (
        (len(words) - doc_pos, len(source) - source_pos)
        if step > 0
        else (doc_pos + 1, source_pos + 1)
    )
    extensions = [(0, 0, 0)]
    frontier = [-2] * (2 * max_edits + 3)
    frontier[0] = -1
    for edits in range(max_edits + 1):
        previous = frontier.copy()
        for diagonal in range(-min(edits, doc_limit), min(edits, source_limit) + 1):
            limit = (
                doc_limit
                if doc_limit < source_limit - diagonal
                else source_limit - diagonal
            )
            prev_length = previous[diagonal]
            lower = previous[diagonal - 1]
            upper = previous[diagonal + 1]
            length = (prev_length if prev_length > upper else upper) + 1
            source_offset = source_pos + step * diagonal
            length = lower if lower > length else length
            while (
                length < limit
                and words[doc_pos + step * length]
                == source[source_offset + step * length]
            ):
                length += 1
            frontier[diagonal] = length = limit if limit < length else length
            while length > prev_length and length > 0 and length > -diagonal:
                length -= 1
                if (
                    words[doc_pos + step * length]
                    == source[source_offset + step * length]
                ):
                    extensions.append((length + 1, length + 1 + diagonal, edits))
                    break
    return np.array(extensions).T
