"""Collinear chaining of seed matches between two texts, and alignment of the chains."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

# Chaining penalty per word skipped in either text. Each word covered by a seed scores 1.
GAP_COST = 0.05
# Alignment penalty per edit. Each aligned word scores 1.
EDIT_COST = 3
# X-drop threshold: an alignment ends when its score falls this far below its best.
SCORE_DROP = 24


class SeedRun(NamedTuple):
    """Seeds on one diagonal, starting at word ``at`` in the text and ``source_at`` in the source.

    The last seed starts ``reach`` words after the first.
    """

    at: int
    source_at: int
    reach: int


class Alignment(NamedTuple):
    """Two aligned word ranges (end-exclusive) and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MaxFenwickTree:
    """Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, floor: tuple) -> None:
        self._tree = [floor] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def below(self, index: int) -> tuple:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index &= index - 1
        return best


def find_diagonal_runs(
    matches: Sequence[tuple[int, int]], max_step: int
) -> list[SeedRun]:
    """Merge nearby ``(pos, source_pos)`` matches on the same diagonal into runs."""
    runs, last_run_by_diagonal = [], {}
    for pos, source_pos in sorted(matches):
        run = last_run_by_diagonal.get(pos - source_pos)
        if run and pos - run[0] - run[2] <= max_step:
            run[2] = pos - run[0]
        else:
            runs.append([pos, source_pos, 0])
            last_run_by_diagonal[pos - source_pos] = runs[-1]
    return [SeedRun(*run) for run in runs]


def score_chains(
    runs: Sequence[SeedRun], seed_words: int
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each run, and the predecessor's index (or -1).

    Runs must be sorted by ``at``. A run may follow another whose last seed starts earlier in both
    texts. The gap cost separates into one term per run, so the best predecessor is a prefix maximum
    over the source positions of the runs that have already ended.
    """
    source_ends = sorted({run.source_at + run.reach for run in runs})
    tree = MaxFenwickTree(len(source_ends), floor=(float("-inf"), -1))
    pending = sorted((run.at + run.reach, index) for index, run in enumerate(runs))[
        ::-1
    ]
    scores, predecessors = [], []
    for run in runs:
        while pending[-1][0] < run.at:
            end, index = pending.pop()
            source_end = runs[index].source_at + runs[index].reach
            value = scores[index] + GAP_COST * (end + source_end)
            tree.store(bisect_left(source_ends, source_end), (value, index))
        value, index = tree.below(bisect_left(source_ends, run.source_at))
        gain = value - GAP_COST * (run.at + run.source_at)
        scores.append(run.reach + seed_words + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def extract_best_chains(
    runs: Sequence[SeedRun], seed_words: int
) -> Iterator[list[SeedRun]]:
    """Yield chains by descending score, truncating each where it reaches an already used run."""
    scores, predecessors = score_chains(runs, seed_words)
    visited = {-1}
    for index in sorted(range(len(runs)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_valid_alignments(
    words: list,
    source: list,
    chain: Sequence[SeedRun],
    min_words: int,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield the chain's alignments that satisfy ``min_words`` and ``min_identity``.

    An alignment with too many edits is split at its widest gap, since part of it may still qualify.
    """
    pending = [chain]
    while pending:
        chain = pending.pop()
        for alignment in align_chain(words, source, chain):
            if alignment.end - alignment.start < min_words:
                continue
            if alignment.identity >= min_identity:
                yield alignment
                continue
            runs = [run for run in chain if alignment.start <= run.at < alignment.end]
            if gaps := [_gap_length(left, right) for left, right in pairwise(runs)]:
                # Break ties toward the middle so that evenly spaced chains stay cheap to split.
                widest = max(
                    range(len(gaps)), key=lambda i: (gaps[i], -abs(2 * i - len(gaps)))
                )
                pending += [runs[: widest + 1], runs[widest + 1 :]]


def _gap_length(left: SeedRun, right: SeedRun) -> int:
    return max(right.at - left.at, right.source_at - left.source_at) - left.reach


def align_chain(
    words: list, source: list, chain: Sequence[SeedRun]
) -> Iterator[Alignment]:
    """Align the words between a chain's seeds and extend both ends to maximize the score.

    The chain is split at any gap with too many edits, which keeps unrelated words out of the match.
    """
    anchors = [
        (run.at + step, run.source_at + step)
        for run in chain
        for step in (0, run.reach)
    ]
    first, edits = anchors[0], 0
    for index, (left, right) in enumerate(pairwise(anchors)):
        query, ref = words[left[0] : right[0]], source[left[1] : right[1]]
        if query == ref:
            continue
        is_run = index % 2 == 0
        cost = (
            sum(a != b for a, b in zip(query, ref))
            if is_run
            else edit_distance(query, ref)
        )
        if min(len(query), len(ref)) - EDIT_COST * cost < -SCORE_DROP:
            yield _extend_alignment(words, source, first, left, edits)
            first, edits = right, 0
        else:
            edits += cost
    yield _extend_alignment(words, source, first, anchors[-1], edits)


def edit_distance(query: Sequence, ref: Sequence) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999)."""
    for _ in ("start", "end"):
        mismatches = (i for i, (a, b) in enumerate(zip(query, ref)) if a != b)
        prefix_length = next(mismatches, min(len(query), len(ref)))
        query, ref = query[prefix_length:][::-1], ref[prefix_length:][::-1]
    match_masks = {}
    for pos, word in enumerate(query):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    mask = (1 << len(query)) - 1
    v_plus, v_minus = mask, 0
    for word in ref:
        equal = match_masks.get(word, 0) | v_minus
        diag_zero = (((equal & v_plus) + v_plus) ^ v_plus) | equal
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & mask
        v_minus = h_plus & diag_zero & mask
    return len(ref) + v_plus.bit_count() - v_minus.bit_count()


def _extend_alignment(
    words: list, source: list, first: tuple, last: tuple, edits: int
) -> Alignment:
    left, source_left, left_edits = _extend_one_direction(
        words, source, first[0] - 1, first[1] - 1, -1
    )
    right, source_right, right_edits = _extend_one_direction(words, source, *last, 1)
    return Alignment(
        first[0] - left,
        last[0] + right,
        first[1] - source_left,
        last[1] + source_right,
        left_edits + edits + right_edits,
    )


def _extend_one_direction(
    words: list, source: list, pos: int, source_pos: int, step: int
) -> tuple[int, int, int]:
    """Return the best extension in one direction as (text length, source length, edit count).

    For each edit count, ``front`` holds the furthest offset reached on every diagonal starting at
    ``min_diag``, or -2 where X-drop pruned the diagonal. This loop dominates alignment time, so
    ``min`` and ``max`` are inlined as conditional expressions.
    """
    max_len, source_max_len = (
        (len(words) - pos, len(source) - source_pos)
        if step > 0
        else (pos + 1, source_pos + 1)
    )
    best_score = 0
    best = (0, 0, 0)
    front = [-2, -1, -2]
    min_diag = -1
    edits = 0
    while True:
        next_front = []
        first_diag = None
        cost = EDIT_COST * edits
        for diag, offset, same, upper in zip(
            count(min_diag + 1), front, front[1:], front[2:]
        ):
            offset = same + 1 if same >= offset else offset
            offset = upper + 1 if upper >= offset else offset
            limit = (
                max_len if max_len < source_max_len - diag else source_max_len - diag
            )
            if not 0 <= offset <= limit:
                continue
            shifted = source_pos + step * diag
            while (
                offset < limit
                and words[pos + step * offset] == source[shifted + step * offset]
            ):
                offset += 1
            score = (offset + diag if diag < 0 else offset) - cost
            if score > best_score:
                best_score = score
                best = (offset, offset + diag, edits)
            if score > best_score - SCORE_DROP:
                if first_diag is None:
                    first_diag = diag
                while first_diag + len(next_front) < diag:
                    next_front.append(-2)
                next_front.append(offset)
        edits += 1
        if (
            not next_front
            or min(max_len, source_max_len) - EDIT_COST * edits <= best_score
        ):
            return best
        front = [-2, -2, *next_front, -2, -2]
        min_diag = first_diag - 2
