"""A k^2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014) with top-k search over its rows.

The treap is a quadtree over weighted grid points. Each node stores the maximum-weight point in its
cell and passes the rest to its four children, so there is exactly one node per point. A node is
serialized as four topology bits, the point's offset within its cell, and its weight as a delta
from the parent's.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    compress_ints,
    positions_in_runs,
    run_start_mask,
    decompress_ints,
)

# Schema of a serialized treap.
STORAGE_COLUMN_TYPES = {
    "height": "int",
    "shape": "binary",
    "rows": "binary",
    "cols": "binary",
    "drops": "binary",
}

# Initial number of top ranges that a query expands per step, and the growth factor for later steps.
_FIRST_WIDTH, _WIDENING = 4, 1.25


def build(rows: np.ndarray, cols: np.ndarray, weights: np.ndarray) -> dict:
    """Build a serialized treap from one or more distinct points with weights from 0 to 2^31."""
    height = int(max(rows.max(), cols.max())).bit_length()
    morton_codes = _spread_bits(rows) << 1 | _spread_bits(cols)
    point_ids = np.argsort(morton_codes)
    morton_codes = morton_codes[point_ids]
    keys = weights[point_ids].astype(np.int64) << 32 | point_ids

    # In Z-order, the points of a cell are contiguous at every level.
    topology = []
    node_points = []
    weight_deltas = []
    masks = []
    parent_cells = np.zeros(1, np.int64)
    parent_weights = np.zeros(1, np.int64)
    for level in range(height + 1):
        cells = morton_codes >> 2 * (height - level)
        starts = np.flatnonzero(run_start_mask(cells))
        cells = cells[starts]
        max_keys = np.maximum.reduceat(keys, starts)
        parents = np.searchsorted(parent_cells, cells >> 2)
        if level:
            topology[-1][4 * parents + (cells & 3)] = True
        topology.append(np.zeros(4 * len(cells), bool))
        node_points.append(max_keys & 0xFFFFFFFF)
        weight_deltas.append(np.abs(parent_weights[parents] - (max_keys >> 32)))
        masks.append(np.full(len(cells), (1 << height - level) - 1))
        parent_cells = cells
        parent_weights = max_keys >> 32
        is_remaining = keys != np.repeat(max_keys, np.diff(starts, append=len(keys)))
        morton_codes = morton_codes[is_remaining]
        keys = keys[is_remaining]
        if not len(keys):
            break
    node_points = np.concatenate(node_points)
    masks = np.concatenate(masks)
    return {
        "height": height,
        "shape": compress_ints(np.packbits(np.concatenate(topology))),
        "rows": compress_ints(rows[node_points] & masks),
        "cols": compress_ints(cols[node_points] & masks),
        "drops": compress_ints(np.concatenate(weight_deltas)),
    }


def _spread_bits(numbers: np.ndarray) -> np.ndarray:
    """Insert a zero bit before every bit of each number, for Morton encoding."""
    values = np.arange(int(numbers.max()) + 1)
    bits = range(max(len(values).bit_length(), 1))
    return sum((values >> bit & 1) << 2 * bit for bit in bits)[numbers]


class Treap(NamedTuple):
    """Nodes in level order, each with a point and four ``children`` slots (0 means no child)."""

    height: int
    children: np.ndarray
    rows: np.ndarray
    cols: np.ndarray
    weights: np.ndarray

    @classmethod
    def open(cls, serialized: dict) -> Treap:
        columns = ("rows", "cols", "drops")
        rows, cols, weights = (
            decompress_ints(serialized[name]).astype(np.int32) for name in columns
        )
        # The n-th set topology bit represents node n and is one of its parent's four bits.
        slots = np.flatnonzero(np.unpackbits(decompress_ints(serialized["shape"])))
        children = np.zeros(4 * len(rows), np.int32)
        children[slots] = np.arange(1, len(rows))
        start, log_size = 1, serialized["height"]
        while start < len(rows):
            stop = np.searchsorted(slots, 4 * start) + 1
            log_size = log_size - 1
            parents, quadrants = np.divmod(slots[start - 1 : stop - 1], 4)
            for coords, half in ((rows, quadrants >> 1), (cols, quadrants & 1)):
                coords[start:stop] += (
                    coords[parents] >> log_size & ~1 | half
                ) << log_size
            weights[start:stop] = weights[parents] - weights[start:stop]
            start = stop
        return cls(serialized["height"], children, rows, cols, weights)


class _SearchPaths(NamedTuple):
    """Traversal state for each query row within a column range.

    A path points to the ``node`` whose cell covers the intersection of its row and the range. A
    point found on that row continues as a separate path, encoded as the bitwise complement of its
    node index.
    """

    owner: np.ndarray
    node: np.ndarray
    row: np.ndarray
    factor: np.ndarray

    def take(self, indexer: np.ndarray) -> _SearchPaths:
        return _SearchPaths(*(column[indexer] for column in self))


class _CandidateRanges(NamedTuple):
    """Ranges of ``2 ** side`` columns from ``first``, with an upper ``bound`` on query scores."""

    query: np.ndarray
    first: np.ndarray
    side: np.ndarray
    bound: np.ndarray

    def take(self, indexer: np.ndarray) -> _CandidateRanges:
        return _CandidateRanges(*(column[indexer] for column in self))


def search(
    treap: Treap,
    queries: np.ndarray,
    rows: np.ndarray,
    factors: np.ndarray,
    top_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query, column and score of every column in a query's top k, including ties.

    Query ``queries[n]`` scores a column as ``factors[n]`` times its weight in ``rows[n]``, summed
    over n. ``top_scores`` holds each query's highest scores so far in descending order and is
    updated in place. Columns that score 0 are omitted.

    All rows of a query are traversed together. The weighted sum of their cell maxima is an upper
    bound on every score in a column range, and is exact for a single column. Ranges with the
    highest bounds are split first, and those with a bound below the k-th best score are pruned.
    """
    num_queries = len(top_scores)
    paths = _SearchPaths(queries, np.zeros(len(rows), np.int32), rows, factors)
    roots = (
        np.arange(num_queries),
        np.zeros(num_queries, np.int64),
        np.full(num_queries, treap.height),
    )
    ranges = _compute_score_bounds(treap, *roots, paths)
    expansion_limit = _FIRST_WIDTH
    results = [ranges.take(np.empty(0, np.int64))]
    while len(ranges.query):
        is_single_column = ranges.side == 0
        results.append(
            ranges.take(is_single_column & _can_enter_top_k(ranges, top_scores))
        )
        _update_top_k(top_scores, results[-1].query, results[-1].bound)

        is_expandable = ~is_single_column & _can_enter_top_k(ranges, top_scores)
        frontier = np.flatnonzero(is_expandable)
        frontier = frontier[
            np.lexsort((-ranges.bound[frontier], ranges.query[frontier]))
        ]
        is_selected = np.zeros(len(is_expandable), bool)
        is_selected[
            frontier[positions_in_runs(ranges.query[frontier]) < expansion_limit]
        ] = True

        pending, pending_paths = _filter_ranges(
            ranges, paths, is_expandable & ~is_selected
        )
        subranges, paths = _halve(treap, *_filter_ranges(ranges, paths, is_selected))
        paths = _concat_columns(
            [pending_paths, paths._replace(owner=paths.owner + len(pending.query))]
        )
        ranges = _concat_columns([pending, subranges])
        expansion_limit *= _WIDENING if len(pending.query) else 1
    columns = _concat_columns(results)
    columns = columns.take(_can_enter_top_k(columns, top_scores))
    return columns.query, columns.first, columns.bound


def _can_enter_top_k(ranges: _CandidateRanges, top_scores: np.ndarray) -> np.ndarray:
    return ranges.bound >= np.maximum(top_scores[:, -1], 1)[ranges.query]


def _update_top_k(
    top_scores: np.ndarray, queries: np.ndarray, scores: np.ndarray
) -> None:
    if len(queries):
        num_queries, k = top_scores.shape
        queries = np.concatenate([np.repeat(np.arange(num_queries), k), queries])
        scores = np.concatenate([top_scores.ravel(), scores])
        starts = sizes_to_offsets(np.bincount(queries))[:-1]
        top_scores[:] = scores[np.lexsort((-scores, queries))][
            starts[:, None] + np.arange(k)
        ]


def _filter_ranges(
    ranges: _CandidateRanges, paths: _SearchPaths, mask: np.ndarray
) -> tuple[_CandidateRanges, _SearchPaths]:
    paths = paths.take(np.flatnonzero(mask[paths.owner]))
    return ranges.take(mask), paths._replace(owner=(np.cumsum(mask) - 1)[paths.owner])


def _halve(
    treap: Treap, ranges: _CandidateRanges, paths: _SearchPaths
) -> tuple[_CandidateRanges, _SearchPaths]:
    """Split each range n into ranges 2n and 2n + 1, and advance its paths by one level."""
    log_sizes = ranges.side - 1
    cell_paths, point_paths = (
        paths.take(np.flatnonzero(mask)) for mask in (paths.node >= 0, paths.node < 0)
    )
    row_matches = cell_paths.take(
        np.flatnonzero(treap.rows[cell_paths.node] == cell_paths.row)
    )
    point_paths = _concat_columns(
        [point_paths, row_matches._replace(node=~row_matches.node)]
    )
    half = treap.cols[~point_paths.node] >> log_sizes[point_paths.owner] & 1
    next_paths = [point_paths._replace(owner=2 * point_paths.owner + half)]

    left_slots = 4 * cell_paths.node + 2 * (
        cell_paths.row >> log_sizes[cell_paths.owner] & 1
    )
    for half in (0, 1):
        child_paths = cell_paths._replace(
            owner=2 * cell_paths.owner + half, node=treap.children[left_slots + half]
        )
        next_paths.append(child_paths.take(np.flatnonzero(child_paths.node)))
    paths = _concat_columns(next_paths)
    starts = np.column_stack([ranges.first, ranges.first + (1 << log_sizes)]).ravel()
    return (
        _compute_score_bounds(
            treap, ranges.query.repeat(2), starts, log_sizes.repeat(2), paths
        ),
        paths,
    )


def _compute_score_bounds(
    treap: Treap,
    queries: np.ndarray,
    starts: np.ndarray,
    log_sizes: np.ndarray,
    paths: _SearchPaths,
) -> _CandidateRanges:
    bounds = np.zeros(len(queries), np.int64)
    nodes = np.maximum(paths.node, ~paths.node)
    np.add.at(bounds, paths.owner, paths.factor * treap.weights[nodes])
    return _CandidateRanges(queries, starts, log_sizes, bounds)


def _concat_columns[Columns: (_SearchPaths, _CandidateRanges)](
    parts: list[Columns],
) -> Columns:
    return type(parts[0])(*map(np.concatenate, zip(*parts, strict=True)))
