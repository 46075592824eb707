"""Histogram-based regression trees, with Spark aggregating the histograms over stored parts.

Each pass scans the parts and shuffles only counts and sums per node, feature and bin. Nothing is
cached or written per tree, so disk usage does not depend on the number of trees.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sqrt

from shelfcast.model.draws import (
    ForestSampler,
    SingleTreeSampler,
    partition_rng_states,
    bernoulli_sample,
    sample_feature_subsets,
    tree_split_order,
)
from shelfcast.model.parts import (
    PARTITION_SHIFT,
    PARTS_SCHEMA,
    EncodedColumn,
    Part,
    map_parts,
)
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.settings import Boosting

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quantization steps per label unit. Sums of squares stay exact up to 2^33 (billions of rows).
_GRID_SIZE = 1024
# Maximum number of candidate bins per pass, regardless of how many trees are grown together.
_MAX_BINS_PER_PASS = 1 << 20
# Rows sampled for quantile thresholds. The square of the bin count is used if that is larger.
_THRESHOLD_SAMPLE_ROWS = 10_000
_MOMENTS = ("rows", "total", "squares")


class Split(NamedTuple):
    """A split rule: values at or below a threshold, or in a set of categories, go left."""

    slot: int
    left: float | tuple[int, ...]

    def is_left(self, column: EncodedColumn) -> np.ndarray:
        values, codes = column
        if isinstance(self.left, tuple):
            return np.isin(values, self.left).take(codes)
        return codes < int(np.searchsorted(values, self.left, "right"))

    def sides(self, part: Part, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_left = self.is_left(part.slots[self.slot].at(rows))
        return rows.compress(is_left), rows.compress(~is_left)


@dataclass(eq=False)
class Node:
    """A tree node. ``moments`` holds its row count, label sum and sum of squared labels."""

    moments: np.ndarray | None = None
    split: Split | None = None
    gain: float = 0.0
    children: tuple[Node, ...] = ()

    @property
    def mean(self) -> float:
        return float(self.moments[1] / self.moments[0])

    @property
    def variance(self) -> float:
        return float(_variance(self.moments))

    def leaves(
        self, get_column: Callable[[int], EncodedColumn]
    ) -> tuple[list[float], np.ndarray]:
        """Return the leaf means of this subtree and the leaf index of each row.

        Vectorized arithmetic on small integer codes is faster than partitioning rows at each split.
        """
        if not self.children:
            return [self.mean], np.zeros(1, np.uint8)
        (left_means, left_idx), (right_means, right_idx) = (
            child.leaves(get_column) for child in self.children
        )
        is_left = self.split.is_left(get_column(self.split.slot))
        shifted_right_idx = np.add(
            right_idx,
            len(left_means),
            dtype=np.min_scalar_type(len(left_means) + len(right_means)),
        )
        return (
            left_means + right_means,
            left_idx * is_left + shifted_right_idx * ~is_left,
        )

    def pruned(self) -> Node:
        """Return a copy without the splits whose gain is only rounding error."""
        children = tuple(child.pruned() for child in self.children)
        if any(child.children or child.mean != children[0].mean for child in children):
            return Node(self.moments, self.split, self.gain, children)
        return Node(self.moments)

    def as_json(self) -> list:
        return [
            self.moments.tolist(),
            self.split,
            self.gain,
            *map(Node.as_json, self.children),
        ]

    @classmethod
    def from_json(cls, serialized: list) -> Node:
        moments, split, gain, *children = serialized
        if split:
            slot, left = split
            split = Split(slot, tuple(left) if isinstance(left, list) else left)
        return cls(np.array(moments), split, gain, tuple(map(cls.from_json, children)))


class Tree(NamedTuple):
    root: Node
    weight: float


def residuals(parts: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Return the parts with their labels replaced by the residuals of ``trees``."""

    def replace_labels(part: Part) -> Iterator[pa.RecordBatch]:
        *_, errors = _iter_residuals(part, np.arange(part.size), trees)
        yield part._replace(labels=EncodedColumn.of(errors)).packed()

    return map_parts(parts, replace_labels, PARTS_SCHEMA)


def error_curve(parts: DataFrame, trees: Sequence[Tree]) -> tuple[float, ...]:
    """Compute the RMSE after each tree in a single pass over the parts."""

    def sum_squared_errors(part: Part) -> Iterator[pa.RecordBatch]:
        sse = [
            np.square(errors).sum()
            for errors in _iter_residuals(part, np.arange(part.size), trees)
        ]
        tree_counts = np.arange(len(sse))
        sizes = np.full(len(sse), part.size)
        yield pa.record_batch({"trees": tree_counts, "size": sizes, "squares": sse})

    by_tree_count = map_parts(
        parts, sum_squared_errors, "trees long, size long, squares double"
    ).groupBy("trees")
    curve = by_tree_count.agg(sqrt(F.sum("squares") / F.sum("size"))).collect()
    return tuple(rmse for _, rmse in sorted(curve)[1:])


def _iter_residuals(
    part: Part, rows: np.ndarray, trees: Sequence[Tree]
) -> Iterator[np.ndarray]:
    """Yield the labels, then the residuals after each tree. The same array is updated in place."""
    get_column = cache(lambda slot: part.slots[slot].at(rows))
    yield (errors := part.labels.values.take(part.labels.at(rows).codes))
    for root, weight in trees:
        leaf_means, leaf_indices = root.leaves(get_column)
        errors -= (weight * np.array(leaf_means)).take(leaf_indices)
        yield errors


@dataclass(eq=False)
class _PendingNode:
    """A node that may still be split. ``path`` lists the (split, side) pairs from the root."""

    tree: int
    node: Node
    path: tuple[tuple[Split, int], ...] = ()
    sibling: _PendingNode | None = None
    parent_histogram: np.ndarray | None = None
    histogram: np.ndarray | None = None

    @property
    def to_count(self) -> _PendingNode:
        """The smaller sibling, which is aggregated. The other uses histogram subtraction."""
        if self.sibling is None:
            return self
        return min(
            self,
            self.sibling,
            key=lambda pending: (pending.node.moments[0], pending.path[-1][1]),
        )


@dataclass(frozen=True)
class TreeLearner:
    """Fits trees to the residuals of the ``earlier`` trees.

    Attributes:
        lanes: The partition index of the parts, from ``build_partition_index``.
        categories: The number of categories per feature slot, or 0 for a numeric feature.
    """

    parts: DataFrame
    lanes: DataFrame
    lane_count: int
    categories: tuple[int, ...]
    earlier: Sequence[Tree]
    draw: SingleTreeSampler | ForestSampler
    boosting: Boosting

    def grow(
        self, tree_count: int, seed: int, thresholds: Sequence[np.ndarray]
    ) -> list[Node]:
        """Grow ``tree_count`` trees in shared passes over the data and return their roots."""
        # Trees grow level by level; this is the maximum depth within the leaf limit.
        max_depth = int(math.log2(self.boosting.max_leaves))
        bin_offsets = np.cumsum([0, *(len(cuts) + 1 for cuts in thresholds)])
        feature_subsets = sample_feature_subsets(
            seed, len(self.categories), self.boosting.feature_fraction
        )
        roots = [Node() for _ in range(tree_count)]
        node_stack = [
            _PendingNode(tree_idx, root) for tree_idx, root in enumerate(roots)
        ]
        while node_stack:
            node_batch = _pop_node_batch(
                node_stack, feature_subsets, np.diff(bin_offsets)
            )
            self._count(node_batch, thresholds, bin_offsets)
            tree_order = tree_split_order(pending.tree for pending in node_batch)
            for pending in sorted(
                node_batch, key=lambda pending: tree_order.index(pending.tree)
            ):
                slot_histograms = np.split(pending.histogram, bin_offsets[1:-1], axis=1)
                self._split(
                    pending.node,
                    {slot: slot_histograms[slot] for slot in node_batch[pending]},
                    thresholds,
                )
                if pending.node.children and len(pending.path) + 1 < max_depth:
                    node_stack += _splittable_children(pending)
                pending.histogram = pending.parent_histogram = None
        return [root.pruned() for root in roots]

    def thresholds(self, seed: int) -> list[np.ndarray]:
        """Compute the bin thresholds for each feature slot. Each category gets its own bin.

        The thresholds are independent of the labels and the earlier trees.
        """
        row_count = self._pool_size()
        max_bins = min(max(self.boosting.max_bins, *self.categories), row_count)
        fraction = min(max(max_bins**2, _THRESHOLD_SAMPLE_ROWS) / row_count, 1.0)
        sample_df = broadcast_if_small(
            self._sample(seed, fraction), int(fraction * row_count)
        )
        numeric_slots = [
            slot for slot, cardinality in enumerate(self.categories) if not cardinality
        ]

        def count_values(
            part: Part, positions: list[int] | None
        ) -> Iterator[pa.RecordBatch]:
            rows = part.lanes.rows_at(np.array(positions or [], np.int64))
            value_counts = {"slot": numeric_slots, "values": [], "counts": []}
            for values, codes in (part.slots[slot] for slot in numeric_slots):
                unique_codes, counts = np.unique(codes.take(rows), return_counts=True)
                value_counts["values"].append(values.take(unique_codes))
                value_counts["counts"].append(counts)
            yield pa.record_batch(value_counts)

        def compute_thresholds(value_counts: pa.Table) -> pa.Table:
            values, counts = (
                value_counts[name].combine_chunks().flatten().to_numpy()
                for name in ("values", "counts")
            )
            cuts = _quantile_thresholds(values, counts, fraction * row_count, max_bins)
            return pa.table({"slot": value_counts["slot"][:1], "cuts": [cuts]})

        schema = "slot long, values array<double>, counts array<long>"
        parts = self.parts.join(sample_df, "number", "left")
        by_slot = map_parts(parts, count_values, schema, "positions").groupBy("slot")
        cuts_by_slot = dict(
            by_slot.applyInArrow(
                compute_thresholds, "slot long, cuts array<double>"
            ).collect()
        )
        return [
            (
                np.arange(cardinality - 1) + 0.5
                if cardinality
                else np.array(cuts_by_slot[slot])
            )
            for slot, cardinality in enumerate(self.categories)
        ]

    def _sample(self, seed: int, fraction: float) -> DataFrame:
        """Sample a fraction of the row pool and return the ``positions`` per part ``number``."""
        sampler = self.draw
        rng_states = partition_rng_states(seed, self.lane_count)

        def sample_positions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                partition_id, size, part_numbers, part_starts = row.values()
                row_offsets = bernoulli_sample(
                    sampler.pool(partition_id, size), fraction, rng_states[partition_id]
                )
                positions = row_offsets + (partition_id << PARTITION_SHIFT)
                row_part_numbers = np.take(
                    part_numbers, np.searchsorted(part_starts, positions, "right") - 1
                )
                yield pa.record_batch(
                    {"number": row_part_numbers, "position": positions}
                )

        by_part = self.lanes.mapInArrow(
            sample_positions, "number long, position long"
        ).groupBy("number")
        return by_part.agg(collect_list("position").alias("positions"))

    def _pool_size(self) -> int:
        sampler = self.draw

        def count_pool_rows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partitions = (
                partition for batch in batches for partition in batch.to_pylist()
            )
            yield pa.record_batch(
                {
                    "rows": [
                        sum(len(sampler.pool(**partition)) for partition in partitions)
                    ]
                }
            )

        counts_df = self.lanes.select("lane", "size").mapInArrow(
            count_pool_rows, "rows long"
        )
        return sum(count for (count,) in counts_df.collect())

    def _count(
        self,
        node_batch: Iterable[_PendingNode],
        thresholds: Sequence[np.ndarray],
        bin_offsets: np.ndarray,
    ) -> None:
        """Populate each pending node's histogram with the moments per feature slot and bin."""
        to_aggregate = list(
            dict.fromkeys(
                pending.to_count for pending in node_batch if pending.histogram is None
            )
        )
        if not to_aggregate:
            return
        paths = {
            node_idx: pending.path for node_idx, pending in enumerate(to_aggregate)
        }
        tree_indices = [pending.tree for pending in to_aggregate]
        sampler = self.draw
        previous_trees = self.earlier

        def build_histograms(part: Part) -> Iterator[pa.RecordBatch]:
            sample_rows = sampler.in_part(part.lanes)
            is_needed = np.zeros(part.size, bool)
            rows_by_node = {}
            for node_idx, rows in _route_rows(part, np.arange(part.size), paths):
                rows_by_node[node_idx] = sample_rows(tree_indices[node_idx], rows)
                is_needed[rows_by_node[node_idx]] = True
            needed_rows = np.flatnonzero(is_needed)
            labels = np.empty(part.size)
            *_, errors = _iter_residuals(part, needed_rows, previous_trees)
            labels[needed_rows] = np.rint(errors * _GRID_SIZE) / _GRID_SIZE
            code_to_bin = [
                np.searchsorted(cuts, column.values)
                for cuts, column in zip(thresholds, part.slots)
            ]
            for node_idx, rows in rows_by_node.items():
                histogram = _histogram(
                    part, rows, labels.take(rows), code_to_bin, bin_offsets
                )
                nonempty_bins = np.flatnonzero(histogram[0])
                columns = [
                    node_idx * bin_offsets[-1] + nonempty_bins,
                    *histogram[:, nonempty_bins],
                ]
                yield pa.record_batch(columns, ["bin", *_MOMENTS])

        schema = ", ".join(["bin long", *(f"{name} double" for name in _MOMENTS)])
        bin_sums_df = (
            map_parts(self.parts, build_histograms, schema)
            .groupBy("bin")
            .sum(*_MOMENTS)
        )
        nonempty_bins, *moments = (
            column.to_numpy() for column in bin_sums_df.toArrow().columns
        )
        histograms = np.zeros((len(_MOMENTS), len(to_aggregate) * bin_offsets[-1]))
        histograms[:, nonempty_bins] = moments
        for pending, histogram in zip(
            to_aggregate, np.split(histograms, len(to_aggregate), axis=1), strict=True
        ):
            pending.histogram = histogram
            if pending.sibling:
                pending.sibling.histogram = pending.parent_histogram - histogram

    def _split(
        self,
        node: Node,
        histograms: dict[int, np.ndarray],
        thresholds: Sequence[np.ndarray],
    ) -> None:
        """Apply the split with the largest variance reduction, if any. Ties go to the first."""
        for slot, histogram in histograms.items():
            node.moments = histogram.sum(axis=1)
            if self.categories[slot]:
                # The optimal categorical split is a prefix of the categories sorted by mean label.
                means = np.where(
                    histogram[0] > 0, histogram[1] / np.maximum(histogram[0], 1), np.inf
                )
                histogram = histogram[
                    :, (category_order := np.argsort(means, kind="stable"))
                ]
            left = histogram.cumsum(axis=1)
            right = node.moments[:, None] - left
            candidate_bins = np.flatnonzero(
                np.minimum(left[0], right[0]) >= self.boosting.min_leaf_rows
            )
            left = left[:, candidate_bins]
            right = right[:, candidate_bins]
            gains = node.variance
            for side in (left, right):
                gains = gains - side[0] / node.moments[0] * _variance(side)
            if not len(candidate_bins) or gains[best := gains.argmax()] <= node.gain:
                continue
            if self.categories[slot]:
                node.split = Split(
                    slot, tuple(category_order[: candidate_bins[best] + 1].tolist())
                )
            else:
                node.split = Split(slot, float(thresholds[slot][candidate_bins[best]]))
            node.gain = float(gains[best])
            node.children = (Node(left[:, best].copy()), Node(right[:, best].copy()))


def _pop_node_batch(
    node_stack: list[_PendingNode],
    feature_subsets: Iterator[list[int]],
    bins_per_slot: np.ndarray,
) -> dict[_PendingNode, list[int]]:
    """Pop as many nodes as fit in one pass and map each to its candidate feature slots."""
    node_batch = {}
    remaining_bins = _MAX_BINS_PER_PASS
    while node_stack:
        remaining_bins -= bins_per_slot[slots := next(feature_subsets)].sum()
        if node_batch and remaining_bins < 0:
            break
        node_batch[node_stack.pop()] = slots
    return node_batch


def _splittable_children(parent: _PendingNode) -> list[_PendingNode]:
    """Return the children of a split node, excluding those with zero label variance."""
    left, right = (
        _PendingNode(
            parent.tree,
            child,
            (*parent.path, (parent.node.split, side)),
            None,
            parent.histogram,
        )
        for side, child in enumerate(parent.node.children)
    )
    left.sibling, right.sibling = right, left
    return [
        pending
        for pending in (left, right)
        if abs(pending.node.variance) >= sys.float_info.epsilon
    ]


def _route_rows(
    part: Part, rows: np.ndarray, paths: dict[int, tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node index and matching rows for each path. Shared prefixes are evaluated once."""
    paths_by_split = {}
    for node_idx, path in paths.items():
        if path:
            split, side = path[0]
            paths_by_split.setdefault(split, ({}, {}))[side][node_idx] = path[1:]
        else:
            yield node_idx, rows
    for split, paths_by_side in paths_by_split.items():
        for child_rows, child_paths in zip(
            split.sides(part, rows), paths_by_side, strict=True
        ):
            yield from _route_rows(part, child_rows, child_paths)


def _histogram(
    part: Part,
    rows: np.ndarray,
    labels: np.ndarray,
    code_to_bin: Sequence[np.ndarray],
    bin_offsets: np.ndarray,
) -> np.ndarray:
    """Compute the moments of ``rows`` per bin. ``code_to_bin`` has one lookup array per slot.

    If most rows repeat the previous code, aggregate by run as in run-length encoding. If most have
    code 0, aggregate only the nonzero codes and assign the remainder to the bin of code 0.
    """
    histogram = np.zeros((len(_MOMENTS), bin_offsets[-1]))
    row_moments = (labels, labels**2)
    prefix_sums = [np.append(0.0, moment.cumsum()) for moment in row_moments]
    totals = np.array([len(rows), *(sums[-1] for sums in prefix_sums)])
    is_boundary = np.ones(len(rows) + 1, bool)
    for slot, column in enumerate(part.slots):
        codes = column.at(rows).codes
        weights = (None, *row_moments)
        np.not_equal(codes[:-1], codes[1:], out=is_boundary[1:-1])
        boundary_count = np.count_nonzero(is_boundary)
        nonzero_count = np.count_nonzero(codes)
        if nonzero_count < min(1.5 * boundary_count, len(rows) / 2):
            nonzero_idx = np.flatnonzero(codes != 0)
            codes = codes.take(nonzero_idx)
            weights = (None, *(moment.take(nonzero_idx) for moment in row_moments))
        elif 2 * boundary_count < len(rows):
            boundaries = np.flatnonzero(is_boundary)
            codes, boundary_sums = codes.take(boundaries[:-1]), (
                sums.take(boundaries) for sums in prefix_sums
            )
            weights = [sums[1:] - sums[:-1] for sums in (boundaries, *boundary_sums)]
        bin_indices = code_to_bin[slot].take(codes)
        slot_histogram = histogram[:, bin_offsets[slot] : bin_offsets[slot + 1]]
        for sums, weight in zip(slot_histogram, weights, strict=True):
            sums[:] = np.bincount(bin_indices, weight, len(sums))
        slot_histogram[:, code_to_bin[slot][0]] += totals - slot_histogram.sum(axis=1)
    return histogram


def _quantile_thresholds(
    values: np.ndarray, counts: np.ndarray, expected_size: float, max_bins: int
) -> np.ndarray:
    """Return midpoints between equal-frequency bins, zero-padding the sample to its expected size."""
    values, counts = values[values != 0], counts[values != 0]
    if (
        zero_count := expected_size - counts.sum()
    ) > 100 * sys.float_info.epsilon * counts.sum():
        values = np.append(values, 0.0)
        counts = np.append(counts, zero_count)
    values, inverse = np.unique(values, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    cumulative_counts = np.bincount(inverse, counts).cumsum().tolist()
    cut_indices = []
    target = stride = expected_size / max_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            cut_indices.append(i)
            target += stride
    return midpoints[cut_indices]


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count
