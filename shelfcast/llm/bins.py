"""Bin packing within one partition, and a lower bound on the number of bins."""

from __future__ import annotations

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset in that bin. Equal lengths are placed in input order."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space = [[] for _ in range(capacity + 1)]
    # Bit r is set while some bin has exactly r units free, so the best fit is the next set bit.
    free_space_mask = bin_count = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual-feasible function maps lengths so that any items that fit in a bin still fit, so the
    mapped volume also gives a lower bound. This takes the best bound over the rounding functions of
    Fekete and Schepers (2001), each composed with every cutoff that drops small items and rounds
    their complements up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    cutoffs = np.arange((capacity + 1) // 2 + 1)
    bound = 0
    for steps in range(_NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        mapped = (
            np.where(remainder, quotient * capacity, sizes * steps) if steps else sizes
        )
        volume_below = np.concatenate([[0], np.cumsum(counts * mapped)])
        count_below = np.concatenate([[0], np.cumsum(counts)])
        medium_volume = volume_below[capacity + 1 - cutoffs] - volume_below[cutoffs]
        large_count = len(lengths) - count_below[capacity + 1 - cutoffs]
        bound = max(
            bound, int((large_count - (-medium_volume // mapped[capacity])).max())
        )
    return bound
