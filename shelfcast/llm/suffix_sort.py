"""Suffix array sorted to a fixed prefix depth with an MSD radix sort."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import run_start_mask


def group_by_prefix(
    window_keys: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes, dropping those with a unique prefix.

    ``starts`` holds the suffix offsets into ``window_keys``, the output of ``sliding_uint64_keys``.
    Each suffix must have at least ``depth`` bytes. Returns indices into ``starts`` in sorted suffix
    order, and a mask marking the first suffix of each group.

    Each pass splits every group on the next digit. Singleton groups are fully sorted and are
    excluded from later passes. A digit is as many bytes as fit in a 64-bit key alongside the group
    ID and suffix index, so a single sort of the keys splits all groups at once.
    """
    indices = np.arange(len(starts), dtype=np.int64)
    index_bits = len(starts).bit_length()
    group_ids = np.zeros(len(starts), np.uint64)
    is_first = np.zeros(0, bool)
    sorted_bytes = 0
    while sorted_bytes < depth and len(indices):
        free_bits = 64 - index_bits - int(group_ids[-1]).bit_length()
        digit_bytes = min(free_bits // 8, depth - sorted_bytes)
        keys = window_keys[sorted_bytes:][starts[indices]] >> 64 - 8 * digit_bytes
        keys |= group_ids << 8 * digit_bytes
        keys <<= index_bits
        keys |= indices.view(np.uint64)
        keys.sort()

        is_first = run_start_mask(keys >> index_bits)
        has_duplicate = ~is_first
        has_duplicate[:-1] |= has_duplicate[1:].copy()
        tied = np.flatnonzero(has_duplicate)
        indices = keys[tied].view(np.int64) & (1 << index_bits) - 1
        is_first = is_first[tied]
        group_ids = np.cumsum(is_first, dtype=np.uint64)
        sorted_bytes = sorted_bytes + digit_bytes
    return indices, is_first
