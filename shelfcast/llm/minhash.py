"""MinHash signatures of word shingles and near-duplicate clustering of a bounded document set."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    distinct,
    extend_hash,
    mix_hashes,
    split_words,
    hash_windows,
)

# Sized so that the matrix of shingles by hash functions fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 512
_HASHES_PER_BAND = 6


class MinHasher:
    """MinHash LSH with enough bands for a false negative rate of ``miss_rate`` at ``threshold``."""

    def __init__(self, threshold: float, shingle_words: int, miss_rate: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.shingle_words = shingle_words
        band_miss_rate = max(1 - threshold**_HASHES_PER_BAND, miss_rate / 2)
        self.band_count = math.ceil(math.log(miss_rate / 2) / math.log(band_miss_rate))
        num_hashes = self.band_count * _HASHES_PER_BAND
        # By Hoeffding's inequality, a true match falls below this cutoff with probability at most
        # miss_rate / 2. Banding accounts for the other half of the miss rate.
        self.least_agreement = num_hashes * threshold - math.sqrt(
            num_hashes * math.log(2 / miss_rate) / 2
        )
        self._slopes, self._shifts = np.random.PCG64(0).random_raw((2, num_hashes))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        return [
            distinct(hash_windows(words, min(self.shingle_words, max(len(words), 1))))
            for words in split_words(texts).by_text()
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using universal multiply-add-shift hashing."""
        min_hashes = np.full(
            (len(shingle_sets), len(self._slopes)), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
                ) * self._slopes
                hashes += self._shifts
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return (min_hashes >> 32).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature band to an LSH bucket, seeded by band index to separate the bands."""
        bands = signatures.reshape(len(signatures), self.band_count, _HASHES_PER_BAND)
        hashes = np.arange(self.band_count, dtype=np.uint64)
        for row in range(_HASHES_PER_BAND):
            hashes = mix_hashes(extend_hash(hashes, bands[:, :, row]))
        return hashes.view(np.int64)

    def merge_labels(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Assign connected texts their minimum label. Equal labels count as already connected.

        Pairs that share a bucket are filtered by signature agreement, then verified on their full
        shingle sets. Already connected pairs are skipped, so a duplicate cluster takes one pass.
        """
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        buckets = self.buckets(signatures)
        jaccard = _JaccardCalculator(shingle_sets)
        labels = labels.copy()
        for idx in range(len(shingle_sets) - 1):
            candidates = idx + 1 + np.flatnonzero(labels[idx + 1 :] != labels[idx])
            candidates = candidates[(buckets[candidates] == buckets[idx]).any(axis=1)]
            agreement = (signatures[candidates] == signatures[idx]).sum(axis=1)
            candidates = candidates[agreement >= self.least_agreement]
            candidates = jaccard.similar(idx, candidates, self.threshold)
            if len(candidates):
                labels_to_merge = np.append(labels[candidates], labels[idx])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


class _JaccardCalculator:
    """Computes exact Jaccard similarities between heavily overlapping sets.

    Each set is stored as its symmetric difference from the shingles that occur in most sets. This
    preserves the symmetric difference between any two sets and makes near duplicates very compact.
    """

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        majority_shingles = shingles[2 * doc_counts > len(shingle_sets)]
        differences = [
            np.setxor1d(shingle_set, majority_shingles, assume_unique=True)
            for shingle_set in shingle_sets
        ]
        self._bounds = sizes_to_offsets([len(difference) for difference in differences])
        self._codes = np.searchsorted(shingles, np.concatenate(differences)).astype(
            np.int32
        )
        self._marks = np.zeros(len(shingles), bool)

    def similar(
        self, query_idx: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidates whose similarity to set ``query_idx`` is at least ``threshold``."""
        if not len(candidates):
            return candidates
        query_codes = self._codes[self._bounds[query_idx] : self._bounds[query_idx + 1]]
        starts = self._bounds[candidates]
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        offsets = sizes_to_offsets(lengths)
        candidate_codes = self._codes[
            np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ]
        self._marks[query_codes] = True
        shared_counts = np.diff(sizes_to_offsets(self._marks[candidate_codes])[offsets])
        self._marks[query_codes] = False

        diff_sizes = len(query_codes) + lengths - 2 * shared_counts
        union_sizes = (
            self._sizes[query_idx] + self._sizes[candidates] + diff_sizes
        ) // 2
        return candidates[
            (union_sizes - diff_sizes) * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
