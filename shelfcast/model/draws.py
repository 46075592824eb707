"""Seeded row and feature sampling for each tree.

The samples match those that Spark's ``xxhash64`` and random forests produce from the same seed.
Recorded runs are audited by refitting, so a given seed must always yield the same samples.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaClass
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from shelfcast.model.parts import PARTITION_SHIFT, PartitionOffsets

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_JAVA_RANDOM = "java.util.Random"
_SPARK_RANDOM = "org.apache.spark.util.random.XORShiftRandom"
# Use gap sampling for fractions up to this threshold.
_SPARSE_SAMPLE_FRACTION = 0.4
# Rows hashed per batch, sized so intermediate arrays fit in the CPU cache.
_HASHED_ROWS = 16_000


class SingleTreeSampler(NamedTuple):
    """Row sampler for a round fitted on its own. Positions below ``first`` are always included."""

    fraction: float
    seed: int
    round_number: int
    first: int

    def pool(self, lane: int, size: int) -> np.ndarray:
        """Return the row indices in partition ``lane`` that can supply split thresholds."""
        return np.flatnonzero(
            self._is_drawn(np.arange(size) + (lane << PARTITION_SHIFT))
        )

    def in_part(
        self, offsets: PartitionOffsets
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that filters a part's row indices to those sampled for a tree."""
        positions = offsets.positions()
        return lambda tree, rows: rows.compress(self._is_drawn(positions.take(rows)))

    def _is_drawn(self, positions: np.ndarray) -> np.ndarray:
        batches = np.array_split(positions, len(positions) // _HASHED_ROWS + 1)
        uniforms = (
            hashed_uniforms(batch, self.seed, self.round_number) for batch in batches
        )
        return np.concatenate([u <= self.fraction for u in uniforms]) | (
            positions < self.first
        )


class ForestSampler(NamedTuple):
    """Like ``SingleTreeSampler``, for trees trained together from one RNG state per partition."""

    fraction: float
    tree_count: int
    states: list[int]

    def pool(self, lane: int, size: int) -> np.ndarray:
        return np.arange(size)

    def in_part(
        self, offsets: PartitionOffsets
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        partition_ids, skip_rows = np.divmod(offsets.starts, 1 << PARTITION_SHIFT)
        local_indices = offsets.positions() - offsets.starts.take(offsets.codes)
        states = np.array(self.states, np.uint64).take(partition_ids)
        states = _row_states(
            states, skip_rows, local_indices.max() + 1, self.tree_count
        )
        uniforms = _uniform_columns(
            states[local_indices, offsets.codes], self.tree_count
        )
        is_sampled = [u < self.fraction for u in uniforms]
        return lambda tree, rows: rows.compress(is_sampled[tree].take(rows))


def hashed_uniforms(positions: np.ndarray, *salts: int) -> np.ndarray:
    """Compute ``xxhash64(position, *salts)``, scaled to [0, 1]."""

    def rotate_left(bits: np.ndarray, distance: int) -> np.ndarray:
        return bits << distance | bits >> 64 - distance

    hashes = np.full(1, 42, np.uint64)
    for value in (positions, *salts):
        bits = np.atleast_1d(np.asarray(value, np.int64)).view(np.uint64)
        if value is positions or not -(2**31) <= value < 2**31:
            hashes = (
                rotate_left(
                    (hashes + (_P5 + 8)) ^ rotate_left(bits * _P2, 31) * _P1, 27
                )
                * _P1
                + _P4
            )
        else:
            hashes = (
                rotate_left((hashes + (_P5 + 4)) ^ (bits & 0xFFFFFFFF) * _P1, 23) * _P2
                + _P3
            )
        for shift, factor in ((33, _P2), (29, _P3)):
            hashes ^= hashes >> shift
            hashes *= factor
        hashes ^= hashes >> 32
    return hashes.view(np.int64) / 2.0**64 + 0.5


def initial_rng_state(seed: int) -> int:
    """Return a seed's initial state for ``generate_uniforms``. Driver only, as it needs the session."""
    companion = getattr(_get_jvm_class(f"{_SPARK_RANDOM}$"), "MODULE$")
    return companion.hashSeed((seed + 2**63) % 2**64 - 2**63) % 2**64


def generate_uniforms(
    state: int, num_rows: int, draws_per_row: int = 1
) -> Iterator[np.ndarray]:
    """Yield the columns of a matrix of uniform random values in [0, 1), filled in row-major order."""
    states = _row_states(
        np.full(1, state, np.uint64), np.zeros(1, np.int64), num_rows, draws_per_row
    )
    return _uniform_columns(states.ravel(), draws_per_row)


def _row_states(
    states: np.ndarray, skip_rows: np.ndarray, num_rows: int, draws_per_row: int
) -> np.ndarray:
    """Return the starting RNG state of each ``generate_uniforms`` row after ``skip_rows`` rows.

    The result has ``num_rows`` rows and one column per input state.
    """

    def jump_ahead(states: np.ndarray, jump_matrix: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(
            states.astype("<u8").view(np.uint8), bitorder="little"
        ).view(bool)
        basis_images = np.broadcast_to(jump_matrix, (len(states), 64))
        return np.bitwise_xor.reduce(
            basis_images, axis=1, where=bits.reshape(-1, 64), initial=0
        )

    # Xorshift is linear over GF(2), so advancing each basis bit gives a jump matrix for any state.
    num_streams, jump_matrix = len(states), 1 << np.arange(64, dtype=np.uint64)
    for _ in range(2 * draws_per_row):
        jump_matrix = _xorshift_step(jump_matrix)
    skip_matrix = jump_matrix
    while skip_rows.any():
        states = np.where(skip_rows & 1, jump_ahead(states, skip_matrix), states)
        skip_rows = skip_rows >> 1
        skip_matrix = jump_ahead(skip_matrix, skip_matrix)
    while (remaining := num_rows * num_streams - len(states)) > 0:
        states = np.concatenate([states, jump_ahead(states[:remaining], jump_matrix)])
        jump_matrix = jump_ahead(jump_matrix, jump_matrix)
    return states[: num_rows * num_streams].reshape(num_rows, num_streams)


def _uniform_columns(states: np.ndarray, draws_per_row: int) -> Iterator[np.ndarray]:
    for _ in range(draws_per_row):
        states = _xorshift_step(high := _xorshift_step(states))
        yield (((high & 2**26 - 1) << 27) + (states & 2**27 - 1)) / 2.0**53


def _xorshift_step(states: np.ndarray) -> np.ndarray:
    states = states ^ states << 21
    states ^= states >> 35
    return states ^ states << 4


def partition_rng_states(seed: int, num_partitions: int) -> list[int]:
    """Return each partition's initial RNG state for ``bernoulli_sample``."""
    seed_rng = _get_jvm_class(_JAVA_RANDOM)(
        _get_jvm_class(_SPARK_RANDOM)(seed).nextInt()
    )
    return [initial_rng_state(seed_rng.nextLong()) for _ in range(num_partitions)]


def bernoulli_sample(rows: np.ndarray, fraction: float, state: int) -> np.ndarray:
    """Sample each row independently with probability ``fraction``."""
    if fraction > _SPARSE_SAMPLE_FRACTION:
        return (
            rows
            if fraction >= 1
            else rows[next(generate_uniforms(state, len(rows))) <= fraction]
        )
    count = math.ceil(len(rows) * fraction) + 1
    indices = np.full(1, -1)
    while indices[-1] < len(rows):
        uniforms = np.maximum(next(generate_uniforms(state, count := 2 * count)), 5e-11)
        indices = (
            np.cumsum((np.log(uniforms) / math.log1p(-fraction)).astype(np.int64) + 1)
            - 1
        )
    return rows[indices[indices < len(rows)]]


def sample_feature_subsets(
    seed: int, num_features: int, fraction: float
) -> Iterator[list[int]]:
    """Yield the candidate feature indices for each successive node, using reservoir sampling."""
    seed_rng = _get_jvm_class(_JAVA_RANDOM)(seed)
    rng_class = _get_jvm_class(_SPARK_RANDOM)
    while True:
        reservoir = list(range(math.ceil(fraction * num_features)))
        rng = rng_class(seed_rng.nextLong())
        for feature in range(len(reservoir), num_features):
            if (index := int(rng.nextDouble() * (feature + 1))) < len(reservoir):
                reservoir[index] = feature
        yield reservoir


def tree_split_order(trees: Iterable[int]) -> list[int]:
    """Return the order in which a forest's trees are split, which determines their later samples."""
    scala_map = _get_jvm_class("PythonUtils").toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    )
    return [int(tree) for tree in scala_map.keys().mkString(" ").split()]


def _get_jvm_class(name: str) -> JavaClass:
    return getattr(SparkSession.active().sparkContext._jvm, name)
