"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Buffer, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# Splitting a block into words takes over ten times its size in memory.
BLOCK_BYTES = 1 << 20
# What a row counts towards a block besides its text, so that blocks of empty texts end too.
_ROW_BYTES = 128
# Odd multipliers with well-spread bits, as in SplitMix64.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks that end with the first text to reach ``block_bytes``."""
    release_memory()
    held, room = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        bounds = sizes_to_offsets(sizes + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(np.searchsorted(bounds, bounds[start] + room), len(batch))
            held.append(batch.slice(start, stop - start))
            room = room - (bounds[stop] - bounds[start])
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], block_bytes
    if held:
        yield pa.concat_batches(held)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back, or a reused Python worker keeps as much as any task of it needed."""
    pa.default_memory_pool().release_unused()
    # This trims the C heap, which NumPy and the tokenizers allocate from.
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these sizes start, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, end to end, and their bounds."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def compress_ints(numbers: np.ndarray) -> bytes:
    """Non-negative integers, compressed one byte plane after the other."""
    narrow = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    return bytes([narrow.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(planes.T.tobytes(), f"u{packed[0]}")


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    marks = np.ones(len(ordered), bool)
    marks[1:] = ordered[1:] != ordered[:-1]
    return marks


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """How many equal values directly precede each."""
    places = np.arange(len(values))
    return places - np.maximum.accumulate(places * run_start_mask(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """The values in order, each once. For hashes, sorting is faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values after which every bit depends on all others."""
    mixed = (hashes ^ (hashes >> 31)) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> 29)


def extend_hash(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences that have grown by one more hashed element."""
    return hashes * _GOLDEN_RATIO_64 + following


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` hashed words."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count].copy()
    for shift in range(1, width):
        hashes *= _GOLDEN_RATIO_64
        hashes += words[shift : shift + count]
    return mix_hashes(hashes)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def sliding_uint64_keys(data: Buffer) -> np.ndarray:
    """The eight bytes from each place on, padded with zeros, as a number that sorts like them."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = np.frombuffer(data, np.uint8)
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


class TokenizedTexts(NamedTuple):
    """The words of several texts, end to end. Words are known by 64-bit hashes."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        for start, stop in pairwise(self.bounds.tolist()):
            yield self.vocabulary[self.codes[start:stop]]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    coded = lists.flatten().dictionary_encode()
    spellings = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return TokenizedTexts(vocabulary, coded.indices.to_numpy(), sizes_to_offsets(sizes))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word that ``split_words`` finds, and the texts' bounds among them.

    This is several times faster, because it builds no vocabulary. Its hashes are not the same.
    """
    data, bounds = flatten_bytes(pc.ascii_lower(texts))
    is_gap = np.ones(len(data) + 2, bool)
    is_gap[1:-1] = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_edge = is_gap[1:] != is_gap[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    words = np.flatnonzero(~is_gap[edges + 1])
    starts = edges[words]
    lengths = edges[words + 1] - starts
    chunks = sliding_uint64_keys(data)

    def chunk(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        surplus_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        return mix_hashes(
            extend_hash(bytes_left.view(np.uint64), chunks[at] >> surplus_bits)
        )

    hashes = chunk(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) >> 3
    owners = long.repeat(counts)
    offsets = 8 * concat_ranges(np.ones_like(counts), counts)
    np.add.at(
        hashes, owners, chunk(starts[owners] + offsets, lengths[owners] - offsets)
    )
    return hashes, np.searchsorted(starts, bounds)


def iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    hashes, bounds = hash_words(texts)
    return (hashes[start:stop] for start, stop in pairwise(bounds.tolist()))


def word_spans(text: str) -> np.ndarray:
    """The start and exclusive end, in code points, of each word that ``split_words`` finds."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)
