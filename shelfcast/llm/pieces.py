"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    release_memory,
    iter_text_blocks,
)
from shelfcast.llm.expressions import select_id_and_text
from shelfcast.llm.tokenizing import split_chunks

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_REMEMBERED_CHUNKS = 400_000
_CHUNKS_PER_CALL = 2_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split those longer than ``capacity``.

    Only a document's first piece may be shorter than ``capacity``. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian unsigned 32-bit integers.
    A null or empty text yields only ``eos_id``, and special-token strings are encoded as plain text.
    Every row is processed, including those with a duplicate or null id.

    ``tokenizer_path`` is the JSON file of a byte-level BPE for the ``tokenizers`` library.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_json)
        for block in iter_text_blocks(batches):
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            yield _build_piece_batch(
                block["doc_id"], ids, np.diff(offsets) + 1, capacity
            )
        del encoder
        release_memory()

    return select_id_and_text(docs).mapInArrow(tokenize_partition, PIECE_SCHEMA)


class ChunkEncoder:
    """Caching tokenizer wrapper that returns the same ids but tokenizes only uncached chunks."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        chunks = split_chunks(texts)
        ids = self._ids_of(chunks.distinct).take(chunks.codes)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[chunks.bounds].astype(
            np.int64
        )

    def _ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        indices = _find_indices(chunks, self._chunks)
        is_new = indices < 0
        indices[is_new] = len(self._chunks) + np.arange(is_new.sum())
        new_chunks = chunks.filter(is_new)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_chunks)])
        if (
            len(self._chunks) < _REMEMBERED_CHUNKS
            and ids.nbytes < 100 * _REMEMBERED_CHUNKS
        ):
            self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        return ids.take(indices)

    def _tokenize(self, chunks: pa.StringArray) -> pa.ListArray:
        parts = [np.empty(0, np.uint32)]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            words = (
                chunks.slice(start, _CHUNKS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            parts.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(parts)
        chunk_offsets = sizes_to_offsets(pc.binary_length(chunks).to_numpy())
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets),
            ids,
        )


def _find_indices(keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index in ``values`` of each of the distinct ``keys``, or -1 if it is absent.

    The hash table is built only on ``keys``, which is expected to be the smaller side.
    """
    key_indices = pc.index_in(values, keys).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(key_indices >= 0)
    indices = np.full(len(keys), -1)
    indices[key_indices[matched_indices]] = matched_indices
    return indices


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
    end = sizes[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    length = np.minimum(end, capacity)
    byte_offsets = (sizes_to_offsets(length) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    adds_non_special_tokens = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if not uses_byte_level_regex or alters_text or adds_non_special_tokens:
        raise ValueError(
            "the tokenizer must be byte-level, and neither alter texts nor add words"
        )
