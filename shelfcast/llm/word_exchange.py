"""Evaluate a column expression once per distinct word and map the results back to the texts.

Texts are grouped into blocks, and each block is dictionary-encoded into its distinct words and their
indices. Words are hash-partitioned across shards and sent once per block regardless of frequency,
which avoids hot keys. Each shard encodes its distinct words and replies in request order. Data is
shuffled as packed arrays, which are smaller than the texts; one row per word would be many times
larger. For a large corpus, the shards are split into groups that each serve a subset of the blocks,
and a word is encoded once per shard group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, flatten, inline, size, struct, transform

from shelfcast.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    compress_ints,
    iter_text_blocks,
    decompress_ints,
)
from shelfcast.llm.expressions import select_id_and_text, let
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.llm.tokenizing import SPLIT_PATTERN, split_chunks

_BLOCKS_SCHEMA = (
    "block long, doc_ids array<long>, sizes binary, numbers binary, words binary"
)
_REQUESTS_SCHEMA = "shard int, block long, words binary"
_POOLED_SCHEMA = "words array<binary>, requests array<struct<shard: int, block: long, numbers: array<int>>>"
_TOKEN_IDS_SCHEMA = "doc_id long, ids array<int>"
# Bytes of packed requests that a shard pools at a time (about a million words).
_POOL_BYTES = 6 << 20
# Maximum shards per block, so each request carries many words regardless of corpus size.
MAX_FAN_OUT = 256
# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def tokenize_by_word(
    docs: DataFrame, encode_words: Callable[[Column], Column], block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the concatenated token IDs of its ``SPLIT_PATTERN`` matches.

    ``encode_words`` maps an array of words, as bytes, to an array of token ID arrays.
    """
    shards = get_shuffle_partitions(docs)
    fan_out = min(shards, MAX_FAN_OUT)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block, texts in enumerate(
            iter_text_blocks(batches, block_bytes), first_block_id
        ):
            yield _dictionary_encode_block(block, texts)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words in zip(batch["block"], batch["words"], strict=True):
                shard_group = xxhash.xxh32_intdigest(str(block).encode()) % (
                    shards // fan_out
                )
                yield _build_requests(
                    block.as_py(), _unpack_words(words.as_py()), shard_group, fan_out
                )

    def build_replies(ids_by_word: Column) -> Column:
        def build_reply(request: Column) -> Column:
            return struct(
                request["shard"].alias("shard"),
                request["block"].alias("block"),
                transform(request["numbers"], lambda index: ids_by_word[index]).alias(
                    "ids"
                ),
            )

        return transform("requests", build_reply)

    # Sort so that a retried task produces the same blocks. Both consumers reuse the same shuffle.
    texts = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    blocks = texts.mapInArrow(encode_blocks, _BLOCKS_SCHEMA).repartition(
        shards, "block"
    )
    requests = blocks.mapInArrow(generate_requests, _REQUESTS_SCHEMA).repartitionById(
        shards, "shard"
    )
    nested_replies = requests.mapInArrow(_pool_requests, _POOLED_SCHEMA).select(
        inline(let(encode_words(col("words")), build_replies))
    )
    flat_replies = nested_replies.withColumns(
        {"sizes": transform("ids", size), "ids": flatten("ids")}
    )
    replies = flat_replies.repartition(shards, "block").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(replies)
        .applyInArrow(_assemble_token_ids, _TOKEN_IDS_SCHEMA)
    )


def _dictionary_encode_block(block: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    chunks = split_chunks(texts["text"])
    split = regex.compile(SPLIT_PATTERN).findall
    matches = pa.array(
        (split(chunk.as_py()) for chunk in chunks.distinct), pa.list_(pa.string())
    )
    words = matches.values.dictionary_encode()
    indices_by_chunk = to_list_array(matches.offsets, words.indices).take(chunks.codes)
    word_indices = indices_by_chunk.values.to_numpy()
    # Order words by descending frequency so most indices are small and compress well.
    frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pa.record_batch(
        {
            "block": [block],
            "doc_ids": to_list_array([0, len(texts)], texts["doc_id"]),
            "sizes": [
                compress_ints(
                    np.diff(indices_by_chunk.offsets.to_numpy()[chunks.bounds])
                )
            ],
            "numbers": [
                compress_ints(
                    np.argsort(frequency_order).astype(np.uint32)[word_indices]
                )
            ],
            "words": [_pack_words(vocabulary[frequency_order])],
        }
    )


def _build_requests(
    block: int, words: list[bytes], shard_group: int, fan_out: int
) -> pa.RecordBatch:
    order, shard_ids = _shard_words(words, fan_out)
    target_shards, starts = np.unique(shard_ids, return_index=True)
    words_by_shard = np.split(np.array(words, object)[order], starts)[1:]
    return pa.record_batch(
        {
            "shard": (shard_group * fan_out + target_shards).astype(np.int32),
            "block": np.full(len(target_shards), block),
            "words": pa.array(map(_pack_words, words_by_shard), pa.binary()),
        }
    )


def _pool_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool requests into rows of deduplicated words, with each request as indices into them."""
    for requests in iter_text_blocks(batches, _POOL_BYTES, "words"):
        decompressed = pa.array(
            map(zstandard.decompress, requests["words"].to_pylist()), pa.binary()
        )
        requested_words = pc.split_pattern(decompressed, _SEPARATOR)
        words = requested_words.values.dictionary_encode()
        word_indices = to_list_array(requested_words.offsets, words.indices)
        encoded_requests = requests.drop_columns("words").append_column(
            "numbers", word_indices
        )
        pooled = {
            "words": words.dictionary,
            "requests": encoded_requests.to_struct_array(),
        }
        yield pa.record_batch(
            {
                name: to_list_array([0, len(values)], values)
                for name, values in pooled.items()
            }
        )


def _assemble_token_ids(blocks: pa.Table, replies: pa.Table) -> pa.Table:
    (block,), replies = blocks.to_pylist(), replies.sort_by("shard")
    sizes, ids = (replies[name].combine_chunks().flatten() for name in ("sizes", "ids"))
    order, _ = _shard_words(_unpack_words(block["words"]), 1)
    ids_by_word = to_list_array(sizes_to_offsets(sizes.to_numpy()), ids).take(
        np.argsort(order)
    )
    ordered_ids = ids_by_word.take(decompress_ints(block["numbers"]))
    doc_offsets = ordered_ids.offsets.to_numpy()[
        sizes_to_offsets(decompress_ints(block["sizes"]))
    ]
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    return pa.table(
        {"doc_id": doc_ids, "ids": to_list_array(doc_offsets, ordered_ids.values)}
    )


def _shard_words(words: list[bytes], shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort words by hash, and their hash-range shard IDs in that order."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))
    order = np.argsort(hashes, kind="stable")
    return order, hashes[order] * shards >> 32


def _pack_words(words: np.ndarray) -> bytes:
    return zstandard.compress(_SEPARATOR.join(words))


def _unpack_words(packed: bytes) -> list[bytes]:
    decompressed = zstandard.decompress(packed)
    return decompressed.split(_SEPARATOR) if decompressed else []
