"""Compute corpus-wide n-gram counts and route them back to the texts that need them.

Texts are grouped into blocks. Each block pre-aggregates its n-grams and partitions the distinct
ones into shards by hash; each shard sums the counts and replies in request order. An n-gram is thus
shuffled once per block regardless of its frequency, so there are no hot keys, no counts are pruned,
and the model never has to fit on one node. N-grams are identified by 64-bit hashes and shuffled as
packed arrays.

With very many shards, a block would send only a few n-grams to each. Fan-out is therefore capped at
``MAX_FAN_OUT``: intermediate pools aggregate the requests of many blocks for one hash range, forward
the merged request, and relay the replies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    extend_hash,
    compress_ints,
    mix_hashes,
    split_words,
    iter_text_blocks,
    decompress_ints,
)
from shelfcast.llm.skew import get_shuffle_partitions
from shelfcast.llm.workspace import Workspace

# Document roles. RETAINED and DELETED contribute counts; mixture weights are fitted on DELETED.
RETAINED, DELETED, SCORED_ONLY = range(3)
# Sentinel hashes for start-of-text padding and the end-of-text token.
_START, _END = np.uint64(1), np.uint64(2)
_NGRAMS_PER_SHARD = 2_000_000
MAX_FAN_OUT = 512
_COUNT_COLUMNS = ("trained", "retained")

_BLOCK_SCHEMA = "role int, n_tokens long, doc_ids array<long>, sizes binary, vocabulary binary, codes binary"
_REQUEST_SCHEMA = "shard int, block long, hashes binary, trained binary, retained binary, both boolean"
_REPLY_SCHEMA = (
    "block long, shard int, trained binary, retained binary, n_distinct long"
)


class BlockTokens(NamedTuple):
    """The concatenated token hashes of a block's texts, with the start offset of each text."""

    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, block: dict) -> BlockTokens:
        hashes = np.frombuffer(block["vocabulary"], np.uint64)[
            decompress_ints(block["codes"])
        ]
        return cls(hashes, sizes_to_offsets(decompress_ints(block["sizes"]))[:-1])

    def preceding(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, padding with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token."""
        hashes = lagged = self.hashes
        for _ in range(order - 1):
            lagged = self.preceding(lagged, _START)
            hashes = extend_hash(hashes, lagged)
        return mix_hashes(hashes)


def build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize texts into one row per block of texts with the same ``role``.

    Block ids are nondeterministic, so materialize the result before using them.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_blocks(batches, block_bytes):
            for role in pc.unique(batch["role"]):
                block = batch.filter(pc.equal(batch["role"], role))
                words = split_words(block["text"])
                codes = np.insert(words.codes + 1, words.bounds[1:], 0)
                yield pa.record_batch(
                    {
                        "role": pa.array([role]),
                        "n_tokens": [len(codes)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(block)], block["doc_id"]
                        ),
                        "sizes": [compress_ints(np.diff(words.bounds) + 1)],
                        "vocabulary": [np.insert(words.vocabulary, 0, _END).tobytes()],
                        "codes": [compress_ints(codes)],
                    }
                )

    return texts.mapInArrow(tokenize, _BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def count_ngrams(
    workspace: Workspace, blocks: DataFrame, max_order: int, token_count: int
) -> DataFrame:
    """Count n-grams and return the shard replies for every block and ``order``.

    Sorted by shard, a block's replies list the counts of its distinct n-grams in ascending hash
    order. Counts cover all ``trained`` texts; deleted blocks also get counts for ``retained`` texts.
    ``n_distinct`` sums to the number of distinct n-grams in the training data.
    """
    shards = max(
        math.ceil(token_count / _NGRAMS_PER_SHARD), get_shuffle_partitions(blocks)
    )
    levels = max(math.ceil(math.log(shards, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(shards ** (1 / levels))
    replies = []
    for order in range(1, max_order + 1):
        order_replies = _route_requests(
            _build_initial_requests(blocks, order, fan_out), fan_out, fan_out, levels
        )
        replies.append(
            workspace.hold(order_replies, "counts").withColumn("order", lit(order))
        )
    return reduce(DataFrame.unionByName, replies)


def lookup_ngram_counts(
    tokens: BlockTokens, replies: pa.Table, order: int, column: str
) -> np.ndarray:
    """Return the count of the n-gram ending at each token of a block."""
    counts = _concat_reply_counts(replies.filter(pc.field("order") == order), column)
    return counts[np.unique(tokens.ngrams(order), return_inverse=True)[1]]


def _build_initial_requests(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                (block,) = batch.slice(row, 1).to_pylist()
                hashes, local_counts = np.unique(
                    BlockTokens.of(block).ngrams(order), return_counts=True
                )
                role = block["role"]
                counts = [
                    local_counts * (role != SCORED_ONLY),
                    local_counts * (role == RETAINED),
                ]
                yield _build_shard_requests(
                    block["block"], hashes, counts, shards, both=role == DELETED
                )

    return blocks.drop("doc_ids").mapInArrow(build_requests, _REQUEST_SCHEMA)


def _route_requests(
    requests: DataFrame, shards: int, fan_out: int, levels: int
) -> DataFrame:
    """Resolve requests for ``shards`` hash ranges through ``levels - 1`` levels of pools."""
    if levels == 1:
        by_shard = requests.repartitionById(shards, "shard").groupBy("shard")
        return by_shard.applyInArrow(_answer_requests, _REPLY_SCHEMA)

    def forward_requests(pool_requests: pa.Table) -> pa.Table:
        hashes, ngram_indices = _distinct_ngrams(pool_requests)
        counts = _sum_request_counts(pool_requests, ngram_indices)
        requester_id = pool_requests["pool"][0].as_py()
        return pa.table(
            _build_shard_requests(
                requester_id, hashes, counts, shards * fan_out, both=True
            )
        )

    pools_per_shard = fan_out ** (levels - 1)
    pool_id = col("shard") * pools_per_shard + pmod(
        xxhash64("block"), lit(pools_per_shard)
    )
    by_pool = requests.withColumn("pool", pool_id).groupBy("pool")
    forwarded_requests = by_pool.applyInArrow(forward_requests, _REQUEST_SCHEMA)
    answers = _route_requests(forwarded_requests, shards * fan_out, fan_out, levels - 1)
    return by_pool.cogroup(answers.groupBy("block")).applyInArrow(
        _relay_replies, _REPLY_SCHEMA
    )


def _build_shard_requests(
    requester_id: int,
    hashes: np.ndarray,
    counts: list[np.ndarray],
    shards: int,
    both: bool,
) -> pa.RecordBatch:
    """Split sorted hashes into one request per shard. ``both`` also requests the retained counts."""
    shard_ids, starts = np.unique(((hashes >> 32) * shards) >> 32, return_index=True)
    compressed = (
        [compress_ints(part) for part in np.split(values, starts[1:])]
        for values in counts
    )
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "block": np.full(len(shard_ids), requester_id),
            "hashes": [part.tobytes() for part in np.split(hashes, starts[1:])],
            **dict(zip(_COUNT_COLUMNS, compressed, strict=True)),
            "both": np.full(len(shard_ids), both),
        }
    )


def _answer_requests(requests: pa.Table) -> pa.Table:
    _, ngram_indices = _distinct_ngrams(requests)
    trained, retained = _sum_request_counts(requests, ngram_indices)
    return _build_replies(
        requests, ngram_indices, trained, retained, np.count_nonzero(trained)
    )


def _relay_replies(requests: pa.Table, answers: pa.Table) -> pa.Table:
    _, ngram_indices = _distinct_ngrams(requests)
    trained, retained = (
        _concat_reply_counts(answers, column) for column in _COUNT_COLUMNS
    )
    return _build_replies(
        requests,
        ngram_indices,
        trained,
        retained,
        pc.sum(answers["n_distinct"]).as_py(),
    )


def _distinct_ngrams(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each requested hash among them."""
    hashes = np.frombuffer(b"".join(requests["hashes"].to_pylist()), np.uint64)
    return np.unique(hashes, return_inverse=True)


def _sum_request_counts(
    requests: pa.Table, ngram_indices: np.ndarray
) -> list[np.ndarray]:
    partial_counts = (
        [decompress_ints(part) for part in requests[column].to_pylist()]
        for column in _COUNT_COLUMNS
    )
    return [
        np.bincount(ngram_indices, np.concatenate(parts)) for parts in partial_counts
    ]


def _concat_reply_counts(replies: pa.Table, column: str) -> np.ndarray:
    compressed = replies.sort_by("shard")[column].to_pylist()
    return np.concatenate(
        [decompress_ints(part) for part in compressed], dtype=np.float64
    )


def _build_replies(
    requests: pa.Table,
    ngram_indices: np.ndarray,
    trained: np.ndarray,
    retained: np.ndarray,
    n_distinct: int,
) -> pa.Table:
    sizes = pc.binary_length(requests["hashes"]).to_numpy() // 8
    parts = np.split(ngram_indices, sizes_to_offsets(sizes)[1:-1])
    parts_with_flags = zip(parts, requests["both"].to_pylist(), strict=True)
    retained_counts = [
        compress_ints(retained[part]) if both else None
        for part, both in parts_with_flags
    ]
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "trained": [compress_ints(trained[part]) for part in parts],
            "retained": pa.array(retained_counts, pa.binary()),
            "n_distinct": n_distinct * (np.arange(len(parts)) == 0),
        }
    )
