"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

The vocabulary is embedded in the query plan as literals. Ranked merges are applied to the bytes of
each distinct word in the corpus, and a text is encoded by concatenating its words' token ids.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    ceil,
    coalesce,
    concat,
    crc32,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_entries,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)

from shelfcast.llm.expressions import let
from shelfcast.llm.word_exchange import tokenize_by_word

# The low bits of a token's CRC select its bucket in the rank map.
_BUCKET_MASK = (1 << 16) - 1
# Words are processed in chunks of this size, since each merge is linear in the number of pieces.
_STRETCH_BYTES = 32
# Number of trailing pieces in a chunk that are always re-merged with the next chunk.
_PENDING_PIECES = 2


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line has a Base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank all 256 single bytes")
    return ranks


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = 12 << 20
) -> DataFrame:
    """Tokenize each row of ``docs`` and return ``doc_id`` and ``ids``, without special tokens.

    Each match of ``SPLIT_PATTERN`` is a word. A word in the vocabulary becomes a single token.
    Otherwise, the adjacent pieces that form the lowest-ranked token are merged, leftmost first,
    until no merge applies. This holds for words of any length, in roughly linear time.

    Null or empty text yields no tokens, and document ids may be null or duplicated. Empty input
    returns an empty DataFrame. ``block_bytes`` limits how much text a task holds in memory at once,
    unless a single text is larger.
    """

    def encode_words(words: Column) -> Column:
        def encode_with_ranks(rank_map: Column) -> Column:
            return transform(words, lambda word: _encode_word(word, rank_map))

        return let(_build_rank_map(ranks), encode_with_ranks)

    return tokenize_by_word(docs, encode_words, block_bytes)


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. Nulls are preserved and unknown ids are skipped."""
    return concat_token_bytes(ids, {rank: token for token, rank in ranks.items()})


def concat_token_bytes(ids: Column, pieces: Mapping[int, bytes]) -> Column:
    """Look up the bytes of each token id and concatenate them."""
    encoded = [
        _encode_base64(pieces.get(token_id, b"")) for token_id in range(max(pieces) + 1)
    ]
    lookup = from_json(lit(json.dumps(encoded)), "array<binary>").cast("array<string>")
    return _concat_bytes(transform(ids, lambda token_id: get(lookup, token_id)))


def _build_rank_map(ranks: Mapping[bytes, int]) -> Column:
    """Build a rank literal, bucketed into small maps because Spark map lookups are linear scans."""
    buckets = [[] for _ in range(_BUCKET_MASK + 1)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) & _BUCKET_MASK].append(
            {"key": _encode_base64(token), "value": rank}
        )
    schema = "array<array<struct<key: binary, value: int>>>"
    return transform(from_json(lit(json.dumps(buckets)), schema), map_from_entries)


def _lookup_rank(piece: Column, rank_map: Column) -> Column:
    """Return the rank of a piece, or null if it is not in the vocabulary."""
    return let(piece, lambda key: rank_map[crc32(key).bitwiseAND(_BUCKET_MASK)][key])


def _encode_word(word: Column, rank_map: Column) -> Column:
    def to_token_ids(rank: Column) -> Column:
        parts = _split_at_merge_boundaries(word, rank_map)
        pieces = flatten(transform(parts, lambda part: _apply_merges(part, rank_map)))
        merged_ids = transform(pieces, lambda piece: _lookup_rank(piece, rank_map))
        return when(rank.isNull(), merged_ids).otherwise(array(rank))

    return let(_lookup_rank(word, rank_map), to_token_ids)


def _split_at_merge_boundaries(word: Column, rank_map: Column) -> Column:
    """Split a word into short parts at boundaries that no merge crosses.

    For any ranks, pieces are final if and only if re-merging the bytes of each adjacent pair yields
    the same pair. The last part is therefore merged with the next chunk, and if its first piece is
    unchanged, all earlier boundaries remain valid. Otherwise, backtrack over twice as many parts.
    """

    def append_chunk(parts: Column, start: Column) -> Column:
        def remerge_from(index: Column) -> Column:
            def accept_if_valid(pieces: Column) -> Column:
                is_valid = (index == 0) | (
                    pieces[0] == _apply_merges(parts[index], rank_map)[0]
                )
                return when(
                    is_valid,
                    concat(F.slice(parts, 1, index), _split_final_and_pending(pieces)),
                )

            suffix = _concat_bytes(F.slice(parts, index + 1, size(parts)))
            chunk = substring(word, start, _STRETCH_BYTES)
            return let(_apply_merges(concat(suffix, chunk), rank_map), accept_if_valid)

        def backtrack(acc: Column, exponent: Column) -> Column:
            index = greatest(size(parts) - F.pow(2, exponent).cast("int"), lit(0))
            return coalesce(acc, let(index, remerge_from))

        exponents = sequence(lit(0), ceil(log2(size(parts) + 1)))
        return aggregate(exponents, lit(None).cast("array<binary>"), backtrack)

    next_starts = array_remove(sequence(lit(1), length(word), lit(_STRETCH_BYTES)), 1)
    return aggregate(
        next_starts, array(substring(word, 1, _STRETCH_BYTES)), append_chunk
    )


def _split_final_and_pending(pieces: Column) -> Column:
    final_count = greatest(size(pieces) - _PENDING_PIECES, lit(0))
    slices = F.slice(pieces, 1, final_count), F.slice(
        pieces, final_count + 1, _PENDING_PIECES
    )
    return array_remove(array(*map(_concat_bytes, slices)), lit(b""))


def _apply_merges(data: Column, rank_map: Column) -> Column:
    """Merge bytes into their final BPE pieces. The state also tracks each adjacent pair's rank."""

    def lookup_pair_rank(pieces: Column, i: Column) -> Column:
        return _lookup_rank(concat(pieces[i], get(pieces, i + 1)), rank_map)

    def merge_at(state: Column, pos: Column) -> Column:
        def merge_piece(piece: Column, i: Column) -> Column:
            return when(i == pos, concat(state["pieces"][pos], piece)).otherwise(piece)

        def update_ranks(pieces: Column) -> Column:
            def rank_at(_: Column, i: Column) -> Column:
                cached_rank = when(i > pos, state["ranks"][i + 1])
                cached_rank = cached_rank.when(i < pos - 1, state["ranks"][i])
                return cached_rank.otherwise(lookup_pair_rank(pieces, i))

            return struct(
                pieces.alias("pieces"), transform(pieces, rank_at).alias("ranks")
            )

        remaining = F.filter(state["pieces"], lambda _, i: i != pos)
        return let(transform(remaining, merge_piece), update_ranks)

    def merge_best_pair(state: Column, _: Column) -> Column:
        best_pos = (
            array_position(state["ranks"], array_min(state["ranks"])).cast("int") - 1
        )
        return let(
            best_pos, lambda i: when(i.isNull(), state).otherwise(merge_at(state, i))
        )

    def merge_all(pieces: Column) -> Column:
        ranks = transform(pieces, lambda _, i: lookup_pair_rank(pieces, i))
        initial_state = struct(pieces.alias("pieces"), ranks.alias("ranks"))
        return aggregate(
            pieces, initial_state, merge_best_pair, lambda state: state["pieces"]
        )

    def split_bytes(raw: Column) -> Column:
        return transform(sequence(lit(1), length(raw)), lambda i: substring(raw, i, 1))

    return let(let(data, split_bytes), merge_all)


def _concat_bytes(pieces: Column) -> Column:
    # Spark concatenates only strings in linear time. Binary/string casts preserve the bytes.
    return array_join(pieces.cast("array<string>"), "").cast("binary")


def _encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()
