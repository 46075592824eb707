"""Piece tables (Crowley, 1998) as column expressions, for editing text without copying it.

A piece table is an array of descriptors, each a byte range in one of two immutable buffers: the
row's text or the sentinels shared by all rows. Edits change only the descriptors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

TEXT, SENTINELS = 0, 1


def descriptor(buffer: int, start: Column | int, end: Column | int) -> Column:
    """Build a descriptor for the zero-based byte range ``[start, end)`` of a buffer."""
    fields = {"buffer": buffer, "start": start, "length": end - start}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def full_text_descriptor(text: Column) -> Column:
    """Build a descriptor covering the entire unedited text."""
    return descriptor(TEXT, 0, octet_length(text))


def split(piece: Column, offsets: Sequence[Column]) -> Column:
    """Split a descriptor into a piece table at the given ascending byte offsets."""
    parts = (
        piece.withField("start", piece["start"] + start).withField(
            "length", end - start
        )
        for start, end in pairwise([lit(0), *offsets, piece["length"]])
    )
    return array(*parts)


def permute(pieces: Column, order: Sequence[int]) -> Column:
    """Reorder a piece table so that its n-th descriptor is ``pieces[order[n]]``."""
    return array(*(pieces[index] for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: Column, text: Column, sentinels: bytes) -> Column:
    """Materialize a piece table as a string."""

    def read_piece(piece: Column) -> Column:
        buffer = when(piece["buffer"] == TEXT, text.cast("binary")).otherwise(
            lit(sentinels)
        )
        return substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    return array_join(transform(pieces, read_piece), "")


def sha256(pieces: Column, text: Column, sentinels: bytes) -> Column:
    """Compute the lowercase hex digest of the ``render`` output without materializing it."""

    @arrow_udf("string")
    def digests(tables: pa.Array, texts: pa.Array) -> pa.Array:
        hex_digests = []
        for table, row_text in zip(tables.to_pylist(), texts, strict=True):
            buffers = (memoryview(row_text.as_buffer()), sentinels)
            hasher = hashlib.sha256()
            for piece in table:
                hasher.update(
                    buffers[piece["buffer"]][piece["start"] :][: piece["length"]]
                )
            hex_digests.append(hasher.hexdigest())
        return pa.array(hex_digests, pa.string())

    return digests(pieces, text.cast("binary"))
