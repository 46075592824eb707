"""Split texts into deduplicated chunks so a byte-level tokenizer encodes each only once."""

from __future__ import annotations

import os
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Byte-level BPE pre-tokenization pattern. Each match is a word that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Non-ASCII whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is only read by the process that submits the job.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Concatenate ``distinct[codes[bounds[i]:bounds[i + 1]]]`` for text i."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray


def split_chunks(texts: pa.Array) -> Chunks:
    """Split texts only where two adjacent bytes guarantee a ``SPLIT_PATTERN`` boundary.

    A chunk is usually one word, and tokenizes the same way in isolation as it does in context.
    """
    texts = texts.cast(pa.string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[1:-1] = _build_boundary_table()[
        (raw[:-1].astype(np.uint16) << 8) | raw[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw)
    )
    encoded = chunks.dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _build_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that form a word boundary in any context."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[0x21:, list(string.whitespace.encode())] = True
    is_boundary[[chr(space).encode()[-1] for space in _UNICODE_SPACES]] = False
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    return is_boundary.ravel()
