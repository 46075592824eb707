"""Fixed-length vectors of language-agnostic statistics, computed over each document's full text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    matrix_to_list_array,
    distinct,
    run_start_mask,
    split_words,
    iter_text_blocks,
    hash_windows,
)
from shelfcast.llm.expressions import select_id_and_text

_CHARACTER_CLASSES = (
    "symbols",
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "line_breaks",
    "stops_and_commas",
    "exclamations",
)
STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "repeated_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` in ``STATISTICS`` order (all 0 for null or empty text).

    The first two values are log-scaled. The rest are square roots of fractions, which spreads out
    the small fractions that are most informative.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        classes = np.array(
            [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
        )
        for block in iter_text_blocks(batches):
            texts = zip(
                block["text"], split_words(block["text"]).by_text(), strict=True
            )
            values = np.array(
                [
                    _compute_text_statistics(text.as_py(), words, classes)
                    for text, words in texts
                ]
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "statistics": matrix_to_list_array(values)}
            )

    return select_id_and_text(docs).mapInArrow(
        process_partition, "doc_id long, statistics array<double>"
    )


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)
    if category[0] in "LM":
        name = "upper_case" if category == "Lu" else "lower_case"
    elif category[0] == "N":
        name = "digits"
    elif char.isspace():
        name = "line_breaks" if char == "\n" else "spaces"
    elif char in ".,;:?'’。、，":
        name = "stops_and_commas"
    else:
        name = "exclamations" if char == "!" else "symbols"
    return _CHARACTER_CLASSES.index(name)


def _compute_text_statistics(
    text: str, words: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    # Code points beyond the lookup table (mostly emoji) are clipped to its last entry, "symbols".
    char_classes = classes.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    class_counts = np.bincount(char_classes, minlength=len(_CHARACTER_CLASSES))
    frequencies = np.diff(
        np.flatnonzero(run_start_mask(np.sort(words))), append=len(words)
    )
    trigrams = hash_windows(words, 3)
    lines = [line for line in text.split("\n") if line.strip()]
    word_count = max(len(words), 1)
    fractions = [
        *class_counts / max(len(text), 1),
        (len(words) - len(frequencies)) / word_count,
        (frequencies.max(initial=1) - 1) / word_count,
        np.count_nonzero(words[1:] == words[:-1]) / word_count,
        (len(trigrams) - len(distinct(trigrams))) / word_count,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return np.concatenate(
        [np.log1p([len(words), len(text) / word_count]), np.sqrt(fractions)]
    )
