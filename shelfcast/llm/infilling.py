"""Build and invert fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using piece tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    sha2,
    substring,
    substring_index,
    transform,
    when,
)

from shelfcast.llm import piece_table
from shelfcast.llm.expressions import select_id_and_text

PLAIN_FORMAT = "plain"
# A split document has six descriptors: prefix, middle and suffix, followed by their sentinels.
_NUM_PARTS = 3
_FIM_PERMUTATIONS = {"psm": (3, 0, 5, 2, 4, 1), "spm": (5, 2, 3, 0, 4, 1)}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates and sentinel tokens for the FIM transformation.

    Attributes:
        seed: Combined with ``doc_id`` to determine a document's split points and format.
        percent: Percentage of documents to transform.
        suffix_first_percent: Percentage of transformed documents that use ``spm``, not ``psm``.
        sentinels: Tokens inserted before the prefix, the middle and the suffix.
    """

    seed: int = 1
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        # Reject overlapping sentinels, since one could combine with adjacent text to form another.
        is_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError("no sentinel may hold another, or end as one begins")

    @property
    def buffer(self) -> bytes:
        return "".join(self.sentinels).encode()

    @property
    def sentinel_bytes(self) -> list[int]:
        return [len(sentinel.encode()) for sentinel in self.sentinels]


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each text at two code point offsets and move the middle part to the end.

    Returns ``doc_id``, the text's ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars``, the
    ``output`` text and ``output_sha256`` for each row. The ``psm`` format orders the parts as
    prefix, suffix, middle, each preceded by its sentinel; ``spm`` puts the suffix first.

    A text is left unchanged, with format ``plain`` and null part lengths, if it is not sampled, is
    null or empty (the output is then empty), contains a sentinel, or has a null id. Parts may be
    empty. Rows are processed independently with no shuffle, so duplicates are preserved and empty
    input gives empty output. Runtime and memory are linear in text length. Other columns are not
    read.
    """
    text = col("text")
    n_chars = col("n_chars")
    fim_format = col("form")
    hash_key = concat(lit(f"{config.seed}:"), col("doc_id").cast("string"))
    draws = [
        conv(substring("draws", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    split_points = [draw % (n_chars + 1) for draw in draws[:2]]
    should_transform = (n_chars > 0) & (draws[2] % 100 < config.percent)
    for sentinel in config.sentinels:
        should_transform &= ~text.contains(sentinel)
    sampled_format = when(
        draws[3] % 100 < config.suffix_first_percent, "spm"
    ).otherwise("psm")

    byte_offsets = [
        octet_length(left(text, end))
        for end in (least(*split_points), greatest(*split_points))
    ]
    sentinel_pieces = [
        piece_table.descriptor(piece_table.SENTINELS, start, end)
        for start, end in pairwise(accumulate(config.sentinel_bytes, initial=0))
    ]
    parts = concat(
        piece_table.split(piece_table.full_text_descriptor(text), byte_offsets),
        array(*sentinel_pieces),
    )
    permuted_pieces = _select_pieces_by_format(
        text, lambda order: piece_table.permute(col("parts"), order)
    )
    table = (col("pieces"), text, config.buffer)
    return (
        select_id_and_text(docs)
        .withColumns(
            {"n_chars": length(text).cast("long"), "draws": sha2(hash_key, 256)}
        )
        .withColumns(
            {
                "form": when(should_transform, sampled_format).otherwise(PLAIN_FORMAT),
                "parts": parts,
            }
        )
        .withColumn("pieces", permuted_pieces)
        .select(
            *("doc_id", "n_chars", "form"),
            when(fim_format != PLAIN_FORMAT, least(*split_points)).alias(
                "prefix_chars"
            ),
            when(
                fim_format != PLAIN_FORMAT, F.abs(split_points[0] - split_points[1])
            ).alias("middle_chars"),
            piece_table.render(*table).alias("output"),
            piece_table.sha256(*table).alias("output_sha256"),
        )
    )


def restore_original_text(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Add the original text as ``restored`` and its checksum as ``restored_sha256``.

    Only ``output`` and ``form`` are read: the output is split into descriptors at its sentinels,
    and the format's permutation is inverted. A null output is restored as an empty string. Raises
    an error if the format is unknown or its sentinels are missing or out of order.
    """
    output = coalesce("output", lit(""))

    def restore_pieces(order: Sequence[int]) -> Column:
        byte_offsets = []
        for sentinel_index in order[::2]:
            preceding_text = substring_index(
                output, config.sentinels[sentinel_index - _NUM_PARTS], 1
            )
            start = octet_length(preceding_text)
            byte_offsets += [
                start,
                start + config.sentinel_bytes[sentinel_index - _NUM_PARTS],
            ]
        permuted_pieces = piece_table.split(
            piece_table.full_text_descriptor(output), byte_offsets[1:]
        )
        return piece_table.permute(
            permuted_pieces, piece_table.invert_permutation(order)[:_NUM_PARTS]
        )

    def validate_piece(piece: Column) -> Column:
        error = raise_error(lit("an output lacks the sentinels of its form"))
        return when(piece["length"] >= 0, piece).otherwise(error)

    table = (
        transform(_select_pieces_by_format(output, restore_pieces), validate_piece),
        output,
        config.buffer,
    )
    return examples.withColumns(
        {
            "restored": piece_table.render(*table),
            "restored_sha256": piece_table.sha256(*table),
        }
    )


def _select_pieces_by_format(
    text: Column, build_pieces: Callable[[Sequence[int]], Column]
) -> Column:
    """Return the pieces for the row's FIM permutation, or the whole text for the plain format."""
    fim_format = col("form")
    case_expr = when(
        fim_format == PLAIN_FORMAT, array(piece_table.full_text_descriptor(text))
    )
    for name, order in _FIM_PERMUTATIONS.items():
        case_expr = case_expr.when(fim_format == name, build_pieces(order))
    return case_expr.otherwise(
        raise_error(concat_ws(" ", lit("unknown form"), fim_format))
    )
