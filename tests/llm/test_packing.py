import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bins import best_fit_decreasing, bin_count_lower_bound
from shelfcast.llm.packing import assemble_sequences, pack_pieces
from shelfcast.llm.pieces import ChunkEncoder, tokenize_and_split
from shelfcast.llm.queries import packing_plan
from shelfcast.llm.tokenizing import SPLIT_PATTERN, split_chunks, get_tokenizer_path
from tests.llm.corpus import documents, prose, read_sample_texts


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_fit_decreasing_matches_linear_scan_reference(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), 30)
    assert sorted(np.bincount(bins, lengths)) == sorted(bin_loads)


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    placements = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
    ]
    feasible = [placement for placement in placements if max(placement) <= capacity] + [
        (*bin_loads, first)
    ]
    return min(
        brute_force_min_bins(rest, capacity, placement) for placement in feasible
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 19), min_size=1, max_size=7), st.sampled_from([19, 20]))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    lower_bound = bin_count_lower_bound(np.array(lengths), capacity)
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= brute_force_min_bins(lengths, capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_best_fit_selects_tightest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert bins.tolist() == [1, 0, 1, 1] and offsets.tolist() == [9, 0, 0, 5]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("as't1.!é \n\t\x1c\x85\xa0 　😀"), min_size=1, max_size=3))
def test_chunking_preserves_pretokenization(texts):
    chunks = split_chunks(pa.array(["skipped", *texts]).slice(1))
    chunk_texts = chunks.distinct.take(chunks.codes).to_pylist()
    for text, start, stop in zip(texts, chunks.bounds, chunks.bounds[1:]):
        chunk_pretokens = [
            regex.findall(SPLIT_PATTERN, chunk) for chunk in chunk_texts[start:stop]
        ]
        assert sum(chunk_pretokens, []) == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize("remembered", [0, 300, 10_000])
def test_token_ids_are_independent_of_cache_size_across_batches(
    ids_of, monkeypatch, remembered
):
    monkeypatch.setattr("shelfcast.llm.pieces._REMEMBERED_CHUNKS", remembered)
    encoder = ChunkEncoder(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    first_text = prose(1, 500)
    second_text = prose(2, 500)
    for texts in (
        [""],
        [first_text],
        [second_text, "", first_text],
        [""],
        [first_text, second_text],
    ):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [[*token_ids, 2] for token_ids in np.split(ids, bounds[1:-1])] == list(
            map(ids_of, texts)
        )


def test_edge_case_documents_round_trip_through_split_pack_and_assemble(spark, ids_of):
    rows = [(1, None), (2, ""), (3, "a <|endoftext|>  b  c\n"), (4, prose(1, 20_000))]
    rows += [(None, "no id"), (5, "twice"), (5, "twice"), (6, " a" * 63)]
    pieces_df = tokenize_and_split(
        documents(spark, rows), get_tokenizer_path("byte_bpe_50k.json"), 64, 2
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'mine' AS row", "'old' AS offset"), 64
    )
    packed_rows = packed_df.collect()
    assert {row.row for row in packed_rows} == {"mine"}
    for doc_id, text in rows:
        doc_pieces = sorted(
            {
                (row.piece, row.start, row.ids)
                for row in packed_rows
                if row.doc_id == doc_id
            }
        )
        piece_tokens = [np.frombuffer(ids, "<u4").tolist() for _, _, ids in doc_pieces]
        assert sum(piece_tokens, []) == ids_of(text) and all(
            len(tokens) == 64 for tokens in piece_tokens[1:]
        )
        assert [start for _, start, _ in doc_pieces] == np.cumsum(
            [0, *map(len, piece_tokens[:-1])]
        ).tolist()
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == validate_and_count_sequences(packed_rows, 64)
    assert sum(len(row.ids) for row in sequences) == 4 * sum(
        len(ids_of(text)) for _, text in rows
    )
    assert pack_pieces(pieces_df.limit(0), 64).count() == 0


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(5, 60)) for doc_id in range(1_200)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    baseline, exchanged = (
        pack_pieces(
            pieces_df, 100, partition_pieces=100, max_exchanges=exchanges
        ).collect()
        for exchanges in (0, 4)
    )
    assert sorted(row[:3] for row in exchanged) == rows
    assert validate_and_count_sequences(exchanged, 100) < validate_and_count_sequences(
        baseline, 100
    )
    assert {row.certified for row in baseline} == {True, False}


def test_rejects_oversized_pieces_and_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 11)], "doc_id long, piece int, length long"),
            10,
        )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            documents(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json"), 10, 2
        )


def test_sample_packs_with_low_padding_overhead(spark, sample_dir, ids_of):
    packed_rows = packing_plan(spark, sample_dir).collect()
    ids = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    for row in packed_rows:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert validate_and_count_sequences(packed_rows, 1024) <= 1.03 * total_tokens / 1024
