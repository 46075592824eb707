import random
from collections import Counter
from functools import partial
from hashlib import sha256
from itertools import pairwise
from string import ascii_lowercase

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from shelfcast.llm import bpe, word_exchange
from shelfcast.llm.expressions import let
from shelfcast.llm.queries import token_round_trip
from shelfcast.llm.tokenizing import SPLIT_PATTERN, get_tokenizer_path
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    prose,
    read_sample_texts,
    generate_words,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(ranks):
    return build_tiktoken_encoding(ranks)


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, ranks, library, monkeypatch
):
    monkeypatch.setattr(word_exchange, "MAX_FAN_OUT", 3)
    rng = random.Random(1)
    alphabet = "ab't s1.!é\n\t\x00\x1c\x85\xa0 ﻿�ж中😀́"
    texts = [None, "", " ", "a", "it's  <|endoftext|>\r\n", "aaaaaaa", prose(1, 30_000)]
    texts += [
        "a" * 50_001,
        "".join(generate_words(2, 600)),
        " " * 3_000 + "x",
        "ha" * 900,
        "=" * 2_500,
    ]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(200)]
    rows = [*enumerate(texts), (3, "a"), (None, "no id")]
    encoded_df = bpe.encode(documents(spark, rows), ranks, block_bytes=20_000)
    actual = encoded_df.withColumn("decoded", bpe.decode(col("ids"), ranks)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id] or ""
        assert (row.ids, row.decoded) == (library.encode_ordinary(text), text.encode())


def test_lowest_rank_merges_first_and_in_vocabulary_words_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    docs_df = documents(spark, ["abc", "aaa", "xyz", "xyzx", ""])
    actual = [row.ids for row in sorted(bpe.encode(docs_df, ranks).collect())]
    assert actual == [[97, 256], [258, 97], [259], [120, 121, 122, 120], []]
    assert bpe.encode(docs_df.limit(0), ranks).count() == 0
    ids_df = spark.createDataFrame([([259, 999, 33],), (None,)], "ids array<int>")
    assert ids_df.select(bpe.decode(col("ids"), ranks)).collect() == [
        (b"xyz!",),
        (None,),
    ]


@pytest.mark.parametrize(("seed", "stretch"), [(0, 32), (1, 1), (2, 5), (3, 32)])
def test_short_and_long_words_match_tiktoken_for_arbitrary_merge_ranks(
    spark, monkeypatch, seed, stretch
):
    rng, ranks = random.Random(seed), {bytes([byte]): byte for byte in range(256)}
    random_tokens = ["".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(30)]
    tokens = dict.fromkeys(random_tokens if seed else ["aba", "ab"])
    ranks |= {token.encode(): rank for rank, token in enumerate(tokens, 256)}
    texts = ["ab" * 999, "ab" * 1_000]
    lengths = [1_999, 2_001, *(rng.randint(1, 80) for _ in range(300))]
    texts += ["".join(rng.choices("ab", k=length)) for length in lengths]
    monkeypatch.setattr(bpe, "_STRETCH_BYTES", stretch)
    reference_encoding = build_tiktoken_encoding(ranks)
    actual = [
        row.ids for row in sorted(bpe.encode(documents(spark, texts), ranks).collect())
    ]
    assert actual == reference_encoding.encode_ordinary_batch(texts)


def test_last_byte_of_word_can_shift_all_token_boundaries(spark, monkeypatch):
    # Later pairs merge first, so the end of the word determines whether its first letter is merged.
    pairs = [(first + second).encode() for first, second in pairwise(ascii_lowercase)]
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {pair: rank for rank, pair in enumerate(reversed(pairs), 256)}
    texts = [ascii_lowercase[:length] for length in range(1, 27)]
    monkeypatch.setattr(bpe, "_STRETCH_BYTES", 3)
    actual = [
        row.ids for row in sorted(bpe.encode(documents(spark, texts), ranks).collect())
    ]
    assert actual == build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)
    assert not set(actual[-1]) & set(actual[-2])


def test_long_random_word_is_merged_in_small_chunks(spark, ranks, library):
    word = "".join(random.Random(4).choices(ascii_lowercase, k=48_000))
    docs_df = documents(spark, [word])
    assert bpe.encode(docs_df, ranks).first().ids == library.encode_ordinary(word)
    chunks_col = let(
        bpe._build_rank_map(ranks),
        partial(bpe._split_at_merge_boundaries, col("text").cast("binary")),
    )
    [(chunks,)] = docs_df.select(chunks_col).collect()
    assert b"".join(chunks) == word.encode()
    assert max(map(len, chunks)) <= 10 * bpe._STRETCH_BYTES


def test_sample_digests_match_tiktoken(spark, sample_dir, library):
    actual = collect_by_doc_id(token_round_trip(spark, sample_dir))
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = np.array(library.encode_ordinary(text), "<u4")
        digests = (sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        assert actual[doc_id][1:] == (len(ids), *digests)
