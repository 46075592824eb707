import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import iter_text_blocks, iter_word_hashes
from tests.llm.corpus import lower_words


def batch_of(texts):
    return pa.record_batch({"text": pa.array(texts, pa.string())})


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3_000), max_size=8), max_size=5))
def test_blocks_preserve_texts_in_order_and_exceed_size_limit_only_on_last_text(
    lengths,
):
    texts = [["é" * length for length in batch] for batch in lengths]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks(map(batch_of, texts), 2_000)
    ]
    assert sum(blocks, []) == sum(texts, [])
    assert all(block and len("".join(block[:-1]).encode()) < 2_000 for block in blocks)


def test_block_size_is_bounded_for_empty_texts():
    sizes = list(map(len, iter_text_blocks([batch_of([""] * 1_000)], 2_000)))
    assert sum(sizes) == 1_000 and max(sizes) < 100


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([*"aA \t\0\x1cÉé", "abcdefgh"])).map("".join)))
def test_word_hashes_map_one_to_one_to_words(texts):
    expected_words = [lower_words(text) for text in texts]
    actual_hashes = [
        hashes.tolist() for hashes in iter_word_hashes(pa.array(["x", *texts]).slice(1))
    ]
    assert list(map(len, actual_hashes)) == list(map(len, expected_words))
    pairs = set(zip(sum(actual_hashes, []), sum(expected_words, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})
