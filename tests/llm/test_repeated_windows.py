import random
import re
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.llm import parcels, repeated_windows
from shelfcast.llm.arrays import sliding_uint64_keys
from shelfcast.llm.queries import bytes_without_repeats
from shelfcast.llm.repeated_windows import remove_repeated_windows
from shelfcast.llm.suffix_sort import group_by_prefix
from tests.llm.corpus import documents, prose, read_sample_texts


def brute_force_deduplicate_windows(rows, width=50):
    """Yield the document ID, size in bytes, removed spans and retained bytes of each row."""
    rows, first_seen = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - width + 1):
            first_seen.setdefault(data[offset : offset + width], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_seen[data[offset : offset + width]] < doc_id
            ):
                removal_mask[offset : offset + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, width=50, num_partitions=4, **options):
    docs_df = documents(spark, rows).repartition(num_partitions)
    actual = remove_repeated_windows(docs_df, width, **options).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_deduplicate_windows(rows, width))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"abcabcab"]), max_size=40),
    st.integers(1, 20),
)
def test_radix_sort_orders_suffixes_only_up_to_depth(chunks, depth):
    data = b"".join(chunks)
    windows = [data[offset : offset + depth] for offset in range(len(data) - depth + 1)]
    members, is_first = group_by_prefix(
        sliding_uint64_keys(data), np.arange(len(windows)), depth
    )
    expected = sorted(
        (window, offset)
        for offset, window in enumerate(windows)
        if windows.count(window) > 1
    )
    assert members.tolist() == [offset for _, offset in expected]
    assert is_first.tolist() == [
        windows.index(window) == offset for window, offset in expected
    ]


def test_edge_case_rows(spark):
    long_text = prose(1, 40_000)
    shared = "".join(map(chr, range(65, 115)))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text}\nend"),
        (4, f"{long_text}\nend"),
        (None, long_text),
    ]
    rows += [
        (-(2**63), shared),
        (5, shared[:49]),
        (6, f"é{shared}é{shared}"),
        (6, "~" * 120),
    ]
    rows += [
        (7, shared[:25]),
        (8, shared[25:]),
        (9, shared * 2),
        (2**63 - 1, "~" * 200_000),
    ]
    rows += [(10, "ä" * 30), (11, "ä" * 25 + "ö")]
    rows += [(12, "\0" * 70), (12, "\0" * 60), (13, "\0" * 49)]
    assert_matches_brute_force(spark, rows)
    assert remove_repeated_windows(documents(spark, [])).count() == 0


@pytest.mark.parametrize("width", [1, 9])
def test_custom_widths_with_multiple_waves_and_shuffle_levels(
    spark, monkeypatch, width
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(60))) for _ in range(150)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), width, waves=2, shard_bytes=100_000
    )


def test_line_shared_by_most_documents_is_split_with_longer_anchors(spark):
    line, rng = prose(1, 9), random.Random(2)
    texts = [
        f"{prose(n % 700, 3)}{line[rng.randrange(9) :]}{n % 50}" for n in range(3_000)
    ]
    with patch.object(
        repeated_windows, "_sort", wraps=repeated_windows._sort
    ) as sort_spy:
        assert_matches_brute_force(
            spark, list(enumerate(texts)), 50, 16, waves=1, shard_bytes=20_000
        )
    assert [call.args[2].anchor_bytes for call in sort_spy.call_args_list][:2] == [
        20,
        35,
    ]


def test_block_fan_out_is_bounded_regardless_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 10)
    original_split = parcels._divided

    def split_and_check_fan_out(*args):
        [batch] = original_split(*args)
        if len(batch) > 10:
            raise ValueError("too many parcels")
        yield batch

    def assign_shards(batches):
        for batch in batches:
            yield pa.table({"shard": batch["id"].to_numpy() % 997, "id": batch["id"]})

    monkeypatch.setattr(parcels, "_divided", split_and_check_fan_out)
    payloads_df = parcels.serialize_by_shard(spark.range(20_000), assign_shards, 997)
    groups = parcels.deserialize_groups(
        parcels.shuffle_payloads(payloads_df, col("shard")).toArrow().to_batches()
    )
    actual = {
        shard: sorted(pa.concat_tables(tables)["id"].to_pylist())
        for shard, tables in groups
    }
    assert actual == {shard: list(range(shard, 20_000, 997)) for shard in range(997)}


def test_sample_deduplication_matches_brute_force(spark, large_sample_dir):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in brute_force_deduplicate_windows(
            read_sample_texts(large_sample_dir).items()
        )
    ]
    assert sorted(bytes_without_repeats(spark, large_sample_dir).collect()) == sorted(
        expected
    )
