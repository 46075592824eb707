import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import piece_table
from shelfcast.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from shelfcast.llm.queries import infilling_round_trip
from shelfcast.llm.queries_sql import INFILLING_DIGESTS_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose, run_sql
from tests.planning import get_physical_plan


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def reference_infill(doc_id, text, config):
    hash_values = [
        int(sha256_hex(f"{config.seed}:{doc_id}")[i : i + 8], 16)
        for i in (0, 8, 16, 24)
    ]
    is_ineligible = (
        doc_id is None
        or not text
        or any(sentinel in text for sentinel in config.sentinels)
    )
    if is_ineligible or hash_values[2] % 100 >= config.percent:
        return "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in hash_values[:2])
    parts = (text[:start], text[start:end], text[end:])
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(config.sentinels, parts, strict=True)
    )
    if hash_values[3] % 100 < config.suffix_first_percent:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@pytest.mark.parametrize(
    "infilling",
    [InfillingConfig(), InfillingConfig(7, 100, 50, ("«pre»", "§", "<suf>"))],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(1)
    texts = [None, "", "a", "😀", "x<M>y", "<P", prose(1, 300_000), "\x00\r\n"]
    texts += [
        "".join(rng.choices("<>PSM é中😀́", k=rng.randint(1, 9))) for _ in range(500)
    ]
    rows = [
        *enumerate(texts),
        (2, "a"),
        (2, "other"),
        (None, "no id"),
        (-(2**63), "least id"),
    ]
    actual = restore_original_text(
        fill_in_middle(documents(spark, rows), infilling), infilling
    ).collect()

    expected = Counter()
    for doc_id, text in ((doc_id, text or "") for doc_id, text in rows):
        *split_metadata, output = reference_infill(doc_id, text, infilling)
        expected[
            doc_id,
            len(text),
            *split_metadata,
            output,
            sha256_hex(output),
            text,
            sha256_hex(text),
        ] += 1
    assert Counter(map(tuple, actual)) == expected
    assert {row.form for row in actual} == {"plain", "psm", "spm"}
    assert restore_original_text(fill_in_middle(documents(spark, []))).count() == 0


def test_restore_requires_only_output_and_form_columns(spark):
    rows = [
        ("<S>c<P>ä<M>b", "spm"),
        ("<P><S><M>", "psm"),
        ("<M>", "plain"),
        (None, "plain"),
    ]
    examples_df = spark.createDataFrame(rows, "output string, form string")
    assert [row.restored for row in restore_original_text(examples_df).collect()] == [
        "äbc",
        "",
        "<M>",
        "",
    ]
    for row, error_pattern in [
        (("<P>a<M>b", "psm"), "lacks"),
        (("a", "msp"), "unknown form msp"),
    ]:
        with pytest.raises(Exception, match=error_pattern):
            restore_original_text(
                spark.createDataFrame([row], examples_df.schema)
            ).collect()


def test_descriptors_support_nested_splits_and_inverse_permutation(spark):
    text, permutation = lit("abcdef"), (2, 0, 1)
    tail = piece_table.split(piece_table.full_text_descriptor(text), [lit(1)])[1]
    permuted = piece_table.permute(
        piece_table.split(tail, [lit(2), lit(3)]), permutation
    )
    tables = (
        permuted,
        piece_table.permute(permuted, piece_table.invert_permutation(permutation)),
    )
    actual_df = spark.range(1).select(
        *(piece_table.render(table, text, b"") for table in tables)
    )
    assert actual_df.first() == ("efbcd", "bcdef")


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("ab", "bc", "d"), ("||", "a", "b")]
)
def test_rejects_duplicate_or_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError):
        InfillingConfig(sentinels=sentinels)


def test_sample_matches_reference_sql_without_shuffle(spark, large_sample_dir):
    actual_df = infilling_round_trip(spark, large_sample_dir)
    assert_same_rows(
        actual_df, run_sql(large_sample_dir, "documents", INFILLING_DIGESTS_SQL)
    )
    assert "Exchange" not in get_physical_plan(actual_df)
