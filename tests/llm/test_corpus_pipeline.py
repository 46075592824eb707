"""Test all five stages on a synthetic corpus with injected defects and a fake email address."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.tokenizing import get_tokenizer_path
from shelfcast.sources.scratch import get_shared_folder, stage
from tests.llm.corpus import collect_by_doc_id, documents, junk, prose

CLEAN_DOCS = {n: prose(n, 100 + 3 * n) for n in range(100)}
LOW_QUALITY_DOCS = {n: junk(n, 2 * n) for n in range(100, 130)}
SHARED_PASSAGE = prose(900, 63)
INJECTED_DOCS = {
    200: CLEAN_DOCS[50],
    201: CLEAN_DOCS[60].replace(" the ", " one ", 1),
    202: f"{prose(202, 150)}\n{SHARED_PASSAGE}",
    203: f"{SHARED_PASSAGE}\n{prose(203, 150)}",
    204: f"{prose(204, 300)} ann@example.org",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    202: INJECTED_DOCS[202],
    203: f"\n{prose(203, 150)}",
    204: f"{prose(204, 300)} [EMAIL]",
}


def write_corpus(spark, data_dir, rows, labels):
    docs_df = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_removes_injected_defects_and_packed_output_decodes_to_clean_text(
    spark, tmp_path
):
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    write_corpus(
        spark,
        tmp_path,
        list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()),
        labels,
    )
    scratch_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    token_ids_by_doc = {}
    for segment in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("byte_bpe_50k.json")))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == EXPECTED_DOCS
    remaining_dirs = {
        path.parent.name
        for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    }
    assert remaining_dirs and not [
        name for name in remaining_dirs if re.match("seeds|sketches|links|pii", name)
    ]


@pytest.mark.parametrize("empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, empty):
    long_text = prose(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, "é a@b.org"),
        (None, "no id"),
    ]
    docs_df = write_corpus(spark, tmp_path, [] if empty else rows, [(None, None)])
    input_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
    expected = [
        (1, None, None),
        (2, "", 0),
        (3, long_text, len(long_text)),
        (4, "é [EMAIL]", 9),
    ]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == (
        [] if empty else expected
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert set(collect_by_doc_id(packed_df)) == set(collect_by_doc_id(docs_df))
