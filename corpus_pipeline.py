"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages but the last preserve the columns of ``documents``, including extra columns of any name.
Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfcast.llm import queries
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.passages import find_repeated_passages, remove_passages
from shelfcast.llm.pii import redact_pii
from shelfcast.llm.quality_classifier import score_quality
from shelfcast.llm.skew import filter_by_ids
from shelfcast.llm.workspace import Workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality cutoff, and rows with a null id, which cannot be referenced.

    Null text is scored as empty text. If a row is rejected, all rows with its id are dropped.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    scores = score_quality(docs, queries.quality_training_labels(spark, sf_dir))
    return filter_by_ids(
        docs, scores.filter(col("score") < queries.QUALITY_CUTOFF), "left_anti"
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each long repeated passage from all but its first document. No rows are dropped.

    Null texts, short texts and differing texts that share an id are left unchanged.
    """
    return _recompute_n_chars(remove_passages(docs, find_repeated_passages(docs)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and nulls are preserved."""
    return _recompute_n_chars(redact_pii(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    Null or empty text yields only the end token. Duplicate rows are each packed once.
    """
    return pack_pieces(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result before the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.hold(stage(spark, docs, sf_dir), name)
        return final_stage(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
