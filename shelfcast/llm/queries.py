"""Queries that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfcast.llm import bpe, lexical_search
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.infilling import fill_in_middle, restore_original_text
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.passages import find_repeated_passages, remove_passages
from shelfcast.llm.pieces import tokenize_and_split
from shelfcast.llm.pii import find_pii
from shelfcast.llm.pii_kinds import PII_KINDS
from shelfcast.llm.quality_classifier import score_quality
from shelfcast.llm.quality_rules import apply_quality_rules
from shelfcast.llm.repeated_windows import remove_repeated_windows
from shelfcast.llm.tokenizing import get_tokenizer_path
from shelfcast.llm.top_k import quantize, search_top_k
from shelfcast.operators.joins import broadcast_if_small

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
# Minimum quality probability for the classifier to accept a document.
QUALITY_CUTOFF = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, ads and other boilerplate."""
    pages = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, each with a checksum."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign document pieces to training sequences, aiming to minimise the sequence count."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by integer inner product for every 50th vector."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    ids = col("ids")
    id_bytes = bpe.concat_token_bytes(
        ids, {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
    )
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(id_bytes, 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages = find_repeated_passages(docs)
    summary = passages.groupBy("doc_id").agg(
        count("*").alias("n_passages"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    deduplicated = remove_passages(docs.withColumn("n_chars", length("text")), passages)
    n_removed_chars = coalesce(col("n_chars") - length("text"), lit(0))
    return deduplicated.join(
        broadcast_if_small(summary, passages.count()), "doc_id", "left"
    ).select(
        "doc_id",
        "text",
        coalesce("n_passages", lit(0)).alias("n_passages"),
        n_removed_chars.cast("long").alias("n_removed_chars"),
        coalesce("source_ids", array()).alias("source_ids"),
    )


def quality_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 75% training split of the labels. The rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, quality_training_labels(spark, data_dir)).select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the strict matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        matching_spans = F.filter(strict_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    strict_spans = F.filter("spans", lambda span: span["strict"])
    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_strict_spans(kind.name) for kind in PII_KINDS if kind.strict),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(1, of=5)
    )
    return scores.select(
        "doc_id", (~col("trained")).alias("held_out"), *scores.columns[2:]
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: likely good quality, and neither too short nor mostly repetition."""
    scored = apply_quality_rules(read_table(spark, data_dir, "documents"))
    n_words = col("n_words")
    base_failed = (n_words < 50) | (2 * col("n_repeat_words") > n_words)
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality_probability") >= 0.5)).alias("kept"),
        "quality_probability",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = lexical_search.build_index(read_table(spark, data_dir, "documents"))
    return lexical_search.search(index, read_table(spark, data_dir, "benchmark"), k=20)


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows seen in an earlier document; return counts and an output digest."""
    return remove_repeated_windows(
        read_table(spark, data_dir, "documents"), width=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, splits, and output and restored digests."""
    examples = restore_original_text(
        fill_in_middle(read_table(spark, data_dir, "documents"))
    )
    return examples.drop("output", "restored").withColumnRenamed("n_chars", "n")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of the id string, so other tools can reproduce it."""
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
