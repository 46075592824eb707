"""Attach to each document the source excerpts that its seed matches point to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
)
from pyspark.sql.types import BinaryType

from shelfcast.llm.expressions import WORD_PATTERN
from shelfcast.llm.skew import filter_by_ids, get_shuffle_partitions, with_text
from shelfcast.operators.joins import BROADCAST_ROWS, SALT


def with_source_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Return each document's ``text`` and ``chains``, with a source excerpt for every chain.

    The excerpt (``stretch``) starts at word ``offset`` and extends ``margin`` words beyond the
    chain's runs. Texts are either strings or binary sketches with one byte per word. Skewed sources
    are salted: a source is shuffled once, plus one extra copy for each quarter of a task's share of
    the chains.
    """
    is_sketch = isinstance(texts.schema["text"].dataType, BinaryType)
    chains_per_salt = (
        chains.count() // min(4 * get_shuffle_partitions(chains), BROADCAST_ROWS) + 1
    )
    source_counts = chains.groupBy("source_id").count()
    hot_keys = broadcast(source_counts.filter(col("count") > chains_per_salt))
    num_salts = coalesce(ceil(col("count") / chains_per_salt), lit(1))
    salted_chains = chains.join(hot_keys, "source_id", "left").withColumn(
        SALT, pmod(F.hash("doc_id"), num_salts)
    )
    words = (
        F.max("text")
        if is_sketch
        else regexp_extract_all(F.max("text"), lit(WORD_PATTERN), 0)
    )
    sources = (
        filter_by_ids(texts, source_counts.select(col("source_id").alias("doc_id")))
        .withColumnRenamed("doc_id", "source_id")
        .join(hot_keys, "source_id", "left")
        .select(
            "source_id", explode(sequence(lit(0), num_salts - 1)).alias(SALT), "text"
        )
        .repartition(get_shuffle_partitions(chains), "source_id", SALT)
        .groupBy("source_id", SALT)
        .agg(words.alias("words"))
    )
    chain_end = array_max(
        transform("runs", lambda run: run["source_at"] + run["reach"])
    )
    offset = greatest(array_min("runs.source_at") - margin, lit(0))
    slice_args = (col("words"), offset + 1, chain_end + margin - offset)
    excerpt = (
        substring(*slice_args) if is_sketch else array_join(F.slice(*slice_args), " ")
    )
    chain = struct(
        "source_id", "runs", offset.alias("offset"), excerpt.alias("stretch")
    )
    joined = sources.hint("merge").join(salted_chains, ["source_id", SALT])
    by_doc = joined.select("doc_id", chain.alias("chain"))
    by_doc = by_doc.repartition(get_shuffle_partitions(chains), "doc_id").groupBy(
        "doc_id"
    )
    by_doc = by_doc.agg(collect_list("chain").alias("chains"))
    return with_text(by_doc, filter_by_ids(texts, chains.select("doc_id").distinct()))
