"""Exact top-k search with integer BM25 scores, over k²-treaps of the term-document matrix.

The matrix is partitioned by document into tiles, each holding all terms of its documents. Tiles
are built and searched within their own partitions, so neither texts nor postings are shuffled, and
frequent terms do not become hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm import k2_treap
from shelfcast.llm.arrays import (
    to_list_array,
    positions_in_runs,
    release_memory,
    run_start_mask,
    iter_text_blocks,
)
from shelfcast.llm.expressions import select_id_and_text
from shelfcast.llm.skew import add_salt
from shelfcast.llm.workspace import Workspace
from shelfcast.operators.joins import SALT, broadcast_if_small, fan_out
from shelfcast.sources.scratch import stage_counted

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else 0x20 for b in range(256)
).lower()
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Terms are spaced this many rows apart, so each of the smallest cells holds one term's maximum.
_ROW_SPACING = 16


@dataclass(frozen=True)
class BM25Config:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in percent. All divisions round down.

    Given N documents with at least one term, total corpus length L, document length n, document
    frequency df and term frequency tf, a term adds its weight times its impact to the score::

        weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
        impact = 10**9 * tf / (1000 * tf + k1 * (100 - b + b * n * N / L))
    """

    k1: int = 12
    b: int = 25


@dataclass(frozen=True)
class LexicalIndex:
    """A plain DataFrame of index ``tiles`` and the count of ``documents`` that contain terms."""

    tiles: DataFrame
    documents: int

    @classmethod
    def of_tiles(cls, tiles: DataFrame) -> LexicalIndex:
        """Restore an index from previously saved tiles."""
        return cls(tiles, tiles.agg(F.sum(size("doc_ids"))).first()[0] or 0)


def build_index(
    docs: DataFrame, config: BM25Config = BM25Config(), tile_bytes: int = 4 << 20
) -> LexicalIndex:
    """Index every term of every text, lower-casing only A to Z.

    Each row is a document, so duplicate rows are counted and returned separately. Rows with a null
    id and texts without terms, such as null and empty ones, are skipped. Empty input produces an
    empty index. A tile is closed by the first text that brings it to ``tile_bytes``, so a very long
    text produces a correspondingly large tile. Only ``doc_id`` and ``text`` are read.
    """
    texts = select_id_and_text(docs).dropna()
    treap_columns = ", ".join(
        f"{name} {data_type}"
        for name, data_type in k2_treap.STORAGE_COLUMN_TYPES.items()
    )
    schema = StructType.fromDDL(
        f"doc_ids array<long>, terms array<string>, doc_counts array<int>, {treap_columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, tile_bytes):
            if tile := _build_tile(block, config, total_docs, total_terms):
                yield pa.RecordBatch.from_pydict(tile, arrow_schema)

    with Workspace(docs.sparkSession) as workspace:
        block_stats = texts.mapInArrow(
            _count_documents_and_terms, "documents long, length long"
        )
        total_docs, total_terms = (
            total or 0 for total in block_stats.groupBy().sum().first()
        )
        return LexicalIndex(
            workspace.keep(texts.mapInArrow(build_tiles, schema), "tiles"), total_docs
        )


def search(
    index: LexicalIndex, items: DataFrame, k: int = 20, block_terms: int = 10_000
) -> DataFrame:
    """Return the top ``k`` documents per item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``items`` has an ``item_id`` and a query ``text``, whose terms are weighted by their frequency.
    Ranks start at 1, ties are broken by ascending ``doc_id``, and documents that score 0 are
    excluded. Items with no terms or a null id return no rows. Items are deduplicated, and different
    texts with the same id form one query. Items are searched in blocks of about ``block_terms``
    terms.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reuse each block's top scores from the task's earlier tiles to prune later searches.
        get_top_scores = lru_cache(64)(
            lambda block_id, item_count: np.zeros((item_count, k), np.int64)
        )
        for batch in batches:
            for row_idx, block_id in enumerate(batch["block"].to_pylist()):
                tile = {name: batch[name][row_idx] for name in batch.column_names}
                yield _search_tile(tile, get_top_scores(block_id, len(tile["items"])))
        release_memory()

    hit_schema = (
        StructType([items.schema["item_id"]]).add("doc_id", "long").add("score", "long")
    )
    with Workspace(items.sparkSession) as workspace:
        query_terms, term_count = stage_counted(_count_item_terms(items), "item-terms")
        block_count = max(math.ceil(term_count / block_terms), 1)
        blocks = workspace.hold(
            _build_item_blocks(index, query_terms, term_count, block_count),
            "item-blocks",
        )
        block_ids = explode(sequence(lit(0), lit(block_count - 1)))
        tiles = index.tiles.drop("doc_counts").withColumn("block", block_ids)
        hits = fan_out(tiles, blocks, ["block"], term_count).mapInArrow(
            search_partition, hit_schema
        )
        partial_top_k = _select_top_k(add_salt(hits, "doc_id"), k, SALT)
        return workspace.keep(
            _select_top_k(partial_top_k, k).select(
                "item_id", "rank", "doc_id", "score"
            ),
            "ranks",
        )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened terms of all texts and the index of each term's source text."""
    _, offsets, data = texts.buffers()
    normalised = pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE))
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, normalised], 0, texts.offset
    )
    trimmed = pc.ascii_trim_whitespace(texts)
    term_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return term_lists.flatten(), term_lists.value_parent_indices().to_numpy()


def _count_documents_and_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        _, doc_indices = _extract_terms(block["text"])
        yield pa.record_batch(
            {
                "documents": [run_start_mask(doc_indices).sum()],
                "length": [len(doc_indices)],
            }
        )


def _build_tile(
    block: pa.RecordBatch, config: BM25Config, total_docs: int, total_terms: int
) -> dict | None:
    """Build one index row, sorting terms by frequency and documents by length, both descending.

    This clusters similar impacts, which keeps each cell's maximum a tight upper bound.
    """
    terms, doc_indices = _extract_terms(block["text"])
    if not len(terms):
        return None
    encoded = terms.dictionary_encode()
    doc_lengths = np.bincount(doc_indices, minlength=len(block))
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices
    )
    starts = np.flatnonzero(run_start_mask(occurrences))
    term_ids = occurrences[starts] >> 32
    doc_indices = occurrences[starts] & 0xFFFFFFFF
    term_freqs = np.diff(starts, append=len(occurrences))
    # Use Python integers, because document length times document count can overflow 64 bits.
    relative_lengths = [
        config.b * length * total_docs // total_terms for length in doc_lengths.tolist()
    ]
    norms = 100 - config.b + np.array(relative_lengths)
    impacts = 10**9 * term_freqs // (1000 * term_freqs + config.k1 * norms[doc_indices])

    doc_counts = np.bincount(term_ids)
    term_order, doc_order = (
        np.argsort(-n, kind="stable") for n in (doc_counts, doc_lengths)
    )
    rows = _ROW_SPACING * np.argsort(term_order)[term_ids]
    cols = np.argsort(doc_order)[doc_indices]
    list_columns = {
        "doc_ids": block["doc_id"].take(doc_order[: np.count_nonzero(doc_lengths)]),
        "terms": encoded.dictionary.take(term_order),
        "doc_counts": doc_counts[term_order].astype(np.int32),
    }
    treap = {
        name: [value] for name, value in k2_treap.build(rows, cols, impacts).items()
    }
    return {
        name: to_list_array([0, len(values)], values)
        for name, values in list_columns.items()
    } | treap


def _count_item_terms(items: DataFrame) -> DataFrame:
    lowercased = translate(
        col("text").cast("string"), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    terms = explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)).alias("term")
    texts = items.select("item_id", "text").dropna().distinct()
    return texts.select("item_id", terms).groupBy("item_id", "term").count()


def _build_item_blocks(
    index: LexicalIndex, query_terms: DataFrame, term_count: int, block_count: int
) -> DataFrame:
    """Return one row per ``block``, listing its ``items`` with their indexed terms and factors."""
    distinct_terms = broadcast_if_small(
        query_terms.select("term").distinct(), term_count
    )
    index_terms = index.tiles.select(inline(arrays_zip("terms", "doc_counts"))).toDF(
        "term", "df"
    )
    idf_weights = (
        index_terms.join(distinct_terms, "term", "left_semi")
        .groupBy("term")
        .agg(_idf_weight(index))
    )
    factor = (col("count") * col("weight")).alias("factor")
    return (
        query_terms.join(idf_weights, "term")
        .groupBy("item_id")
        .agg(collect_list(struct("term", factor)).alias("terms"))
        .groupBy(pmod(F.hash("item_id"), lit(block_count)).alias("block"))
        .agg(collect_list(struct("item_id", "terms")).alias("items"))
    )


def _idf_weight(index: LexicalIndex) -> Column:
    inverse_doc_freq = (2.0 * index.documents + 2) / (2 * F.sum("df") + 1)
    return floor(1000 * log(inverse_doc_freq)).alias("weight")


def _search_tile(tile: dict[str, pa.Scalar], top_scores: np.ndarray) -> pa.RecordBatch:
    items = tile["items"].values
    query_terms = items.field("terms").flatten()
    item_indices = items.field("terms").value_parent_indices()
    term_indices = pc.index_in(query_terms.field("term"), tile["terms"].values)
    is_indexed = term_indices.is_valid()
    queries, cols, scores = k2_treap.search(
        k2_treap.Treap.open(
            {name: tile[name].as_py() for name in k2_treap.STORAGE_COLUMN_TYPES}
        ),
        item_indices.filter(is_indexed).to_numpy(),
        _ROW_SPACING * term_indices.drop_null().to_numpy(),
        query_terms.field("factor").filter(is_indexed).to_numpy(),
        top_scores,
    )
    doc_ids = tile["doc_ids"].values.to_numpy()[cols]
    order = np.lexsort((doc_ids, -scores, queries))
    order = order[positions_in_runs(queries[order]) < top_scores.shape[1]]
    item_ids = items.field("item_id").take(queries[order])
    return pa.record_batch(
        {"item_id": item_ids, "doc_id": doc_ids[order], "score": scores[order]}
    )


def _select_top_k(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy("item_id", *partition_cols).orderBy(
        desc("score"), "doc_id"
    )
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
