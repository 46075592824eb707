"""Near-duplicate detection using MinHash LSH, exact verification and connected components.

Candidate pairs are never materialised. Documents with identical shingle sets are deduplicated
first. Buckets with the same minimum document id (the leader) form a candidate group, whose texts
are compared in a task that returns only a spanning forest of the verified links. A group too large
for one task is processed in two passes: overlapping blocks connect most of a duplicate cluster in
linear time, and then only the documents outside the largest component are compared with all
others, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import matrix_to_list_array, iter_text_blocks
from shelfcast.llm.components import connected_components
from shelfcast.llm.expressions import select_id_and_text
from shelfcast.llm.minhash import MinHasher
from shelfcast.llm.skew import (
    filter_by_ids,
    get_shuffle_partitions,
    with_group_aggregates,
)
from shelfcast.llm.workspace import Workspace

# A document's weight is its shingle count plus this overhead, which also caps documents per block.
_DOCUMENT_WEIGHT = 1_000
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"
_TILE_KEY = ["leader", "tile"]


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_weight: int = 1_000_000,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lower-cased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``threshold``. Every link is verified on
    the full sets, and a link is missed with probability at most ``miss_rate``. ``component_id`` is
    the minimum id in the connected component, and only that document is ``kept``. ``block_weight``
    limits the shingles held by a task and does not affect the result.

    A text with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have no
    shingles and are never linked. Rows that share an id are treated as one document with several
    texts. A row with a null id is kept and has no component. Empty input returns an empty
    DataFrame. Task memory grows with the longest text.
    """
    hasher = MinHasher(threshold, shingle_words, miss_rate)
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.hold(_compute_sketches(texts, hasher), "sketches")
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        members = workspace.hold(
            _build_candidate_groups(valid_sketches), "neighbourhoods"
        )
        member_texts = filter_by_ids(texts, members)

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            return _verify_candidate_links(tiles.join(member_texts, "doc_id"), hasher)

        links = verify_tiles(_build_overlapping_tiles(members, block_weight)).union(
            _link_exact_duplicates(valid_sketches)
        )
        components = connected_components(
            workspace, workspace.hold(links.distinct(), "links")
        )

        oversized_groups = members.filter(col("total_weight") > block_weight)
        if not oversized_groups.isEmpty():
            tiles = workspace.hold(
                _build_remaining_tiles(
                    _add_component_labels(oversized_groups, components), block_weight
                ),
                "tiles",
            )
            if not tiles.isEmpty():
                links = components.union(
                    workspace.hold(verify_tiles(tiles).distinct(), "links")
                )
                components = connected_components(workspace, links)

        labelled = _add_component_labels(
            sketches.select("doc_id", "n_shingles"), components
        )
        result = labelled.withColumnRenamed("label", "component_id")
        is_canonical = col("doc_id").eqNullSafe(col("component_id"))
        return workspace.keep(
            result.withColumn("kept", is_canonical), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, **options
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, with all columns, one row per id."""
    dedup_results = find_near_duplicates(docs, threshold, **options).dropna(
        subset="doc_id"
    )
    id_counts = dedup_results.groupBy("doc_id", "kept").count()
    with Workspace(docs.sparkSession) as workspace:
        duplicate_ids = workspace.keep(
            id_counts.filter(~col("kept") | (col("count") > 1)), "duplicates"
        )
    unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
    multi_row_ids = duplicate_ids.filter("kept")
    if multi_row_ids.isEmpty():
        return unique_docs
    canonical_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, multi_row_ids)
        .groupBy("doc_id")
        .agg(canonical_row)
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingle_sets = hasher.shingle_sets(block["text"])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": matrix_to_list_array(
                        hasher.buckets(hasher.signatures(shingle_sets))
                    ),
                }
            )

    return texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each document to the lowest-id document with an identical shingle set."""
    members = _add_group_leaders(sketches.select("doc_id", "digest"), "digest")
    duplicates = members.filter(col("doc_id") > col("leader"))
    return duplicates.select(col("doc_id").alias("high"), col("leader").alias("low"))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Keep the lowest id per shingle set and emit it once per leader of its shared buckets."""
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        (first("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        first("buckets").alias("buckets"),
    )
    bucket_entries = unique_sketches.select(
        "doc_id", "weight", explode("buckets").alias("bucket")
    )
    members = (
        _add_group_leaders(bucket_entries, "bucket")
        .select("leader", "doc_id", "weight")
        .distinct()
    )
    aggregates = {"total_weight": F.sum("weight")}
    return with_group_aggregates(members, ["leader"], aggregates, spread_by="doc_id")


def _add_group_leaders(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is shared by multiple documents, adding the minimum id as ``leader``."""
    aggregates = {"leader": F.min("doc_id"), "last": F.max("doc_id")}
    is_shared = col("leader") < col("last")
    return with_group_aggregates(
        df, [key], aggregates, spread_by="doc_id", having=is_shared
    )


def _add_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.select(col("high").alias("doc_id"), "low")
    label = coalesce("low", "doc_id")
    return df.join(roots, "doc_id", "left").withColumn("label", label).drop("low")


def _assign_block(num_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "leader", lit(seed)), num_blocks)


def _build_overlapping_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign one tile per group, splitting oversized groups by hashing each member to two tiles."""
    total_weight = col("total_weight")
    num_blocks = when(
        total_weight > block_weight, ceil(2 * total_weight / block_weight)
    ).otherwise(1)
    tiles = array_distinct(
        array(_assign_block(num_blocks, 1), _assign_block(num_blocks, 2))
    )
    return members.select(
        "leader", "doc_id", col("doc_id").alias("label"), tiles.alias("tiles")
    )


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles that compare each member outside the largest component with all other members.

    The ``bulk`` column identifies each group's largest component by weight.
    """
    weighted_members = with_group_aggregates(
        members,
        ["leader", "label"],
        {"label_weight": F.sum("weight")},
        spread_by="doc_id",
    )
    aggregates = {
        "bulk": F.max(struct("label_weight", "label")),
        "total": F.max("total_weight"),
    }
    remaining_weight = col("total") - col("bulk.label_weight")
    unresolved_groups = with_group_aggregates(
        weighted_members, ["leader"], aggregates, "doc_id", having=remaining_weight > 0
    )

    # Number the remaining members' blocks first, then those of the largest component.
    num_remaining_blocks = ceil(2 * remaining_weight / block_weight)
    num_bulk_blocks = ceil(2 * col("bulk.label_weight") / block_weight)
    in_bulk = col("label") == col("bulk.label")
    block_id = when(
        in_bulk, num_remaining_blocks + _assign_block(num_bulk_blocks)
    ).otherwise(_assign_block(num_remaining_blocks))
    num_paired_blocks = when(in_bulk, num_remaining_blocks).otherwise(
        num_remaining_blocks + num_bulk_blocks
    )
    tiles = transform(
        sequence(lit(0), num_paired_blocks - 1),
        lambda other_id: greatest(block_id, other_id) * num_remaining_blocks
        + least(block_id, other_id),
    )
    return unresolved_groups.select("leader", "doc_id", "label", tiles.alias("tiles"))


def _verify_candidate_links(members: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return verified links between labels, at most one per label in each tile."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        merged = hasher.merge_labels(tile["text"].combine_chunks(), labels)
        high, first_indices = np.unique(labels[merged < labels], return_index=True)
        return pa.table({"high": high, "low": merged[merged < labels][first_indices]})

    tile_members = members.select(
        "leader", explode("tiles").alias("tile"), "label", "text"
    )
    tiles = tile_members.repartition(
        get_shuffle_partitions(tile_members), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(find_tile_links, "high long, low long")
