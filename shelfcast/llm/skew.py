"""Joins and aggregations for skewed data, where one key may hold a large fraction of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
)

from shelfcast.operators.joins import BROADCAST_ROWS, SALT, broadcast_if_small

# Every task collects the set of salts it saw for each key, so the salt count must stay small.
_MAX_SALTS = 1_024


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a salt column that spreads each key's rows over at most half the shuffle partitions."""
    n_salts = min(max(get_shuffle_partitions(df) // 2, 1), _MAX_SALTS)
    return df.withColumn(SALT, pmod(F.hash(spread_by), lit(n_salts)))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window function, this does not shuffle a whole group to one partition: aggregates are
    combined map-side and joined back once per salt the group uses. Rows with null keys are dropped.
    """
    df = add_salt(df, spread_by)
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    groups = df.groupBy(*keys).agg(*aggregates, collect_set(SALT).alias(SALT))
    if having is not None:
        groups = groups.filter(having)
    return df.join(groups.withColumn(SALT, explode(SALT)), [*keys, SALT]).drop(SALT)


def skew_aware_join(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join ``df`` with ``groups``, which has one row per key with that key's row ``count``.

    Hot keys, with more than a quarter of an average partition's rows, are joined without a shuffle.
    There are at most four per partition, so they can be broadcast. This takes more stages than
    ``with_group_aggregates``, but is much faster when there are many keys and nearly all are rare.
    """
    max_hot_keys = min(4 * get_shuffle_partitions(df), BROADCAST_ROWS)
    is_hot = col("count") > df.count() // max_hot_keys
    hot_groups = broadcast(groups.filter(is_hot))
    cold_joined = df.join(hot_groups, key, "left_anti").join(
        groups.filter(~is_hot), key
    )
    return df.join(hot_groups, key).unionByName(cold_joined)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi or anti join on ``doc_id``, broadcasting the ids if possible to avoid shuffling texts.

    The ids are counted eagerly. If there are too many, they are packed into one bitmask per 64
    consecutive ids and recounted, so up to 64 times as many can be broadcast when ids are dense.
    """
    doc_id = col("docs.doc_id").cast("long")
    lookup_id = col("listed.doc_id").cast("long")
    lookup = ids.select("doc_id").alias("listed")
    join_condition = doc_id == lookup_id
    if (count := lookup.count()) > BROADCAST_ROWS:
        # Only the lowest six bits of the shift amount are used.
        bit = call_function(
            "shiftleft", lit(1).cast("long"), (lookup_id % 64).cast("int")
        )
        blocks = lookup.groupBy(shiftright(lookup_id, 6).alias("block"))
        lookup = blocks.agg(bit_or(bit).alias("mask")).alias("listed")
        is_set = getbit("listed.mask", pmod(doc_id, lit(64)).cast("int")) == 1
        join_condition = (shiftright(doc_id, 6) == col("listed.block")) & is_set
        count = lookup.count()
    return docs.alias("docs").join(
        broadcast_if_small(lookup, count), join_condition, how
    )


def with_text(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto ``df`` (one row per ``doc_id``), using the max text for duplicate ids."""
    texts = texts.repartition(get_shuffle_partitions(texts), "doc_id")
    return texts.groupBy("doc_id").agg(F.max("text").alias("text")).join(df, "doc_id")
