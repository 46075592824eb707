"""Partitioning strategies for the grid that let tables be joined to it without shuffling it.

When the shop tables are small, they are broadcast and the grid is partitioned by item bucket only.
For larger chains, it is partitioned into tiles: one item bucket by one band of shops. Every table
is then co-partitioned with the tiles, so each partition stays small regardless of chain size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.columns import ITEM, SHOP
from shelfcast.operators.encoding import build_sorted_dictionary
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.sources.scratch import stage_counted

BUCKET = "item_bucket"
TILE = "tile"
_BAND = "shop_band"

# Item rows are replicated to every band, so the grid is this many times larger than all replicas.
SHOPS_PER_BAND = 32


def colocated_join(df: DataFrame, table: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join two DataFrames co-partitioned by item bucket, without a shuffle.

    The item is the first join key because sorting is fastest with a high-cardinality leading key.
    """
    return df.join(table.hint("merge"), [ITEM, *extra_keys, BUCKET], "left")


@dataclass(frozen=True)
class ItemBucketLayout:
    """One partition per item bucket. The caller must ensure tables without an item key are small.

    If ``borders`` is set, items are range-partitioned by id on those ascending boundaries.
    """

    buckets: int
    borders: tuple[float, ...] = ()

    def place(self, table: DataFrame) -> DataFrame:
        """Repartition by item bucket, so aggregations and joins keyed on it need no shuffle.

        Spark would reshuffle hash-partitioned rows for each join with keys besides the item, but
        preserves partitioning by explicit partition id.
        """
        if BUCKET in table.columns or ITEM not in table.columns:
            return table
        return self._with_bucket(table).repartitionById(self.buckets, BUCKET)

    def place_once(self, table: DataFrame) -> DataFrame:
        """Like ``place``, for an item-keyed table read by several branches of one query plan.

        Column pruning and inferred null filters would give each branch its own shuffle. Packing
        the rows and making the bucket non-nullable lets all branches reuse one exchange.
        """
        if BUCKET in table.columns:
            return table
        row = array(struct(*table.columns))
        bucket = coalesce(BUCKET, lit(0))
        packed_df = self._with_bucket(table).select(
            row.alias("row"), bucket.alias(BUCKET)
        )
        return packed_df.repartitionById(self.buckets, BUCKET).select(
            inline("row"), BUCKET
        )

    def join(
        self, df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a table to an already partitioned ``df`` without shuffling ``df``."""
        if ITEM not in table.columns:
            return df.join(broadcast(table), list(keys), how)
        return df.join(self.place(table).hint("merge"), [*keys, BUCKET], how)

    @property
    def column(self) -> str:
        return BUCKET

    def in_waves(self, table: DataFrame, max_batches: int) -> list[DataFrame]:
        """Split an item-keyed table along ``borders`` into at most ``max_batches`` DataFrames."""
        step = math.ceil((len(self.borders) + 1) / max_batches)
        if not (boundaries := self.borders[step - 1 :: step]):
            return [table]
        item = coalesce(col(ITEM).cast("double"), lit(-math.inf))
        ranges = pairwise([-math.inf, *boundaries, math.inf])
        return [table.filter((item >= low) & (item < high)) for low, high in ranges]

    def _with_bucket(self, table: DataFrame) -> DataFrame:
        if not self.borders:
            return table.withColumn(BUCKET, _item_bucket(self.buckets))
        splits = [-math.inf, *self.borders, math.inf]
        bucketed_df = Bucketizer(
            splits=splits, inputCol=ITEM, outputCol=BUCKET
        ).transform(table)
        return bucketed_df.withColumn(BUCKET, coalesce(col(BUCKET).cast("int"), lit(0)))


@dataclass(frozen=True)
class TiledLayout:
    """One partition per item bucket and shop band. ``shops`` maps each shop to its band."""

    buckets: int
    bands: int
    shops: DataFrame

    @classmethod
    def cut(cls, shops: DataFrame, min_tiles: int) -> TiledLayout:
        """Build a layout of at least ``min_tiles`` tiles from one row of attributes per shop.

        Shops with equal attributes sort together, so city-level rows are replicated to few bands.
        """
        attribute_hash = xxhash64(lit(0), *shops.drop(SHOP).columns).alias("alike")
        ranks = build_sorted_dictionary(shops.select(attribute_hash, SHOP), "rank")
        band = floor(col("rank") / SHOPS_PER_BAND).cast("int").alias(_BAND)
        banded_df, num_shops = stage_counted(
            shops.join(ranks, SHOP).select(*shops.columns, band), "bands"
        )
        num_bands = max(math.ceil(num_shops / SHOPS_PER_BAND), 1)
        return cls(math.ceil(min_tiles / num_bands), num_bands, banded_df)

    def place(self, table: DataFrame) -> DataFrame:
        """Repartition by tile, replicating each row to every tile it can join to."""
        if TILE in table.columns:
            return table
        shared_columns = [key for key in self.shops.columns if key in table.columns]
        if keys := [SHOP] if SHOP in shared_columns else shared_columns:
            bands = self.shops.select(*keys, _BAND).distinct()
            table = table.join(
                broadcast_if_small(bands, self.bands * SHOPS_PER_BAND), keys
            )
        else:
            table = table.withColumn(_BAND, _explode_range(self.bands))
        bucket = (
            _item_bucket(self.buckets)
            if ITEM in table.columns
            else _explode_range(self.buckets)
        )
        tiled_df = table.withColumn(BUCKET, bucket)
        tiled_df = tiled_df.withColumn(TILE, col(BUCKET) * self.bands + col(_BAND))
        return tiled_df.drop(BUCKET, _BAND).repartitionById(
            self.buckets * self.bands, TILE
        )

    def join(
        self, df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join a table to an already partitioned ``df`` without shuffling ``df``."""
        return df.join(self.place(table).hint("merge"), [*keys, TILE], how)

    @property
    def column(self) -> str:
        return TILE


Layout = ItemBucketLayout | TiledLayout


def _item_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64(ITEM), lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
