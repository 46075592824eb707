"""Persisted sales history, partitioned by item shard so lookups benefit from partition pruning."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from shelfcast.columns import ITEM
from shelfcast.operators.grid import Grid
from shelfcast.operators.history import SalesHistory
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.parallel import run_concurrently
from shelfcast.sources.files import Location
from shelfcast.sources.scratch import observe_row_count

SHARD = "item_shard"
# The shard count is the full grid's bucket count, clamped to this range.
MIN_SHARDS, MAX_SHARDS = 16, 4_096

_SHARDED_TABLES = ("totals", "items")
_COUNTED_TABLES = ("shop_lags", "category_lags")


@dataclass(frozen=True)
class StoredHistory:
    """Item-keyed tables are partitioned by shard. The others do not grow with the item count."""

    tables: Mapping[str, DataFrame]
    shape: Mapping

    @staticmethod
    def write(history: SalesHistory, folder: Location) -> None:
        """Write the history's tables and metadata to a new folder."""
        num_buckets = history.grid.bucket_count
        num_shards = min(max(num_buckets, MIN_SHARDS), MAX_SHARDS)
        tables = {name: getattr(history, name) for name in (*_SHARDED_TABLES, "shops")}
        tables |= {name: getattr(history, name)[0] for name in _COUNTED_TABLES}
        tables["active"] = history.grid.shops

        def write_table(name: str, df: DataFrame) -> dict:
            if partition_cols := [SHARD] if name in _SHARDED_TABLES else None:
                df = df.withColumn(SHARD, _item_shard(num_shards)).hint(
                    "rebalance", SHARD
                )
            observed_df, get_row_count = observe_row_count(df)
            observed_df.write.parquet((folder / name).path, partitionBy=partition_cols)
            return {"schema": df.schema.jsonValue(), "rows": get_row_count()}

        table_infos = run_concurrently(
            *(partial(write_table, *table) for table in tables.items())
        )
        metadata = {
            "months": sorted(history.months),
            "offsets": history.offsets,
            "shards": num_shards,
        }
        metadata |= {
            "buckets": num_buckets,
            "tables": dict(zip(tables, table_infos, strict=True)),
        }
        (folder / "history.json").create_json(metadata)

    @classmethod
    def open(cls, folder: Location) -> StoredHistory:
        def read_table(name: str, schema: dict) -> DataFrame:
            reader = folder.spark.read.schema(StructType.fromJson(schema))
            return reader.parquet((folder / name).path)

        metadata = (folder / "history.json").read_json()
        tables = {
            name: read_table(name, info["schema"])
            for name, info in metadata["tables"].items()
        }
        return cls(tables, metadata)

    def of_items(self, items: DataFrame) -> SalesHistory:
        """Load the history needed for the given ``item_id`` values, reading only their shards."""
        metadata, tables, item_ids = (
            self.shape,
            self.tables,
            items.select(ITEM).distinct(),
        )
        row_counts = {name: info["rows"] for name, info in metadata["tables"].items()}
        items_per_shard = dict(
            item_ids.groupBy(_item_shard(metadata["shards"])).count().collect()
        )
        item_ids = broadcast_if_small(item_ids, sum(items_per_shard.values()))
        shard_filter = col(SHARD).isin(list(items_per_shard))
        totals, catalog_items = (
            tables[name]
            .filter(shard_filter)
            .drop(SHARD)
            .join(item_ids, ITEM, "left_semi")
            for name in _SHARDED_TABLES
        )
        num_buckets = math.ceil(
            metadata["buckets"] * len(items_per_shard) / metadata["shards"]
        )
        return SalesHistory(
            Grid.part_of(totals, tables["active"], row_counts["active"], num_buckets),
            totals,
            broadcast_if_small(tables["shops"], row_counts["shops"]),
            catalog_items,
            *((tables[name], row_counts[name]) for name in _COUNTED_TABLES),
            frozenset(metadata["months"]),
            tuple(metadata["offsets"]),
        )


def _item_shard(num_shards: int) -> Column:
    # Use a different hash than the item buckets, or a shard's items would all land in one task.
    return pmod(F.hash(col(ITEM).cast("bigint")), lit(num_shards))
