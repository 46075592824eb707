"""The zero-filled grid: the cross join of each month's active shops and items (those with sales).

The grid is many times larger than the sales, so it is built without a shuffle. Grid means are
computed from sales sums and shop and item counts. To build its rows, the sales are bucketed by
item; each task expands its items across the month's shops and joins them to the sales in the same
bucket. An item has at most one row per month and shop, regardless of its sales volume. Large
chains are also partitioned by shop; see ``layouts``.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from copy import copy
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, when

from shelfcast.columns import ITEM, MONTH, PAIR_ID, SHOP, UNITS, mean_column_name
from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.periods import in_months
from shelfcast.operators.joins import (
    are_few,
    broadcast_if_small,
    fan_out,
    salted_lookup,
)
from shelfcast.operators.lags import lag_column, lag_table
from shelfcast.operators.layouts import (
    BUCKET,
    Layout,
    ItemBucketLayout,
    TiledLayout,
    colocated_join,
)
from shelfcast.parallel import run_concurrently
from shelfcast.sources.scratch import stage, stage_counted

# Spark plans a single partition differently; using two keeps small inputs on the usual query plan.
_MIN_BUCKETS = 2

# Grid rows per task: enough to amortize task overhead, but few enough to avoid spilling. A task's
# joins and sorts use about 1 KB per row in total.
MIN_BUCKET_ROWS = 100_000
MAX_BUCKET_ROWS = 800_000

# Each bucket writes one file per month. Above this limit, small files cost more than a shuffle.
MAX_FILES_PER_MONTH = 5_000

# Item range boundaries are quantiles of a 1-in-N sample of the cells.
_BOUNDARY_STEP = 100


def check_key_lists(key_lists: Sequence[Sequence[str]]) -> None:
    for keys in key_lists:
        if len(keys) not in (2, 3) or keys[0] != MONTH or len(set(keys)) < len(keys):
            raise ValueError(
                f"expected {MONTH} and one or two more keys, got {list(keys)}"
            )


class Grid:
    """The dense month-shop-item grid for a sales DataFrame.

    Args:
        sales: ``month_id``, ``shop_id``, ``item_id`` and ``item_cnt_month``. Means accept multiple
            rows per cell; ``cells`` and ``lagged_cells`` require monthly totals.
        shop_attributes: One row per ``shop_id``, with grouping or descriptive columns.
        item_attributes: One row per ``item_id``, with grouping or descriptive columns.
    """

    def __init__(
        self,
        sales: DataFrame,
        shop_attributes: DataFrame | None = None,
        item_attributes: DataFrame | None = None,
    ) -> None:
        self.sales = sales
        self._shop_attributes = shop_attributes
        self._item_attributes = item_attributes

    @classmethod
    def part_of(
        cls, sales: DataFrame, shops: DataFrame, shop_months: int, buckets: int
    ) -> Grid:
        """Create a grid for a subset of a larger grid's items, reusing its active ``shops``."""
        grid = cls(sales)
        grid._counted_shops, grid.bucket_count = (shops, shop_months), max(
            buckets, _MIN_BUCKETS
        )
        return grid

    @property
    def shops(self) -> DataFrame:
        """Each month's active shops with their attributes."""
        return self._counted_shops[0]

    @property
    def shop_months(self) -> int:
        """The row count of ``shops``, which determines whether it is broadcast."""
        return self._counted_shops[1]

    @cached_property
    def _counted_shops(self) -> tuple[DataFrame, int]:
        shops = self.sales.select(MONTH, SHOP).distinct()
        if self._shop_attributes is not None:
            shops = shops.join(self._shop_attributes, SHOP, "left")
        return stage_counted(shops, "active-shops")

    @cached_property
    def bucket_count(self) -> int:
        """The number of tasks that build the grid, based on its estimated size."""
        counts = [approx_count_distinct(key, rsd=0.07) for key in (SHOP, ITEM)]
        monthly_sizes = self.sales.groupBy(MONTH).agg(
            (counts[0] * counts[1]).alias("rows")
        )
        row_count = monthly_sizes.agg(F.sum("rows")).first()[0] or 1
        cores = self.sales.sparkSession.sparkContext.defaultParallelism
        core_aligned_count = cores * math.ceil(row_count / MAX_BUCKET_ROWS / cores)
        return max(
            min(core_aligned_count, math.ceil(row_count / MIN_BUCKET_ROWS)),
            _MIN_BUCKETS,
        )

    @cached_property
    def strips(self) -> ItemBucketLayout:
        return ItemBucketLayout(self.bucket_count)

    def in_ranges(self, months: Collection[int]) -> tuple[Grid, DataFrame]:
        """Return a copy range-partitioned by item, and its cells in ``months`` without measures.

        The ranges hold similar numbers of these cells. ``shops`` must be small enough to broadcast.
        """
        sales = self.sales.filter(in_months(months)).dropna(subset=UNITS)
        items = stage(sales.select(MONTH, ITEM).distinct(), "active-items")
        cells = self.strips.join(self.by_item(items), self.shops, [MONTH], "inner")
        sample = cells.filter(F.hash(MONTH, SHOP, ITEM) % _BOUNDARY_STEP == 0)
        range_grid, count = copy(self), self.bucket_count
        bounds = sample.approxQuantile(
            ITEM, [n / count for n in range(1, count)], 0.02 / count
        )
        range_grid.strips = ItemBucketLayout(
            count, tuple(sorted(set(bounds))) or (0.0,)
        )
        items = range_grid._with_item_attributes(range_grid.by_item(items))
        return range_grid, range_grid.strips.join(items, self.shops, [MONTH], "inner")

    def by_item(self, rows: DataFrame) -> DataFrame:
        """Repartition by item bucket, so aggregations and joins keyed on it need no shuffle."""
        return self.strips.place(rows)

    def layout(self, *lookup_sizes: int) -> Layout:
        """Choose the cells' partitioning, given the row counts of lookups with no item key."""
        if all(map(are_few, (self.shop_months, *lookup_sizes))):
            return self.strips
        return TiledLayout.cut(self.shops.drop(MONTH).distinct(), self.bucket_count)

    def for_monthly_files(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows if a month-partitioned write would otherwise create too many files."""
        return (
            rows.hint("rebalance", MONTH)
            if self.bucket_count > MAX_FILES_PER_MONTH
            else rows
        )

    def with_shop_attributes(self, sales: DataFrame) -> DataFrame:
        return sales.join(
            broadcast_if_small(self.shops, self.shop_months), [MONTH, SHOP]
        )

    def cells(self, measures: Sequence[str]) -> DataFrame:
        """Return every cell with its attributes and measures, zero-filled where nothing sold."""
        layout = self.layout()
        sales = self.sales.select(MONTH, SHOP, ITEM, *measures)
        return self._filled(layout, sales, measures).drop(layout.column)

    def lagged_cells(
        self,
        measure: str,
        offsets: Collection[int],
        months: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the cells in ``months`` with a measure and its lags, zero-filled where missing."""
        all_offsets, layout = {0, *offsets}, self.layout()
        series_keys = [SHOP, ITEM, layout.column]
        lags = lag_table(
            layout.place(self.sales), [measure], series_keys, all_offsets, months
        )
        lag_cols = [lag_column(measure, offset) for offset in all_offsets]
        cells = self._filled(layout, lags, lag_cols, months).drop(layout.column)
        return cells.withColumn(measure, col(lag_column(measure, 0)))

    def shop_counts(self, keys: Sequence[str] = ()) -> DataFrame:
        """Count active shops as ``shop_count`` by month and ``keys``, excluding null keys."""
        return broadcast_if_small(
            _count_groups(self.shops, keys, "shop_count"), self.shop_months
        )

    def sold_means(self, keys: Sequence[str]) -> DataFrame:
        """Compute ``cell_count`` and ``mean_units`` for each month and group with sales.

        Cells without sales are included but never materialized, since a group's cell count is its
        shop count times its item count. Cells with a null key are excluded.
        """
        shop_keys, item_keys = self._split(keys)
        groups = self._sold_units(keys)
        cell_count = lit(1).cast("long")
        if SHOP not in keys:
            groups = groups.join(self.shop_counts(shop_keys), [MONTH, *shop_keys])
            cell_count *= col("shop_count")
        if ITEM not in keys:
            groups = groups.join(self._item_counts(item_keys), [MONTH, *item_keys])
            cell_count *= col("item_count")
        return _with_means(groups, keys, cell_count)

    def means(self, keys: Sequence[str]) -> DataFrame:
        """Compute the same statistics as ``sold_means``, including groups with no sales."""
        shop_keys, item_keys = self._split(keys)
        if not shop_keys or not item_keys:
            return self.sold_means(keys)
        items = self._item_counts(item_keys)
        shops = self.shop_counts(shop_keys)
        sums = self._sold_units(keys)
        if ITEM in keys:
            groups = fan_out(self.by_item(items), shops, [MONTH], self.shop_months)
            joined = colocated_join(
                groups, self.by_item(sums), MONTH, *(k for k in keys if k != ITEM)
            )
        else:
            groups = fan_out(items, shops, [MONTH], self.shop_months)
            joined = groups.join(sums, [MONTH, *keys], "left")
        return _with_means(joined, keys, col("shop_count") * col("item_count"))

    def cells_with_means(self, key_lists: Sequence[Sequence[str]]) -> DataFrame:
        """Return every cell with its units and group means. A mean is null if any key is null.

        Each key list is ``month_id`` followed by one or two shop or item columns.
        """
        check_key_lists(key_lists)
        means = [self.sold_means(keys[1:]).drop("cell_count") for keys in key_lists]
        lookups, layout = self._laid_out(means)
        cells = self._filled(
            layout, self.sales.select(MONTH, SHOP, ITEM, UNITS), [UNITS]
        )
        for keys, (lookup, _) in zip(key_lists, lookups, strict=True):
            has_keys = col(keys[1]).isNotNull() & col(keys[-1]).isNotNull()
            cells = (
                layout.join(cells, lookup, [*keys[1:], MONTH])
                .withColumn(
                    mean_column_name(keys[1:]),
                    when(has_keys, null_to_zero("mean_units")),
                )
                .drop("mean_units")
            )
        return cells.drop(layout.column)

    def series_lags(
        self,
        series: Mapping[str, Sequence[str]],
        offsets: Collection[int],
        pairs: DataFrame,
        pair_month: int,
    ) -> DataFrame:
        """Return every cell, plus ``pairs`` as rows of ``pair_month``, with lagged series means.

        ``series`` maps each name to its keys, and the lag columns are ``<name>_lag_<offset>``.
        A lag is 0 where a key is null or the series had no cells in that month.
        """
        lag_cols = [lag_column(name, offset) for name in series for offset in offsets]

        def build_lags(
            name: str, means: DataFrame, months: Collection[int]
        ) -> DataFrame:
            keys = [*series[name], BUCKET] if ITEM in series[name] else series[name]
            lags = lag_table(self.by_item(means), ["mean_units"], keys, offsets, months)
            return lags.toDF(
                *(column.replace("mean_units", name) for column in lags.columns)
            )

        def build_lookup(name: str, keys: Sequence[str]) -> DataFrame:
            """Build a lookup. Lagging adds rows, so item lags are deferred until after bucketing."""
            means = self.sold_means(keys).drop("cell_count")
            return (
                means
                if ITEM in keys
                else build_lags(name, means, range(pair_month + 1))
            )

        lookups, layout = self._laid_out(
            [build_lookup(name, keys) for name, keys in series.items()]
        )
        cells = self._bare_cells(layout)
        for (name, keys), (table, _) in zip(series.items(), lookups, strict=True):
            lags = (
                build_lags(name, table, range(pair_month + 1))
                if ITEM in keys
                else table
            )
            cells = layout.join(cells, lags, [*keys, MONTH])

        def enrich_pairs(rows: DataFrame) -> DataFrame:
            if self._shop_attributes is not None:
                rows = rows.join(self._shop_attributes, SHOP, "left")
            rows = self.by_item(rows.withColumn(MONTH, lit(pair_month)))
            rows = self._with_item_attributes(rows)
            for (name, keys), (table, size) in zip(
                series.items(), lookups, strict=True
            ):
                if ITEM in keys:
                    lags = build_lags(name, table, [pair_month])
                    rows = colocated_join(
                        rows, lags, MONTH, *(k for k in keys if k != ITEM)
                    )
                else:
                    rows = rows.join(
                        broadcast_if_small(table, size), [MONTH, *keys], "left"
                    )
            return rows.drop(BUCKET)

        future = salted_lookup(pairs, [ITEM, SHOP], PAIR_ID, enrich_pairs)
        rows = cells.drop(layout.column).unionByName(future, allowMissingColumns=True)
        return rows.fillna(0, subset=lag_cols)

    def _laid_out(
        self, tables: Sequence[DataFrame]
    ) -> tuple[list[tuple[DataFrame, int]], Layout]:
        """Materialize and count the tables, and choose a layout for joining the cells to them."""
        lookups = run_concurrently(
            *(partial(stage_counted, table, "lookup") for table in tables)
        )
        return lookups, self.layout(
            *(size for table, size in lookups if ITEM not in table.columns)
        )

    def _filled(
        self,
        layout: Layout,
        values: DataFrame,
        fill_cols: Sequence[str],
        months: Collection[int] | None = None,
    ) -> DataFrame:
        cells = layout.join(
            self._bare_cells(layout, months), values, [ITEM, MONTH, SHOP]
        )
        return cells.fillna(0, subset=list(fill_cols))

    def _bare_cells(
        self, layout: Layout, months: Collection[int] | None = None
    ) -> DataFrame:
        sales = self.sales if months is None else self.sales.filter(in_months(months))
        items = self.by_item(sales).select(MONTH, ITEM, BUCKET).distinct()
        items = layout.place(self._with_item_attributes(items))
        return layout.join(items, self.shops, [MONTH], "inner")

    def _with_item_attributes(self, rows: DataFrame) -> DataFrame:
        if self._item_attributes is None:
            return rows
        return colocated_join(rows, self.by_item(self._item_attributes))

    def _split(self, keys: Sequence[str]) -> tuple[list[str], list[str]]:
        shop_columns = (
            [SHOP] if self._shop_attributes is None else self._shop_attributes.columns
        )
        item_columns = (
            [ITEM] if self._item_attributes is None else self._item_attributes.columns
        )
        shop_keys = [key for key in keys if key in shop_columns]
        item_keys = [key for key in keys if key in item_columns]
        if sorted(shop_keys + item_keys) != sorted(keys):
            raise ValueError(
                f"each of {list(keys)} must describe either shops or items"
            )
        return shop_keys, item_keys

    def _with_item_keys(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        return rows.join(self._item_attributes, ITEM) if set(keys) - {ITEM} else rows

    def _item_counts(self, keys: Sequence[str]) -> DataFrame:
        items = self._with_item_keys(self.sales.select(MONTH, ITEM).distinct(), keys)
        return _count_groups(items, keys, "item_count")

    def _sold_units(self, keys: Sequence[str]) -> DataFrame:
        shop_keys, item_keys = self._split(keys)
        sales = (
            self.with_shop_attributes(self.sales)
            if set(shop_keys) - {SHOP}
            else self.sales
        )
        grouped = (
            self._with_item_keys(sales, item_keys)
            .dropna(subset=keys)
            .groupBy(MONTH, *keys)
        )
        return grouped.agg(F.sum(UNITS).alias("units"))


def _count_groups(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    group_keys = [MONTH, *keys]
    return (
        rows.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias(name))
    )


def _with_means(
    groups: DataFrame, keys: Sequence[str], cell_count: Column
) -> DataFrame:
    mean = null_to_zero("units") / cell_count
    return groups.select(
        MONTH, *keys, cell_count.alias("cell_count"), mean.alias("mean_units")
    )
