"""Lagged sales features for grid cells and shop-item pairs to forecast."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit

from shelfcast import columns as c
from shelfcast.columns import (
    CATEGORY,
    CITY,
    ITEM,
    MEASURES,
    MONTH,
    PAIR_ID,
    SHOP,
    UNITS,
)
from shelfcast.functions.periods import in_months
from shelfcast.operators.dimensions import Dimensions, add_first_sale
from shelfcast.operators.grid import Grid
from shelfcast.operators.joins import are_few, broadcast_if_small, salted_lookup
from shelfcast.operators.lags import lag_column, lag_table, source_months
from shelfcast.operators.layouts import BUCKET, Layout, colocated_join
from shelfcast.parallel import run_concurrently, with_parallelism_for_rows
from shelfcast.settings import Settings
from shelfcast.sources.scratch import stage, stage_counted

# SQL templates for each measure at a lag of k months, over the joined lag tables. Shop counts are
# null for months in which the shop had no sales: it has no grid cell in those months, so its item
# means are 0 even if the item sold elsewhere.
_LAG_EXPRESSIONS = {
    **{measure: measure + "_lag_{k}" for measure in MEASURES},
    c.ITEM_MEAN: "item_units_lag_{k} / chain_shops_lag_{k}",
    c.ITEM_CITY_MEAN: "city_units_lag_{k} / city_shops_lag_{k}",
    c.SHOP_CATEGORY_MEAN: "mean_units_lag_{k}",
}

# Sentinel for a null city in join keys. Valid codes start at 0.
_NO_CITY = -1


@dataclass(frozen=True)
class SalesHistory:
    """Monthly totals and lookup tables that provide attributes and lags for rows in ``months``.

    Lags are computed on the sparse totals, at the coarsest grain at which they are defined, and
    joined to the rows as they fan out from items to cities to shops.

    Attributes:
        grid: The grid for ``months`` and their lookback months.
        totals: The monthly totals used to compute cell, city and item lags.
        shops: The city of each shop in the shop dimension.
        items: The attributes and first sale month of each item in the item dimension.
        shop_lags: Lagged counts of active shops in the chain and city, per month and shop.
        category_lags: Lagged mean units per month, shop and category. Both lag tables are paired
            with their row counts.
    """

    grid: Grid
    totals: DataFrame
    shops: DataFrame
    items: DataFrame
    shop_lags: tuple[DataFrame, int]
    category_lags: tuple[DataFrame, int]
    months: frozenset[int]
    offsets: tuple[int, ...]

    @classmethod
    def build(
        cls,
        totals: DataFrame,
        first_months: DataFrame,
        dimensions: Dimensions,
        settings: Settings,
        months: Collection[int],
    ) -> SalesHistory:
        """Build the history from stored ``totals``, reading only ``months`` and their lookback."""
        offsets = tuple(settings.lag_offsets)
        totals = totals.filter(in_months(source_months(months, (0, *offsets))))
        shops = dimensions.shops.select(SHOP, CITY)
        items = add_first_sale(dimensions.items, first_months, settings.forecast_month)
        grid = Grid(totals, shops, dimensions.items)

        def stage_shop_lags() -> tuple[DataFrame, int]:
            counts = {
                "chain_shops": count("*").over(Window.partitionBy(MONTH)),
                "city_shops": count("*").over(Window.partitionBy(MONTH, CITY)),
            }
            lags = lag_table(
                grid.shops.withColumns(counts), list(counts), [SHOP], offsets, months
            )
            return stage_counted(lags, "shop-lags")

        def stage_category_lags() -> tuple[DataFrame, int]:
            means = grid.sold_means([SHOP, CATEGORY])
            lags = lag_table(means, ["mean_units"], [SHOP, CATEGORY], offsets, months)
            return stage_counted(lags, "category-lags")

        with with_parallelism_for_rows(totals):
            *lookups, _ = run_concurrently(
                lambda: stage(items, "items"),
                stage_shop_lags,
                stage_category_lags,
                lambda: grid.bucket_count,
            )
        return cls(grid, totals, shops, *lookups, frozenset(months), offsets)

    @property
    def fits_strips(self) -> bool:
        """Whether the chain is small enough for one task to build an item's rows for all shops."""
        return are_few(
            max(self.grid.shop_months, *(size for _, size in self._shop_side.values()))
        )

    def grid_rows(self, months: Collection[int], *extra_cols: str) -> DataFrame:
        """Return every cell in ``months`` with its measures, attributes, lags and a null ``id``.

        The layout's partition column is dropped unless listed in ``extra_cols``.
        """
        layout = self.grid.layout(*(size for _, size in self._shop_side.values()))
        item_lags, city_lags, cell_lags = self._item_side_lags(
            layout, months, own_month=True
        )
        shops = layout.place(self.grid.shops).fillna({CITY: _NO_CITY})

        df = item_lags.filter(col(lag_column("item_units", 0)).isNotNull())
        df = layout.place(colocated_join(df, self.grid.by_item(self.items)))
        df = layout.join(df, shops.drop(SHOP).distinct(), [MONTH], "inner")
        df = layout.join(df, city_lags, [ITEM, MONTH, CITY])
        df = layout.join(df, shops, [MONTH, CITY], "inner").replace(
            _NO_CITY, None, CITY
        )
        df = layout.join(df, cell_lags, [ITEM, MONTH, SHOP])
        for keys, (lags, _) in self._shop_side.items():
            df = layout.join(df, lags, keys)
        measures = {name: col(lag_column(name, 0)) for name in MEASURES}
        return self._finish(
            df.withColumns({PAIR_ID: lit(None).cast("bigint"), **measures}), *extra_cols
        )

    def pair_rows(self, pairs: DataFrame, month: int) -> DataFrame:
        """Return a row in the ``grid_rows`` schema for each ``id``, ``shop_id`` and ``item_id``.

        Current-month measures are set to 0.
        """
        layout = self.grid.strips
        item_lags, city_lags, cell_lags = self._item_side_lags(
            layout, [month], own_month=False
        )
        measures = {
            name: lit(0).cast(self.totals.schema[name].dataType) for name in MEASURES
        }

        def enrich_pairs(df: DataFrame) -> DataFrame:
            df = self.grid.by_item(df.join(self.shops, SHOP, "left"))
            df = colocated_join(df, self.grid.by_item(self.items))
            df = colocated_join(df, item_lags.drop(MONTH))
            df = colocated_join(df, city_lags.drop(MONTH), CITY)
            return colocated_join(df, cell_lags.drop(MONTH), SHOP)

        df = salted_lookup(pairs, [ITEM, SHOP], PAIR_ID, enrich_pairs).withColumn(
            MONTH, lit(month)
        )
        for keys, lags in self._shop_side.items():
            df = df.join(broadcast_if_small(*lags), list(keys), "left")
        return self._finish(df.withColumns(measures))

    @property
    def _shop_side(self) -> dict[tuple[str, ...], tuple[DataFrame, int]]:
        return {
            (MONTH, SHOP): self.shop_lags,
            (MONTH, SHOP, CATEGORY): self.category_lags,
        }

    def _item_side_lags(
        self, layout: Layout, months: Collection[int], own_month: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        if not self.months.issuperset(months):
            raise ValueError(
                f"this history covers only the months {sorted(self.months)}"
            )
        offsets = (0, *self.offsets) if own_month else self.offsets
        source_totals = self.totals.filter(in_months(source_months(months, offsets)))
        bucketed = self.grid.strips.place_once(source_totals)
        by_item = bucketed.withColumnRenamed(UNITS, "item_units")
        by_city = self.grid.with_shop_attributes(bucketed).withColumnRenamed(
            UNITS, "city_units"
        )
        by_cell = bucketed if layout.column == BUCKET else layout.place(source_totals)
        return (
            lag_table(by_item, ["item_units"], [ITEM, BUCKET], offsets, months),
            lag_table(
                by_city, ["city_units"], [ITEM, CITY, BUCKET], self.offsets, months
            ),
            lag_table(by_cell, MEASURES, [ITEM, SHOP, layout.column], offsets, months),
        )

    def _finish(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        lags = [
            f"coalesce({_LAG_EXPRESSIONS[measure].format(k=offset)}, 0) AS {name}"
            for measure in c.LAGGED_MEASURES
            for name, offset in zip(
                c.lag_column_names(measure, len(self.offsets)), self.offsets
            )
        ]
        measures = [f"coalesce({name}, 0) AS {name}" for name in MEASURES]
        attributes = [CITY, CATEGORY, c.FIRST_SALE_MONTH, c.MAJOR_CATEGORY]
        return df.selectExpr(*c.ROW_KEY, *measures, *attributes, *lags, *extra_cols)
