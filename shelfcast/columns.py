"""Column names shared by the panel, the feature table and the model."""

from __future__ import annotations

from collections.abc import Iterable

MONTH = "month_id"
SHOP = "shop_id"
ITEM = "item_id"
CITY = "city"
CATEGORY = "item_category_id"
MAJOR_CATEGORY = "major_category"
FIRST_SALE_MONTH = "first_sell_month"
PAIR_ID = "id"
PANEL_KEY = (MONTH, SHOP, ITEM)
ROW_KEY = (*PANEL_KEY, PAIR_ID)

# Units sold per shop, item and month. The capped value is the model's label.
UNITS = "item_cnt_month"
PRICE = "avg_item_price"
TRANSACTION_COUNT = "item_cnt"
MEASURES = (UNITS, PRICE, TRANSACTION_COUNT)

PREDICTION = "prediction"


def mean_column_name(keys: Iterable[str]) -> str:
    """Return the column name for monthly mean units grouped by ``keys``."""
    return "_".join(keys) + "by_avg_sold_count"


def lag_column_names(measure: str, lag_count: int) -> list[str]:
    """Return a measure's lag column names, numbered by position rather than offset in months."""
    return [f"{measure}_time_gap{position}" for position in range(1, lag_count + 1)]


def ratio_column_names(lag_count: int) -> list[str]:
    """Return the column names for the ratios between each units lag and the next older one."""
    return [f"time_gap_difference{position}" for position in range(1, lag_count)]


ITEM_MEAN = mean_column_name([ITEM])
ITEM_CITY_MEAN = mean_column_name([ITEM, CITY])
SHOP_CATEGORY_MEAN = mean_column_name([SHOP, CATEGORY])
ITEM_MEAN_TREND = f"{ITEM_MEAN}_time_gap_avg"
LAST_MONTH_UNITS = lag_column_names(UNITS, 1)[0]
LAGGED_MEASURES = (
    UNITS,
    TRANSACTION_COUNT,
    PRICE,
    ITEM_MEAN,
    ITEM_CITY_MEAN,
    SHOP_CATEGORY_MEAN,
)
CATEGORICAL_FEATURES = (SHOP, CITY, CATEGORY, MAJOR_CATEGORY, "month")


def all_lag_column_names(lag_count: int) -> list[str]:
    return [
        name
        for measure in LAGGED_MEASURES
        for name in lag_column_names(measure, lag_count)
    ]


def feature_column_names(lag_count: int) -> list[str]:
    """Return the model's feature columns in table order (30 columns for three lags)."""
    return [
        *PANEL_KEY,
        CITY,
        CATEGORY,
        MAJOR_CATEGORY,
        *all_lag_column_names(lag_count),
        ITEM_MEAN_TREND,
        *ratio_column_names(lag_count),
        "is_new_item",
        "passed_month",
        "month",
    ]
