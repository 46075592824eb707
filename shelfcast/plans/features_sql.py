"""The results of ``features`` under the default settings, in DuckDB SQL.

Unlike the jobs, these statements average over the whole panel and join it to itself for each lag.
"""

from shelfcast.plans.panel_sql import MONTHLY_PANEL
from shelfcast.plans.preparation_sql import (
    ITEM_FIRST_SALES,
    MAJOR_CATEGORIES_BY_FREQUENCY,
    MAJOR_CATEGORIES_BY_LENGTH,
    SHOP_CITIES,
)
from shelfcast.settings import DEFAULTS


def _expand_lag_template(template: str) -> str:
    return ", ".join(template.replace("#", position) for position in "123")


def lagged_panel_sql(categories: str, offsets: tuple[int, int, int]) -> str:
    """The lagged panel for a statement of major categories and three offsets."""
    earlier_rows = "".join(f"""
        LEFT JOIN panel c{n} ON c{n}.month_id = p.month_id - {offset}
             AND c{n}.shop_id = p.shop_id AND c{n}.item_id = p.item_id
        LEFT JOIN shelves s{n} ON s{n}.month_id = p.month_id - {offset}
             AND s{n}.shop_id = p.shop_id AND s{n}.item_category_id = p.item_category_id
        """ for n, offset in enumerate(offsets, 1))
    return f"""
    WITH panel AS MATERIALIZED (
        SELECT *,
               avg(item_cnt_month) OVER (PARTITION BY month_id, item_id) AS item_mean,
               CASE WHEN city IS NOT NULL
                    THEN avg(item_cnt_month) OVER (PARTITION BY month_id, item_id, city)
               END AS city_mean
        FROM ({MONTHLY_PANEL})
        LEFT JOIN ({SHOP_CITIES}) USING (shop_id)
        LEFT JOIN ({ITEM_FIRST_SALES}) USING (item_id)
        LEFT JOIN ({categories}) USING (item_category_id)
    ), shelves AS (
        SELECT month_id, shop_id, item_category_id, avg(item_cnt_month) AS mean
        FROM panel GROUP BY ALL
    )
    SELECT p.month_id, p.shop_id, p.item_id, p.id, p.item_cnt_month, p.avg_item_price, p.item_cnt,
        p.city, p.item_category_id, p.first_sell_month, p.major_category,
        {_expand_lag_template("coalesce(c#.item_cnt_month, 0) AS item_cnt_month_time_gap#")},
        {_expand_lag_template("coalesce(c#.item_cnt, 0) AS item_cnt_time_gap#")},
        {_expand_lag_template("coalesce(c#.avg_item_price, 0) AS avg_item_price_time_gap#")},
        {_expand_lag_template("coalesce(c#.item_mean, 0) AS item_idby_avg_sold_count_time_gap#")},
        {_expand_lag_template("coalesce(c#.city_mean, 0) AS item_id_cityby_avg_sold_count_time_gap#")},
        {_expand_lag_template("coalesce(s#.mean, 0) AS shop_id_item_category_idby_avg_sold_count_time_gap#")}
    FROM panel p {earlier_rows}
    WHERE p.month_id >= 3
    """


def _capped_lags_sql(measure: str) -> str:
    return _expand_lag_template(
        f"least({measure}_time_gap#, 20) AS {measure}_time_gap#"
    )


def _ratio_sql(newer: int, older: int) -> str:
    top, bottom = (f"least(l.item_cnt_month_time_gap{n}, 20)" for n in (newer, older))
    return f"if({bottom} = 0, 0, {top} / {bottom})"


def feature_table_sql(lagged: str) -> str:
    """The feature table that follows from a statement of the lagged panel."""
    return f"""
    SELECT month_id, shop_id, item_id, id, least(item_cnt_month, 20) AS item_cnt_month,
           city, item_category_id, major_category,
           {_capped_lags_sql("item_cnt_month")},
           {_expand_lag_template("item_cnt_time_gap#")},
           {_expand_lag_template("avg_item_price_time_gap#")},
           {_capped_lags_sql("item_idby_avg_sold_count")},
           {_capped_lags_sql("item_id_cityby_avg_sold_count")},
           {_capped_lags_sql("shop_id_item_category_idby_avg_sold_count")},
           least(list_avg([{_expand_lag_template("l.item_idby_avg_sold_count_time_gap#")}]), 20)
               AS item_idby_avg_sold_count_time_gap_avg,
           {_ratio_sql(1, 2)} AS time_gap_difference1,
           {_ratio_sql(2, 3)} AS time_gap_difference2,
           coalesce(first_sell_month = month_id, false) AS is_new_item,
           month_id - first_sell_month AS passed_month,
           month_id % 12 AS month
    FROM ({lagged}) l
    """


LAGGED_PANEL = lagged_panel_sql(MAJOR_CATEGORIES_BY_LENGTH, (1, 3, 6))

FEATURE_TABLE = feature_table_sql(LAGGED_PANEL)

FREQUENCY_POOLED_FEATURES = feature_table_sql(
    lagged_panel_sql(MAJOR_CATEGORIES_BY_FREQUENCY, (1, 3, 6))
)

SPLIT_FEATURES = f"""
SELECT *, CASE month_id WHEN 34 THEN 'horizon' WHEN 33 THEN 'validation' ELSE 'train' END
          AS split_name
FROM ({FEATURE_TABLE})
"""

DATASET_SUMMARY = f"""
SELECT split_name, month_id, count(*) AS row_count, count(DISTINCT shop_id) AS shop_count,
       count(DISTINCT item_id) AS item_count, count(*) FILTER (is_new_item) AS new_item_rows,
       avg(item_cnt_month) FILTER (month_id < 34) AS label_mean,
       avg(item_cnt_month_time_gap1) AS last_month_mean
FROM ({SPLIT_FEATURES})
GROUP BY split_name, month_id
"""


def _category_index_sql(feature: str) -> str:
    known = f"""(
        SELECT coalesce(list_sort(list(DISTINCT {feature})), []) FROM features
        WHERE month_id < 33 AND {feature} IS NOT NULL
    )"""
    return f"coalesce(list_position({known}, {feature}) - 1, len({known}))::INT"


_INDEX_COLUMNS = "shop_index, city_index, category_index, major_index, month_index"
_NUMERIC_FEATURE_EXPRS = ", ".join(
    f"coalesce({name}::DOUBLE, -1)" for name in DEFAULTS.numeric_features
)

MODEL_INPUT_SUMMARY = f"""
WITH features AS MATERIALIZED ({FEATURE_TABLE}), indexed AS (
    SELECT *, {_category_index_sql("shop_id")} AS shop_index, {_category_index_sql("city")} AS city_index,
           {_category_index_sql("item_category_id")} AS category_index,
           {_category_index_sql("major_category")} AS major_index, {_category_index_sql("month")} AS month_index
    FROM features
)
SELECT month_id, shop_id, item_id, id, {_INDEX_COLUMNS},
       len([slot FOR slot IN slots IF slot <> 0])::INT AS nonzero_slots, list_sum(slots) AS slot_sum
FROM (SELECT *, [{_INDEX_COLUMNS}, {_NUMERIC_FEATURE_EXPRS}] AS slots FROM indexed)
"""
