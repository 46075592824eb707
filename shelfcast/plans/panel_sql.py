"""The results of ``panel`` under the default settings, in DuckDB SQL.

Unlike the jobs, these statements build every cell of the grid and average over them.
"""

from shelfcast.plans.preparation_sql import CLEAN_SALES, CANONICAL_SHOP_ID, SHOP_CITIES

MONTHLY_SALES = f"""
SELECT month_id, shop_id, item_id, sum(item_cnt) AS item_cnt_month,
       avg(item_price) AS avg_item_price, count(*) AS item_cnt
FROM ({CLEAN_SALES})
GROUP BY month_id, shop_id, item_id
"""

GRID = f"""
WITH sold AS MATERIALIZED ({MONTHLY_SALES})
SELECT month_id, shop_id, item_id, coalesce(item_cnt_month, 0) AS item_cnt_month,
       coalesce(avg_item_price, 0) AS avg_item_price, coalesce(item_cnt, 0) AS item_cnt
FROM (SELECT DISTINCT month_id, shop_id FROM sold)
JOIN (SELECT DISTINCT month_id, item_id FROM sold) USING (month_id)
LEFT JOIN sold USING (month_id, shop_id, item_id)
"""

MONTHLY_PANEL = f"""
SELECT month_id, shop_id, item_id, NULL::BIGINT AS id, item_cnt_month, avg_item_price, item_cnt
FROM ({GRID})
UNION ALL
SELECT 34, {CANONICAL_SHOP_ID}, item_id, id, 0, 0, 0 FROM forecast_pairs
"""

GRID_SIZES = f"""
SELECT month_id, count(DISTINCT shop_id) AS shop_count, count(DISTINCT item_id) AS item_count,
       count(*) AS grid_rows, count(*) FILTER (item_cnt > 0) AS sold_cells,
       avg((item_cnt > 0)::INT) AS density
FROM ({GRID})
GROUP BY month_id
"""

ITEM_MONTH_MEANS = f"""
SELECT month_id, item_id, count(*) AS cell_count, avg(item_cnt_month) AS mean_units
FROM ({GRID})
GROUP BY month_id, item_id
"""

ITEM_CITY_MONTH_MEANS = f"""
SELECT month_id, item_id, city_name, count(*) AS cell_count, avg(item_cnt_month) AS mean_units
FROM ({GRID}) JOIN ({SHOP_CITIES}) USING (shop_id)
WHERE city_name IS NOT NULL
GROUP BY month_id, item_id, city_name
"""


def _lag_sql(value: str, series: str, months: int) -> str:
    frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
    return f"coalesce(max({value}) OVER (PARTITION BY {series} ORDER BY month_id {frame}), 0)"


SHOP_CATEGORY_MONTH_MEANS = f"""
SELECT *,
       {_lag_sql("mean_units", "shop_id, item_category_id", 1)} AS mean_lag_1,
       {_lag_sql("mean_units", "shop_id, item_category_id", 3)} AS mean_lag_3,
       {_lag_sql("mean_units", "shop_id, item_category_id", 6)} AS mean_lag_6
FROM (
    SELECT month_id, shop_id, item_category_id, count(*) AS cell_count,
           avg(item_cnt_month) AS mean_units
    FROM ({GRID}) JOIN catalog_items USING (item_id)
    WHERE item_category_id IS NOT NULL
    GROUP BY month_id, shop_id, item_category_id
)
"""

MEAN_ENCODED_PANEL = f"""
SELECT month_id, shop_id, item_id, item_cnt_month,
       avg(item_cnt_month) OVER (PARTITION BY month_id, shop_id) AS shop_idby_avg_sold_count,
       CASE WHEN item_category_id IS NOT NULL
            THEN avg(item_cnt_month) OVER (PARTITION BY month_id, item_category_id)
       END AS item_category_idby_avg_sold_count,
       CASE WHEN item_category_id IS NOT NULL AND city IS NOT NULL
            THEN avg(item_cnt_month) OVER (PARTITION BY month_id, item_category_id, city)
       END AS item_category_id_cityby_avg_sold_count
FROM ({GRID}) LEFT JOIN catalog_items USING (item_id) LEFT JOIN ({SHOP_CITIES}) USING (shop_id)
"""

PERIOD_LAGS = f"""
SELECT month_id, shop_id, item_id, item_cnt_month,
       {_lag_sql("item_cnt_month", "shop_id, item_id", 1)} AS units_lag_1,
       {_lag_sql("item_cnt_month", "shop_id, item_id", 2)} AS units_lag_2,
       {_lag_sql("item_cnt_month", "shop_id, item_id", 3)} AS units_lag_3,
       {_lag_sql("item_cnt_month", "shop_id, item_id", 12)} AS units_lag_12
FROM ({GRID})
"""

_SERIES = {
    "shop_category": ("shop_id", "item_category_id"),
    "item_city": ("item_id", "city"),
}
_SERIES_LAGS = {
    f"{name}_lag_{offset}": (offset, ", ".join(keys))
    for name, keys in _SERIES.items()
    for offset in (1, 2, 3, 12)
}
_SERIES_JOINS = "\n".join(f"""
    LEFT JOIN (
        SELECT month_id + {offset} AS month_id, {keys}, avg(item_cnt_month) AS {lag}
        FROM described GROUP BY ALL
    ) USING (month_id, {keys})
    """ for lag, (offset, keys) in _SERIES_LAGS.items())

ATTRIBUTE_SERIES_LAGS = f"""
WITH described AS MATERIALIZED (
    FROM ({MONTHLY_PANEL})
    LEFT JOIN (SELECT item_id, item_category_id FROM catalog_items) USING (item_id)
    LEFT JOIN ({SHOP_CITIES}) USING (shop_id)
)
SELECT month_id, shop_id, item_id, id, item_category_id, city,
       {", ".join(f"coalesce({lag}, 0) AS {lag}" for lag in _SERIES_LAGS)}
FROM described {_SERIES_JOINS}
"""
