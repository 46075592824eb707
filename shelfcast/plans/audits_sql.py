"""DuckDB reference queries for ``audits`` under the default settings."""

from shelfcast.plans.panel_sql import GRID, MONTHLY_SALES
from shelfcast.plans.preparation_sql import (
    CLEAN_LOADED_SALES,
    CLEAN_SALES,
    IS_CLEAN,
    CANONICAL_SHOP_ID,
)

REJECTION_SHARES = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY month_id) AS row_share
FROM (
    SELECT date_block_num AS month_id,
           CASE WHEN item_price IS NULL OR isnan(item_price) THEN 'price_missing'
                WHEN item_price <= 0 THEN 'price_low'
                WHEN item_price >= 50000 THEN 'price_high'
                WHEN item_cnt_day IS NULL OR isnan(item_cnt_day) THEN 'units_missing'
                WHEN item_cnt_day <= 0 THEN 'units_low'
                WHEN item_cnt_day >= 1000 THEN 'units_high'
                ELSE 'kept' END AS outcome,
           count(*) AS row_count
    FROM daily_sales GROUP BY ALL
)
"""

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key} AS missing_id,
           count(*) AS row_count
    FROM {table} ANTI JOIN {dimension_table} USING ({key})
    GROUP BY {key}
    """
    for table, key, dimension_table in [
        ("daily_sales", "shop_id", "shops"),
        ("daily_sales", "item_id", "catalog_items"),
        ("forecast_pairs", "shop_id", "shops"),
        ("forecast_pairs", "item_id", "catalog_items"),
        ("catalog_items", "item_category_id", "item_categories"),
    ]
)

DUPLICATE_IMPACT = f"""
SELECT *, least(units_all, 20) <> least(units_once, 20) AS label_changes
FROM (
    SELECT date_block_num AS month_id, merged AS shop_id, item_id,
           count(*) FILTER (copy > 1) AS surplus_rows, sum(item_cnt_day) AS units_all,
           sum(item_cnt_day) FILTER (copy = 1) AS units_once
    FROM (
        SELECT *, {CANONICAL_SHOP_ID} AS merged, row_number() OVER (
            PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
        ) AS copy
        FROM daily_sales WHERE {IS_CLEAN}
    )
    GROUP BY date_block_num, merged, item_id
)
WHERE surplus_rows > 0
"""

RECONCILIATION = f"""
SELECT month_id, raw_rows, clean_rows, remapped_rows, count(item_id) AS panel_rows,
       count(*) FILTER (item_cnt = 0) AS zero_cells,
       count(*) FILTER (item_cnt_month > 20) AS capped_cells,
       coalesce(sum(item_cnt_month), 0) AS panel_units,
       sum(least(coalesce(item_cnt_month, 0), 20)) AS label_units
FROM (
    SELECT date_block_num AS month_id, count(*) AS raw_rows,
           count(*) FILTER ({IS_CLEAN}) AS clean_rows,
           count(*) FILTER ({IS_CLEAN} AND shop_id <> {CANONICAL_SHOP_ID}) AS remapped_rows
    FROM daily_sales GROUP BY ALL
)
LEFT JOIN ({GRID}) USING (month_id)
GROUP BY month_id, raw_rows, clean_rows, remapped_rows
"""

PAIR_COVERAGE = f"""
WITH sales AS MATERIALIZED ({CLEAN_SALES})
SELECT id, pair_last_month, item_last_month, shop_last_month,
       coalesce(months, 0)::INT AS pair_months,
       CASE WHEN months > 0 THEN 'pair_sold' WHEN item_last_month IS NULL THEN 'new_item'
            ELSE 'sold_elsewhere' END AS coverage
FROM (SELECT id, {CANONICAL_SHOP_ID} AS shop_id, item_id FROM forecast_pairs)
LEFT JOIN (
    SELECT shop_id, item_id, max(month_id) AS pair_last_month, count(DISTINCT month_id) AS months
    FROM sales GROUP BY ALL
) USING (shop_id, item_id)
LEFT JOIN (SELECT item_id, max(month_id) AS item_last_month FROM sales GROUP BY ALL) USING (item_id)
LEFT JOIN (SELECT shop_id, max(month_id) AS shop_last_month FROM sales GROUP BY ALL) USING (shop_id)
"""

SERIES_GAPS = f"""
SELECT shop_id, item_id, sold[1] AS first_month, sold[-1] AS last_month,
       len(sold)::INT AS months_sold,
       len([gap FOR gap IN gaps IF gap > 0])::INT AS gap_count,
       coalesce(list_max(gaps), 0)::INT AS longest_gap
FROM (
    SELECT *, [sold[n + 1] - sold[n] - 1 FOR n IN range(1, len(sold))] AS gaps
    FROM (
        SELECT shop_id, item_id, list_sort(list(DISTINCT month_id)) AS sold
        FROM ({CLEAN_SALES}) GROUP BY ALL
    )
)
"""

SUDDEN_ZEROS = f"""
WITH sold AS MATERIALIZED ({MONTHLY_SALES}), between_strong_months AS (
    SELECT a.month_id + 1 AS month_id, shop_id, item_id,
           a.item_cnt_month AS units_before, b.item_cnt_month AS units_after
    FROM sold a JOIN sold b USING (shop_id, item_id)
    WHERE b.month_id = a.month_id + 2 AND least(a.item_cnt_month, b.item_cnt_month) >= 3
)
SELECT *, (SELECT count(*) FROM sold s WHERE s.month_id = z.month_id AND s.item_id = z.item_id)
          AS selling_shops
FROM between_strong_months z
ANTI JOIN sold own USING (month_id, shop_id, item_id)
SEMI JOIN sold others USING (month_id, shop_id)
"""

ARRIVAL_DELAYS = f"""
SELECT *, sum(units) OVER (PARTITION BY month_id ORDER BY months_late)
          / sum(units) OVER (PARTITION BY month_id) AS known_share
FROM (
    SELECT month_id,
           ((year(loaded_at) - 2021) * 12 + month(loaded_at) - 1 - month_id)::INT AS months_late,
           count(*) AS row_count, sum(item_cnt) AS units
    FROM ({CLEAN_LOADED_SALES}) GROUP BY ALL
)
"""
