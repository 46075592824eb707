"""DuckDB reference queries for the final output of the streaming jobs in ``sales``."""

from shelfcast.plans.ingest_sql import PARSED_SALES_LINES
from shelfcast.plans.panel_sql import GRID
from shelfcast.plans.preparation_sql import CLEAN_SALES, CANONICAL_SHOP_ID

CLEAN_SALES_LINES = f"""
SELECT line_id, month_id, {CANONICAL_SHOP_ID} AS shop_id, item_id, item_price, item_cnt
FROM ({PARSED_SALES_LINES})
WHERE item_price > 0 AND item_price < 50000 AND item_cnt > 0 AND item_cnt < 1000
"""

ITEM_SALE_SPANS = f"""
SELECT item_id, item_category_id, min(month_id) AS first_sell_month,
       max(month_id) AS last_sell_month, count(*) AS sale_rows
FROM ({CLEAN_SALES}) JOIN catalog_items USING (item_id)
GROUP BY item_id, item_category_id
"""

ITEM_UNITS_PER_SHOP = f"""
SELECT month_id, item_id, sum(item_cnt_month) AS units, count(*) AS active_shops,
       avg(item_cnt_month) AS mean_units
FROM ({GRID})
GROUP BY month_id, item_id
"""
