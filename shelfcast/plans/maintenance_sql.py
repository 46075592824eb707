"""DuckDB reference queries for the ``maintenance`` jobs, as full rebuilds with default settings."""

from shelfcast.plans.features_sql import FEATURE_TABLE
from shelfcast.plans.ingest_sql import PARSED_CATALOG_LINES
from shelfcast.plans.preparation_sql import CLEAN_LOADED_SALES
from shelfcast.settings import DEFAULTS

MERGED_CATALOG = f"""
WITH winners AS (
    SELECT * FROM ({PARSED_CATALOG_LINES}) WHERE accepted
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
)
SELECT item_id, item_name, item_category_id,
       if(item_id IN (SELECT item_id FROM catalog_items), 'updated', 'inserted') AS outcome, line_id
FROM winners
UNION ALL
SELECT item_id, item_name, item_category_id, 'kept', NULL
FROM catalog_items ANTI JOIN winners USING (item_id)
"""

TOTALS_BY_LOAD = f"""
SELECT month_id, shop_id, item_id, sum(item_cnt) AS item_cnt_month,
       avg(item_price) AS avg_item_price, count(*) AS item_cnt,
       count(DISTINCT greatest(date_trunc('month', loaded_at), DATE '2023-08-01'))::INT
           AS load_count
FROM ({CLEAN_LOADED_SALES})
GROUP BY month_id, shop_id, item_id
"""

LATEST_FEATURE_MONTHS = f"SELECT * FROM ({FEATURE_TABLE}) WHERE month_id >= 33"

_FEATURES_OF_EARLY_SALES = FEATURE_TABLE.replace(
    "FROM daily_sales",
    "FROM (SELECT * FROM daily_sales WHERE loaded_at < TIMESTAMP '2023-11-02')",
)

RESTATED_FEATURES = f"""
SELECT n.month_id, n.shop_id, n.item_id, n.id,
       if(o.month_id IS NULL, 'inserted', 'updated') AS outcome,
       o.item_cnt_month AS old_item_cnt_month, n.item_cnt_month, n.item_cnt_month_time_gap1,
       n.item_cnt_month_time_gap2, n.item_cnt_month_time_gap3, n.passed_month
FROM ({FEATURE_TABLE}) n
LEFT JOIN ({_FEATURES_OF_EARLY_SALES}) o
       ON o.month_id = n.month_id AND o.shop_id = n.shop_id AND o.item_id = n.item_id
      AND o.id IS NOT DISTINCT FROM n.id
WHERE o.month_id IS NULL
   OR abs(o.item_cnt_month - n.item_cnt_month) > 1e-9
   OR abs(o.item_cnt_month_time_gap1 - n.item_cnt_month_time_gap1) > 1e-9
   OR abs(o.item_cnt_month_time_gap2 - n.item_cnt_month_time_gap2) > 1e-9
   OR abs(o.item_cnt_month_time_gap3 - n.item_cnt_month_time_gap3) > 1e-9
   OR o.passed_month IS DISTINCT FROM n.passed_month
"""


def feature_changes_sql(old_sql: str, new_sql: str) -> str:
    """Build a query for the rows inserted, updated or deleted between two feature table queries."""
    changed_count_expr = " + ".join(
        f"coalesce(abs(o.{name}::DOUBLE - n.{name}::DOUBLE) > 1e-9, "
        f"(o.{name} IS NULL) <> (n.{name} IS NULL))::INT"
        for name in DEFAULTS.features
    )

    def build_select(alias: str, outcome: str, count_expr: str) -> str:
        return f"""
        SELECT {alias}.month_id, {alias}.shop_id, {alias}.item_id, {alias}.id, '{outcome}' AS outcome,
               {count_expr} AS changed_features, {alias}.item_category_id, {alias}.major_category,
               {alias}.passed_month,
               {alias}.shop_id_item_category_idby_avg_sold_count_time_gap1 AS shop_category_mean
        """

    join_condition = """o.month_id = n.month_id AND o.shop_id = n.shop_id AND o.item_id = n.item_id
                  AND o.id IS NOT DISTINCT FROM n.id"""
    return f"""
    WITH o AS MATERIALIZED ({old_sql}), n AS MATERIALIZED ({new_sql})
    {build_select("n", "updated", changed_count_expr)} FROM n JOIN o ON {join_condition} WHERE changed_features > 0
    UNION ALL {build_select("n", "inserted", "NULL")} FROM n ANTI JOIN o ON {join_condition}
    UNION ALL {build_select("o", "deleted", "NULL")} FROM o ANTI JOIN n ON {join_condition}
    """
