"""DuckDB reference queries for the ``insights`` jobs under the default settings."""

from shelfcast.plans.features_sql import SPLIT_FEATURES
from shelfcast.plans.panel_sql import GRID, MONTHLY_SALES
from shelfcast.settings import DEFAULTS

_ALL_COLUMNS = ["item_cnt_month", *DEFAULTS.features]


def _unpivot_sql(source_sql: str, columns: list[str], passthrough_exprs: str) -> str:
    """Build a query that unpivots ``columns`` into ``name`` and ``value`` rows."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT {passthrough_exprs}, unnest({columns}) AS name, unnest([{value_exprs}]) AS value FROM ({source_sql})
    """


NUMERIC_FEATURE_VALUES = _unpivot_sql(
    SPLIT_FEATURES, DEFAULTS.numeric_features, "split_name, item_cnt_month AS label"
)

FEATURE_PROFILE = f"""
SELECT name AS column_name, count(*) AS row_count, count(value) AS filled_count,
       count(*) FILTER (value = 0) AS zero_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM ({_unpivot_sql(SPLIT_FEATURES, _ALL_COLUMNS, "split_name")})
GROUP BY name
"""

_FIRST_ROWS = f"""
SELECT *, row_number() OVER (ORDER BY shop_id, item_id) AS place
FROM ({SPLIT_FEATURES}) WHERE month_id = 33 QUALIFY place <= 5
"""

FEATURE_PREVIEW = f"""
SELECT name AS column_name,
       {", ".join(f"max(value) FILTER (place = {n}) AS row_{n}" for n in range(1, 6))}
FROM (SELECT unnest({_ALL_COLUMNS}) AS name)
LEFT JOIN ({_unpivot_sql(_FIRST_ROWS, _ALL_COLUMNS, "place")}) USING (name)
GROUP BY name
"""

LABEL_CORRELATIONS = f"""
SELECT name AS feature_name, count(value) AS row_count,
       CASE WHEN min(value) < max(value) AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
            THEN corr(value, label) END AS correlation
FROM ({NUMERIC_FEATURE_VALUES})
WHERE split_name = 'train'
GROUP BY name
"""

FEATURE_DRIFT = f"""
WITH splits AS MATERIALIZED (
    SELECT name AS feature_name, split_name, avg((value IS NULL)::INT) AS null_share,
           count(*) FILTER (value = 0) / count(*) AS zero_share, avg(value) AS mean_value,
           if(min(value) = max(value), 0, stddev_pop(value)) AS std_value
    FROM ({NUMERIC_FEATURE_VALUES})
    GROUP BY name, split_name
)
SELECT s.*, (s.mean_value - t.mean_value) / nullif(t.std_value, 0) AS mean_shift
FROM splits s LEFT JOIN splits t ON t.feature_name = s.feature_name AND t.split_name = 'train'
"""

_CATEGORISED_CELLS = f"""
SELECT month_id, item_id, item_category_id, least(item_cnt_month, 20) AS units
FROM ({GRID}) JOIN catalog_items USING (item_id)
WHERE item_category_id IS NOT NULL
"""

SEASON_PROFILE = f"""
SELECT item_category_id, month_id % 12 AS month_of_year, count(*) AS cell_count,
       avg(units) AS mean_units, avg(units) / max(overall) AS season_index
FROM (
    SELECT *, avg(units) OVER (PARTITION BY item_category_id) AS overall FROM ({_CATEGORISED_CELLS})
)
GROUP BY ALL
"""

LAUNCH_CURVE = f"""
SELECT item_category_id, month_id - launch AS passed_month, count(DISTINCT item_id) AS item_count,
       count(*) AS cell_count, avg(units) AS mean_units
FROM (SELECT *, min(month_id) OVER (PARTITION BY item_id) AS launch FROM ({_CATEGORISED_CELLS}))
WHERE launch > 0
GROUP BY ALL
"""

PRICE_ELASTICITIES = f"""
WITH sold AS MATERIALIZED ({MONTHLY_SALES}), steps AS (
    SELECT item_id, ln(b.avg_item_price / a.avg_item_price) AS price,
           ln(b.item_cnt_month / a.item_cnt_month) AS units
    FROM sold a JOIN sold b USING (shop_id, item_id)
    WHERE b.month_id = a.month_id + 1
)
SELECT item_category_id, count(*) FILTER (price < 0) AS price_cuts,
       count(*) FILTER (price > 0) AS price_rises,
       sum(price * units) / sum(price * price) AS elasticity
FROM steps JOIN catalog_items USING (item_id)
WHERE abs(price) > 0.05 AND item_category_id IS NOT NULL
GROUP BY item_category_id
"""
