"""DuckDB reference queries for ``baselines`` under the default settings."""

from shelfcast.plans.features_sql import FEATURE_TABLE
from shelfcast.plans.panel_sql import GRID, PERIOD_LAGS

_ERROR_METRICS = """
sqrt(avg((y - guess) ** 2)) AS rmse, avg(abs(y - guess)) AS mae,
CASE WHEN min(y) = max(y) THEN bool_and(y = guess)::INT
     ELSE 1 - avg((y - guess) ** 2) / var_pop(y) END AS r2
"""

LAST_MONTH_ERRORS = f"""
SELECT count(*) AS cell_count, {_ERROR_METRICS}
FROM (
    SELECT least(item_cnt_month, 20) AS y, least(units_lag_1, 20) AS guess
    FROM ({PERIOD_LAGS}) WHERE month_id = 33
)
"""

BASELINE_ERRORS = f"""
SELECT month_id, predictor, count(*) AS row_count, {_ERROR_METRICS}
FROM (
    SELECT month_id, item_cnt_month AS y,
           unnest(['zero', 'last_month', 'item_mean', 'shop_category_mean']) AS predictor,
           unnest([0, item_cnt_month_time_gap1, item_idby_avg_sold_count_time_gap1,
                   shop_id_item_category_idby_avg_sold_count_time_gap1]) AS guess
    FROM ({FEATURE_TABLE}) WHERE month_id < 34
)
GROUP BY month_id, predictor
"""

_FACTORS = ("item", "shop", "season")

# Backfitting, 10 sweeps of 3 steps: each moves a factor's per-level mean residual into its effects.
_STEPS = ", ".join(f"""
    step{step} AS MATERIALIZED (
        SELECT * EXCLUDE (shift)
                 REPLACE ({factor}_effect + shift AS {factor}_effect, residual - shift AS residual)
        FROM (SELECT *, avg(residual) OVER (PARTITION BY {factor}) AS shift FROM step{step - 1})
    )
    """ for step, factor in enumerate(_FACTORS * 10, 1))

ADDITIVE_EFFECTS = f"""
WITH step0 AS MATERIALIZED (
    SELECT item_id AS item, shop_id AS shop, (month_id % 12)::BIGINT AS season,
           least(item_cnt_month, 20) - avg(least(item_cnt_month, 20)) OVER () AS residual,
           0::DOUBLE AS item_effect, 0::DOUBLE AS shop_effect, 0::DOUBLE AS season_effect
    FROM ({GRID}) WHERE month_id BETWEEN 3 AND 32
), {_STEPS}
SELECT factor, level_id, count(*) AS cell_count, max(effect) AS effect
FROM (
    SELECT unnest(['item', 'shop', 'season']) AS factor, unnest([item, shop, season]) AS level_id,
           unnest([item_effect, shop_effect, season_effect]) AS effect
    FROM step30
)
GROUP BY factor, level_id
"""
