"""DuckDB SQL for the expected output of the ``pairs`` stream after all input is processed."""

from shelfcast.plans.features_sql import FEATURE_TABLE

PAIR_FEATURES = f"""
SELECT id, * EXCLUDE (id, item_cnt_month) FROM ({FEATURE_TABLE}) WHERE month_id = 34
"""
