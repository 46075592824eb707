"""DuckDB reference queries for the ``ingest`` jobs."""

from shelfcast.sources.inputs import CORE_TABLES, SCHEMAS


def _fields(table: str, field_count: int) -> str:
    """Build a query that splits non-header CSV lines into unquoted fields f1, f2, ...

    ``is_split`` flags the lines that parse into exactly ``field_count`` fields.
    """
    pattern = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * field_count) + "$"
    positions = range(1, field_count + 1)
    raw_fields = ", ".join(
        f"regexp_extract(line_text, '{pattern}', {n}) AS r{n}" for n in positions
    )
    unquoted_fields = ", ".join(
        f"""if(r{n} LIKE '"%', replace(r{n}[2:-2], '""', '"'), r{n}) AS f{n}"""
        for n in positions
    )
    return f"""
    SELECT line_id, file_name, regexp_matches(line_text, '{pattern}') AS is_split, {unquoted_fields}
    FROM (SELECT *, {raw_fields} FROM {table} WHERE line_no > 1)
    """


def _is_integer_sql(field: str, data_type: str) -> str:
    return f"(regexp_full_match({field}, '-?[0-9]+') AND TRY_CAST({field} AS {data_type}) IS NOT NULL)"


def _is_measure_sql(field: str) -> str:
    return rf"regexp_full_match({field}, '|NaN|-?[0-9]+(\.[0-9]+)?')"


PARSED_SALES_LINES = f"""
SELECT line_id, file_name, accepted,
       if(accepted, nullif(f1, ''), NULL) AS sale_date,
       if(accepted, f2, NULL)::INT AS month_id,
       if(accepted, f3, NULL)::BIGINT AS shop_id,
       if(accepted, f4, NULL)::BIGINT AS item_id,
       if(accepted AND f5 NOT IN ('', 'NaN'), f5, NULL)::DOUBLE AS item_price,
       if(accepted AND f6 NOT IN ('', 'NaN'), f6, NULL)::DOUBLE AS item_cnt
FROM (
    SELECT *, is_split AND {_is_integer_sql("f2", "INT")} AND {_is_integer_sql("f3", "BIGINT")}
              AND {_is_integer_sql("f4", "BIGINT")} AND {_is_measure_sql("f5")} AND {_is_measure_sql("f6")}
              AS accepted
    FROM ({_fields("sales_csv_lines", 6)})
)
"""

PARSED_CATALOG_LINES = f"""
SELECT line_id, file_name, accepted,
       if(accepted, nullif(f1, ''), NULL) AS item_name,
       if(accepted, f2, NULL)::BIGINT AS item_id,
       if(accepted, nullif(f3, ''), NULL)::BIGINT AS item_category_id
FROM (
    SELECT *, is_split AND {_is_integer_sql("f2", "BIGINT")}
              AND (f3 = '' OR {_is_integer_sql("f3", "BIGINT")}) AS accepted
    FROM ({_fields("catalog_csv_lines", 3)})
)
"""


def _narrow_type_sql(table: str, column: str, data_type: str) -> str:
    name_exprs = f"'{table}' AS table_name, '{column}' AS column_name"
    if data_type == "string":
        return f"""
        SELECT {name_exprs}, 'string' AS narrow_type, count(*) - count({column}) AS missing_count,
               NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
        FROM {table}
        """
    requires_float = "count(v) < count(*) OR bool_or(v <> floor(v) OR v < -(2 ** 63) OR v >= 2 ** 63)"
    return f"""
    SELECT {name_exprs},
           CASE WHEN {requires_float if data_type == "double" else "false"} THEN 'float'
                WHEN min(v) < -2147483648 OR max(v) > 2147483647 THEN 'bigint'
                WHEN min(v) < -32768 OR max(v) > 32767 THEN 'int'
                WHEN min(v) < -128 OR max(v) > 127 THEN 'smallint'
                ELSE 'tinyint' END,
           count(*) - count(v), min(v)::DOUBLE, max(v)::DOUBLE
    FROM (SELECT if(isnan({column}), NULL, {column}) AS v FROM {table})
    """


NARROW_COLUMN_TYPES = " UNION ALL ".join(
    _narrow_type_sql(table, *column)
    for table in CORE_TABLES
    for column in SCHEMAS[table].items()
)
