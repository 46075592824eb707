"""DuckDB SQL for the expected output of the ``requests`` streams after all input is processed."""

from shelfcast.settings import DEFAULTS

# DuckDB also accepts NaN, Infinity and trailing commas, none of which are valid JSON.
_IS_JSON = r"""
json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
)
"""

REQUEST_OUTCOMES = f"""
WITH documents AS (
    SELECT request_id, sent_at, if({_IS_JSON}, payload, NULL)::JSON AS document
    FROM (SELECT DISTINCT * FROM score_requests)
), parts AS (
    SELECT *, json_extract_string(document, '$.columns[*]') AS names,
           json_extract(document, '$.data[*]') AS data
    FROM documents
)
SELECT request_id, sent_at, names, data, CASE
    WHEN json_type(document, '$.columns') IS DISTINCT FROM 'ARRAY'
      OR json_type(document, '$.data') IS DISTINCT FROM 'ARRAY'
      OR NOT list_has_all(['VARCHAR'], json_type(document, '$.columns[*]'))
      OR NOT list_has_all(['ARRAY'], json_type(document, '$.data[*]')) THEN 'unreadable'
    WHEN list_sort([name FOR name IN names IF list_contains({DEFAULTS.features}, name)])
         <> {sorted(DEFAULTS.features)} THEN 'bad_columns'
    WHEN len(data) = 0
      OR list_distinct([json_array_length(line) FOR line IN data]) <> [len(names)]
      OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                          json_type(document, '$.data[*][*]')) THEN 'bad_rows'
    ELSE 'valid' END AS outcome
FROM parts
"""

REQUEST_HEALTH = f"""
SELECT sent_at::DATE AS sent_date, hour(sent_at)::INT AS sent_hour, outcome,
       count(*) AS request_count, sum(if(outcome = 'valid', len(data), 0))::BIGINT AS data_rows
FROM ({REQUEST_OUTCOMES})
GROUP BY ALL
"""

ROWS_TO_SCORE = f"""
SELECT request_id, row_no::INT AS row_no,
       (line::DOUBLE[])[list_position(names, 'item_cnt_month_time_gap1')] AS last_month_units
FROM (
    SELECT request_id, names, unnest(data) AS line, generate_subscripts(data, 1) AS row_no
    FROM ({REQUEST_OUTCOMES}) WHERE outcome = 'valid'
)
"""
