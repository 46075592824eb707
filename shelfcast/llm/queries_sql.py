"""DuckDB SQL reference implementations for the exactly specified parts of the corpus queries."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_WORDS_SQL = _WORDS_SQL.replace(
    "text,",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),",
)
_WORD_POSITIONS_SQL = "SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split"

TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_sum(list_transform(list_zip(q.weights, c.weights), lambda w: w[1] * w[2])) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""

WORD_AND_REPEAT_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place
    FROM (
        SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
        FROM ({_WORD_POSITIONS_SQL})
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    )
    QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word FROM windows)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

SHINGLE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER w AS shingle
    FROM ({_WORD_POSITIONS_SQL})
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER w = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def _build_term_counts_sql(table: str, key: str) -> str:
    lowercase_sql = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    terms_sql = rf"regexp_extract_all({lowercase_sql}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"
    unnest_sql = f"SELECT {key}, unnest({terms_sql}) AS term FROM {table}"
    return f"SELECT {key}, term, count(*) AS tf FROM ({unnest_sql}) GROUP BY ALL"


TOP_BM25_SCORES_SQL = f"""
WITH postings AS MATERIALIZED ({_build_term_counts_sql("documents", "doc_id")}), norms AS (
    SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id
), weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scored AS (
    SELECT item_id, doc_id,
        sum(asked.tf * w * (1000000000 * p.tf // (1000 * p.tf + 12 * m)))::BIGINT AS score
    FROM ({_build_term_counts_sql("benchmark", "item_id")}) asked
    JOIN postings p USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""

INFILLING_DIGESTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [('0x' || substr(sha256('1:' || doc_id), 8 * k + 1, 8))::BIGINT FOR k IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || substr(text, 1, a) AS p, '<M>' || substr(text, a + 1, b - a) AS m,
        '<S>' || substr(text, b + 1) AS s,
        CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
             WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars,
    if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE text END)
        AS output_sha256,
    sha256(text) AS restored_sha256
FROM cut
"""
