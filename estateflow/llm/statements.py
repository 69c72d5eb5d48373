"""DuckDB reference queries that compute expected job results independently of the Spark code."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_TERM_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

BEST_DOCUMENTS = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_SQL} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
norms AS (SELECT doc_id, 50 + 50 * n * count(*) OVER () // sum(n) OVER () AS m FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts GROUP BY term
),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERM_SQL} FROM benchmark)
    JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""
