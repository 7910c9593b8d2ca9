"""DuckDB reference queries for the corpus jobs expressible in SQL. Intended for validation on small inputs."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _word_windows_sql(size: int | str) -> str:
    """Build SQL that unnests ``words`` into one (``start``, ``phrase``) row per n-gram of ``size`` words."""
    starts = f"range(1, len(words) - {size} + 2)"
    phrases = f"[array_to_string(words[i : i + {size} - 1], ' ') FOR i IN {starts}]"
    return f"unnest({starts}) AS start, unnest({phrases}) AS phrase"


GROUP_NEAR_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, phrase
    FROM (SELECT doc_id, {_word_windows_sql("least(len(words), 2)")} FROM worded WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(phrase) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (phrase) GROUP BY 1, 2
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY 1, 2
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

FIND_CONTAMINATION = f"""
WITH worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS}, least(len(words), 13) AS size FROM benchmark),
tested AS (SELECT item_id::VARCHAR AS item, {_word_windows_sql("size")} FROM items WHERE size > 0),
trained AS (
    SELECT doc_id, size, {_word_windows_sql("size")} FROM worded, (SELECT DISTINCT size FROM items WHERE size > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit_words, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(t.start, t.start + size)) AS place
        FROM trained t JOIN tested USING (phrase)
    )
    GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(list_count(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""
