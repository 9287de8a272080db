"""DuckDB reference queries for testing the plans that can be expressed in SQL."""

DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT doc, doc_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
),
windows AS (
    SELECT doc, doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM words
    QUALIFY place + 49 <= n_words
),
repeats AS (
    SELECT doc, place, true AS is_repeat FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
kept AS (
    SELECT doc, place, word FROM words LEFT JOIN repeats USING (doc, place)
    QUALIFY count(is_repeat) OVER (
        PARTITION BY doc ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) = 0
),
remainders AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN remainders USING (doc)
"""
