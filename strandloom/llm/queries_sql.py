"""Simple DuckDB reference queries that define the expected output of some corpus reports."""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_words AS passage
    FROM placed
    WINDOW next_words AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    )
    QUALIFY count(*) OVER next_words = 20
), repeats AS (
    SELECT doc_id, place FROM passages
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
