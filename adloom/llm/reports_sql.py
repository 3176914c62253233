"""Straightforward DuckDB SQL reference implementations for some of the `reports`."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATE_GROUPS = f"""
WITH folded AS (SELECT doc_id, {_LOWERCASE_TEXT} AS text FROM documents)
SELECT doc_id,
       max(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM split)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

REPEATED_PASSAGES = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents
), placed AS (
    SELECT doc_id, place, words[place] AS word,
           CASE WHEN place + 34 <= len(words)
                THEN array_to_string(words[place:place + 34], ' ') END AS passage
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM split)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM placed
), marked AS (
    SELECT *, bool_or(starts_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING
    ) AS is_removed
    FROM counted
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
