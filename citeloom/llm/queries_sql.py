"""Brute-force DuckDB reference SQL that defines the expected results of the exact corpus queries."""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM members
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
words AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n - 4, 1)
),
members AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
sharing AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT sharing.id, other FROM sharing JOIN members a ON a.id = sharing.id JOIN members b ON b.id = other
    WHERE 100 * n >= 80 * (a.size + b.size - n)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM members JOIN components USING (id)
"""
