"""DuckDB SQL equivalents of the import plans."""

from citeloom.plans.common_sql import SPACE

ID = "[0-9]{1,18}"

EDGE_LIST_LOAD = f"""
    SELECT ids[1]::BIGINT AS src, ids[2]::BIGINT AS dst, count(*) AS n_edges
    FROM (SELECT regexp_extract_all(line, '[0-9]+') AS ids FROM import_lines
          WHERE layout = 'edges' AND regexp_full_match(line, '(?s){SPACE}*{ID}{SPACE}+{ID}({SPACE}.*)?'))
    GROUP BY ALL"""

ADJACENCY_LOAD = f"""
    WITH valid AS (
        SELECT regexp_extract_all(line, '[0-9]+')::BIGINT[] AS ids FROM import_lines
        WHERE layout = 'adjacency' AND regexp_full_match(line, '{SPACE}*{ID}({SPACE}+{ID})*{SPACE}*'))
    SELECT src, dst, count(*) AS n_edges FROM (SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM valid) GROUP BY ALL"""

ABSTRACT_LINES_LOAD = f"""
    SELECT regexp_extract(line, '[0-9]+')::BIGINT AS paper_id,
           regexp_replace(substr(line, strpos(line, '###') + 3), '{SPACE}+$', '') AS text
    FROM import_lines WHERE layout = 'abstracts' AND regexp_matches(line, '^{SPACE}*{ID}{SPACE}*###')"""

ABSTRACT_TOKEN_LISTS = """
    SELECT words[1] AS paper_id, [lower(word) FOR word IN words[2:]] AS tokens
    FROM (SELECT regexp_extract_all(line, '[A-Za-z0-9_-]+') AS words FROM import_lines WHERE layout = 'abstracts')
    WHERE len(words) > 0"""

TERM_INDEX_LOAD = rf"""
    WITH trimmed AS (SELECT regexp_replace(line, '{SPACE}+$', '') AS line FROM import_lines WHERE layout = 'index'),
    parts AS (
        SELECT regexp_extract(line, '(?s)^(.+)###({ID}(?:,{ID})*)$', ['term', 'ids']) AS part FROM trimmed
        UNION ALL
        SELECT regexp_extract(line, '(?s)^\((.+),List\(({ID}(?:, {ID})*)\)\)$', ['term', 'ids']) FROM trimmed)
    SELECT DISTINCT part.term AS term, unnest(regexp_extract_all(part.ids, '[0-9]+'))::BIGINT AS paper_id FROM parts"""

JOB_INPUT_VALIDATION = rf"""
    WITH judged AS (
        SELECT layout, line_id,
               regexp_full_match(line, '{SPACE}*') OR layout = 'edges' AND starts_with(line, '#') AS is_skipped,
               CASE layout
                   WHEN 'edges' THEN regexp_full_match(line, '(?s){SPACE}*{ID}{SPACE}+{ID}({SPACE}.*)?')
                   WHEN 'adjacency' THEN regexp_full_match(line, '{SPACE}*{ID}({SPACE}+{ID})*{SPACE}*')
                   WHEN 'abstracts' THEN regexp_matches(line, '^{SPACE}*{ID}{SPACE}*###')
                   WHEN 'index' THEN
                       regexp_full_match(line, '(?s)(.+###{ID}(,{ID})*|\(.+,List\({ID}(, {ID})*\)\)){SPACE}*')
                   ELSE false
               END AS is_valid
        FROM import_lines)
    SELECT layout, count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
           count(*) FILTER (is_valid) AS n_valid, n_lines - n_skipped - n_valid AS n_malformed,
           min(line_id) FILTER (NOT is_skipped AND NOT is_valid) AS first_malformed_id, n_valid > 0 AS accepted
    FROM judged GROUP BY layout"""
