"""DuckDB reference queries for the dump plans."""

from citeloom.plans.common_sql import SPACE, statement

LINES = f"""
    trimmed AS (SELECT file_id, line_no, regexp_replace(line, '{SPACE}+$', '') AS line FROM dump_lines),
    tagged AS (
        SELECT *, regexp_extract(line, '^(#index|#[%!*@tc]|#)') AS tag, substr(line, length(tag) + 1) AS value
        FROM trimmed),
    lines AS MATERIALIZED (
        SELECT *,
               max(CASE WHEN tag = '#index' THEN line_no END) OVER down AS record_no,
               last_value(CASE WHEN tag = '#index' THEN value END IGNORE NULLS) OVER down AS record_key,
               max(CASE WHEN tag <> '' THEN line_no END) OVER down AS tag_no,
               min(CASE WHEN tag = '#index' THEN line_no END) OVER up AS next_record_no
        FROM tagged
        WINDOW down AS (PARTITION BY file_id ORDER BY line_no), up AS (PARTITION BY file_id ORDER BY line_no DESC))"""

DICTIONARY = """dictionary AS (
    SELECT value AS paper_key, row_number() OVER (ORDER BY min([file_id, line_no])) AS paper_id,
           count(*) FILTER (tag = '#index') AS n_records, count(*) FILTER (tag = '#%') AS n_references
    FROM lines WHERE tag IN ('#index', '#%') AND value <> '' GROUP BY value)"""

RECORDS = f"""
    details AS (
        SELECT file_id, next_record_no AS line_no,
               nullif(ltrim(arg_max(value, lines.line_no) FILTER (tag = '#*'), ' '), '') AS title,
               nullif(ltrim(arg_max(value, lines.line_no) FILTER (tag = '#@'), ' '), '') AS authors,
               ltrim(arg_max(value, lines.line_no) FILTER (tag = '#t'), ' ') AS year_text,
               nullif(ltrim(arg_max(value, lines.line_no) FILTER (tag = '#c'), ' '), '') AS venue
        FROM lines GROUP BY file_id, next_record_no),
    bodies AS (
        SELECT file_id, record_no AS line_no, record_key AS paper_key,
               coalesce(list(value ORDER BY lines.line_no) FILTER (tag = '#%' AND value <> ''), []) AS refs,
               max(lines.line_no) FILTER (tag = '#!') AS tag_no
        FROM lines WHERE record_key <> '' GROUP BY file_id, record_no, record_key),
    passages AS (
        SELECT file_id, tag_no, regexp_replace(string_agg(value, ' ' ORDER BY line_no), '{SPACE}+$', '') AS abstract
        FROM lines GROUP BY file_id, tag_no),
    records AS (
        SELECT file_id, line_no, paper_key, title, authors,
               CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') THEN year_text::INT END AS pub_year,
               venue, refs, abstract
        FROM bodies JOIN details USING (file_id, line_no) LEFT JOIN passages USING (file_id, tag_no))"""

DUMP_CORPUS = """corpus AS (
    SELECT file_id, line_no, paper_id, abstract AS text
    FROM records JOIN dictionary USING (paper_key) WHERE abstract IS NOT NULL)"""

DUMP_ID_DICTIONARY = statement(LINES, DICTIONARY, "SELECT * FROM dictionary")

DUMP_RECORDS = statement(LINES, RECORDS, "SELECT * FROM records")

DUMP_ABSTRACTS = statement(
    LINES, DICTIONARY, RECORDS, DUMP_CORPUS, "SELECT * FROM corpus"
)

DUMP_RELABEL = statement(
    LINES,
    DICTIONARY,
    """SELECT file_id, line_no, CASE WHEN tag IN ('#index', '#%') THEN concat(tag, paper_id) ELSE line END AS line
    FROM lines LEFT JOIN dictionary ON value = paper_key WHERE tag NOT IN ('#@', '#t', '#c')""",
)

DUMP_ADJACENCY = statement(
    LINES,
    DICTIONARY,
    """SELECT file_id, record_no AS line_no, own.paper_id AS src,
           coalesce(list(cited.paper_id ORDER BY lines.line_no) FILTER (tag = '#%' AND value <> ''), []) AS dsts
    FROM lines JOIN dictionary own ON own.paper_key = record_key LEFT JOIN dictionary cited ON cited.paper_key = value
    GROUP BY file_id, record_no, own.paper_id""",
)

DUMP_VALIDATION = statement(
    LINES,
    """judged AS (
        SELECT file_id, line_no, CASE
            WHEN tag IN ('#%', '#!') AND record_no IS NULL THEN 'orphan'
            WHEN tag = '#index' AND value = '' THEN 'empty_key'
            WHEN tag = '#index' AND row_number() OVER (PARTITION BY tag, value ORDER BY file_id, line_no) > 1
                THEN 'repeated_key'
            WHEN tag = '#%' AND value = '' THEN 'empty_reference'
            WHEN tag = '#%' AND value = record_key THEN 'self_reference'
            WHEN tag = '#%' AND value NOT IN (SELECT value FROM lines WHERE tag = '#index') THEN 'unknown_reference'
            WHEN tag = '#t' AND NOT regexp_full_match(value, ' *([0-9]{4})?') THEN 'bad_year' END AS defect
        FROM lines)""",
    "SELECT * FROM judged WHERE defect IS NOT NULL",
)
