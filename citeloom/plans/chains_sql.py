"""DuckDB reference queries for the end-to-end pipelines."""

from citeloom.plans.common_sql import (
    EXAMPLE_TEXT,
    MATCHES_AS_MEMBERS,
    VERTICES,
    matches,
    ranks,
    statement,
    support,
)
from citeloom.plans.corpus_sql import POSTINGS
from citeloom.plans.defaults import HISTORY_KEYS
from citeloom.plans.dump_sql import DICTIONARY, DUMP_CORPUS, LINES, RECORDS

_KEY_EDGES = "key_edges AS (SELECT paper_key AS src, unnest(refs) AS dst FROM records)"

DUMP_TO_KEYWORD_RECOMMENDATION = statement(
    LINES,
    DICTIONARY,
    RECORDS,
    DUMP_CORPUS,
    POSTINGS,
    _KEY_EDGES,
    """edges AS (
        SELECT a.paper_id AS src, b.paper_id AS dst
        FROM key_edges k JOIN dictionary a ON a.paper_key = k.src JOIN dictionary b ON b.paper_key = k.dst)""",
    VERTICES,
    EXAMPLE_TEXT,
    matches("postings"),
    MATCHES_AS_MEMBERS,
    ranks(),
    "SELECT paper_id, paper_key, rank FROM ranks JOIN dictionary USING (paper_id)",
)

DUMP_TO_HISTORY_RECOMMENDATION = statement(
    LINES,
    RECORDS,
    _KEY_EDGES,
    f"histories AS (SELECT 0 AS reader_id, unnest({list(HISTORY_KEYS)}) AS paper_id)",
    support("key_edges"),
    "SELECT paper_id AS paper_key, referred, support FROM supported WHERE referred + support > 2",
)
