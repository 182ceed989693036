"""Map query names to their DuckDB reference SQL, where available."""

from __future__ import annotations

import importlib
import importlib.util
import inspect

from citeloom.cli import discover_commands
from citeloom.plans import corpus_sql
from citeloom.streaming import final_tables_sql

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if "data_dir" in inspect.signature(query).parameters
}


def _find_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__ + "_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


STATEMENTS = {
    **{name: sql for name in QUERIES if (sql := _find_reference_sql(name))},
    "term_statistics_sql": corpus_sql.TERM_STATISTICS,
    "stream_citation_counts": final_tables_sql.CITATION_COUNTS,
    "stream_pattern_detection": final_tables_sql.CITATION_PATTERNS,
    "stream_dump_ingest": final_tables_sql.LATEST_RECORDS,
    "stream_document_frequencies": final_tables_sql.DOCUMENT_FREQUENCIES,
    "stream_reading_histories": final_tables_sql.READING_HISTORIES,
    "stream_reader_recommendations": final_tables_sql.UNREAD_RECOMMENDATIONS,
    "stream_weekly_reads": final_tables_sql.WEEKLY_FAVOURITES,
    "stream_request_answers": final_tables_sql.REQUEST_ANSWERS,
    "stream_request_follow_ups": final_tables_sql.REQUEST_FOLLOW_UPS,
}
