"""Expressions that render rows as lines of the text interchange formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, concat_ws, lit, translate

FIELD_SEPARATOR = "###"


def format_tuple(*values: Column | str) -> Column:
    """Format values as ``(a,b)``."""
    return concat(lit("("), concat_ws(",", *values), lit(")"))


def format_dictionary_line() -> Column:
    """Format a dictionary entry as ``key,id``."""
    return concat_ws(",", "paper_key", "paper_id")


def format_abstract_line() -> Column:
    """Format an abstract as ``id###text``, replacing line breaks with spaces."""
    return concat_ws(FIELD_SEPARATOR, "paper_id", translate("text", "\r\n", "  "))


def format_edge_line() -> Column:
    """Format an edge as ``src dst``."""
    return concat_ws(" ", "src", "dst")


def format_adjacency_line() -> Column:
    """Format an adjacency list as ``id ref ref``."""
    return concat_ws(" ", "src", col("dsts").cast("array<string>"))


def format_index_line() -> Column:
    """Format an inverted index entry as ``term###id,id``."""
    return concat_ws(FIELD_SEPARATOR, "term", _join_paper_ids(","))


def format_index_tuple_line() -> Column:
    """Format an inverted index entry as ``(term,List(id, id))``."""
    return format_tuple("term", concat(lit("List("), _join_paper_ids(", "), lit(")")))


def _join_paper_ids(separator: str) -> Column:
    return array_join(col("paper_ids").cast("array<string>"), separator)
