"""Parsers for the line formats used to exchange graphs, abstracts and indexes between collections.

Each takes a DataFrame with a ``line`` column and skips blank lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    count,
    count_if,
    forall,
    inline,
    instr,
    regexp_extract,
    size,
    split,
    substr,
    substring_index,
    when,
)

from citeloom.functions import text
from citeloom.functions.formats import FIELD_SEPARATOR

SKIPPED = "skipped"

# An id has at most 18 digits, so that it always fits a bigint.
_ID_PATTERN = r"\A[0-9]{1,18}\z"

# The two index line formats, ``term###1,2`` and ``(term,List(1, 2))``. A term may contain any character.
_PLAIN_INDEX_PATTERN = r"(?s)\A(.+)###([^#]*)\z"
_TUPLE_INDEX_PATTERN = r"(?s)\A\((.+),List\(([^(]*)\)\)\z"


class ParseResult(NamedTuple):
    """Typed ``rows`` parsed from valid lines, and the rejected lines with their ``reason``."""

    rows: DataFrame
    rejects: DataFrame


def _is_id(field: Column) -> Column:
    return field.rlike(_ID_PATTERN)


def _fields() -> Column:
    return split(text.strip("line"), r"\s+")


def _explode_with_head(head: Column, items: Column) -> Column:
    """Explode ``items`` into ``(head, item)`` rows. With a plain ``explode``, Spark would reparse the head per item."""
    return inline(arrays_zip(array_repeat(head, size(items)), items))


def _parse_abstract_id() -> Column:
    return text.strip(substring_index("line", FIELD_SEPARATOR, 1))


def _parse_term_and_ids() -> tuple[Column, Column]:
    line = text.rstrip("line")
    is_tuple = line.rlike(_TUPLE_INDEX_PATTERN)
    term = when(is_tuple, regexp_extract(line, _TUPLE_INDEX_PATTERN, 1)).otherwise(
        regexp_extract(line, _PLAIN_INDEX_PATTERN, 1)
    )
    ids = when(
        is_tuple, split(regexp_extract(line, _TUPLE_INDEX_PATTERN, 2), ", ")
    ).otherwise(split(regexp_extract(line, _PLAIN_INDEX_PATTERN, 2), ","))
    return term, ids


def rejection_reason(layout: str | None) -> Column:
    """Return null for a line that is valid in ``layout``, ``SKIPPED`` for a blank or comment line, else an error code."""
    blank_check = when(text.strip("line") == "", SKIPPED)
    if layout == "edges":
        format_check = blank_check.when(col("line").startswith("#"), SKIPPED).when(
            size(_fields()) < 2, "missing_field"
        )
        return format_check.when(~forall(F.slice(_fields(), 1, 2), _is_id), "bad_id")
    if layout == "adjacency":
        return blank_check.when(~forall(_fields(), _is_id), "bad_id")
    if layout == "abstracts":
        format_check = blank_check.when(
            ~col("line").contains(FIELD_SEPARATOR), "missing_separator"
        )
        return format_check.when(~_is_id(_parse_abstract_id()), "bad_id")
    if layout == "index":
        term, ids = _parse_term_and_ids()
        return blank_check.when(term == "", "unknown_form").when(
            ~forall(ids, _is_id), "bad_id"
        )
    return blank_check.otherwise("unknown_layout")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against its ``layout`` column and add the ``rejection_reason`` as ``reason``."""
    reason = rejection_reason(None)
    for layout in LAYOUT_PARSERS:
        reason = when(col("layout") == layout, rejection_reason(layout)).otherwise(
            reason
        )
    return lines.withColumn("reason", reason)


def line_counts() -> list[Column]:
    """Return aggregates that count total, skipped, valid and malformed lines from the ``reason`` column."""
    return [
        count("*").alias("n_lines"),
        count_if(col("reason") == SKIPPED).alias("n_skipped"),
        count_if(col("reason").isNull()).alias("n_valid"),
        count_if(col("reason") != SKIPPED).alias("n_malformed"),
    ]


def _split_valid_and_rejected(lines: DataFrame, layout: str) -> ParseResult:
    validated = lines.withColumn("reason", rejection_reason(layout))
    return ParseResult(
        validated.filter("reason IS NULL"), validated.filter(col("reason") != SKIPPED)
    )


def parse_edges(lines: DataFrame) -> ParseResult:
    """Parse ``src dst`` lines into ``(src, dst)`` rows. Extra fields and ``#`` comment lines are ignored."""
    valid, rejects = _split_valid_and_rejected(lines, "edges")
    endpoints = (
        _fields()[index].cast("bigint").alias(name)
        for index, name in enumerate(("src", "dst"))
    )
    return ParseResult(valid.select(*endpoints), rejects)


def parse_adjacency(lines: DataFrame) -> ParseResult:
    """Parse ``id ref ref`` lines into one ``(src, dst)`` row per reference. Any invalid id rejects the whole line."""
    valid, rejects = _split_valid_and_rejected(lines, "adjacency")
    ids = _fields().try_cast("array<bigint>")
    return ParseResult(
        valid.select(
            _explode_with_head(ids[0], F.slice(ids, 2, size(ids))).alias("src", "dst")
        ),
        rejects,
    )


def parse_abstracts(lines: DataFrame) -> ParseResult:
    """Parse ``id###text`` lines into ``(paper_id, text)`` rows, splitting only on the first ``###``."""
    valid, rejects = _split_valid_and_rejected(lines, "abstracts")
    body = text.rstrip(
        substr("line", instr("line", FIELD_SEPARATOR) + len(FIELD_SEPARATOR))
    )
    return ParseResult(
        valid.select(
            _parse_abstract_id().cast("bigint").alias("paper_id"), body.alias("text")
        ),
        rejects,
    )


def parse_index(lines: DataFrame) -> ParseResult:
    """Parse index lines in either format into one ``(term, paper_id)`` row per id, keeping duplicates."""
    (term, ids), (valid, rejects) = _parse_term_and_ids(), _split_valid_and_rejected(
        lines, "index"
    )
    return ParseResult(
        valid.select(
            _explode_with_head(term, ids.try_cast("array<bigint>")).alias(
                "term", "paper_id"
            )
        ),
        rejects,
    )


LAYOUT_PARSERS = {
    "edges": parse_edges,
    "adjacency": parse_adjacency,
    "abstracts": parse_abstracts,
    "index": parse_index,
}


def parse_token_lists(lines: DataFrame) -> DataFrame:
    """Parse abstract lines leniently: the first token is the ``paper_id`` and the rest are its ``tokens``."""
    first_token = regexp_extract("line", text.TOKEN_PATTERN, 0)
    tokens = text.tokens("line")
    return lines.filter(first_token != "").select(
        first_token.alias("paper_id"), F.slice(tokens, 2, size(tokens)).alias("tokens")
    )
