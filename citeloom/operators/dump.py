"""Parse and validate the tagged bibliography dump.

A record consists of metadata (``#*`` title, ``#@`` authors, ``#t`` year, ``#c`` venue), then ``#index``
and its key, one ``#%`` line per reference, and an optional ``#!`` abstract that may continue on
untagged lines. The dump is passed in as ``(file_id, line_no, line)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    ltrim,
    max_by,
    nullif,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from citeloom.functions.text import rstrip
from citeloom.operators.running import (
    running_max,
    reverse_running_min,
    with_running_aggregates,
)
from citeloom.sources.scratch import materialize

# The line tags of the dump format.
INDEX, REFERENCE, ABSTRACT = "#index", "#%", "#!"
TITLE, AUTHORS, YEAR, VENUE = "#*", "#@", "#t", "#c"

# Files are parsed in blocks of this many lines, so that no task has to hold a whole file.
BLOCK_LINES = 16_384

_IN_ABSTRACT = "tag_no = abstract_no"
_FOUR_DIGITS = r"\A[0-9]{4}\z"


def tag_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``tag`` (empty if untagged) and ``value``, the remainder without trailing whitespace."""
    line = col("line")
    tag = (
        when(line.startswith(INDEX), INDEX)
        .when(line.startswith("#"), substring(line, 1, 2))
        .otherwise("")
    )
    return lines.withColumn("tag", tag).withColumn(
        "value", rstrip(substr(line, length("tag") + 1))
    )


def has_paper_key() -> Column:
    """Return a predicate matching ``#index`` and reference lines with a non-empty paper key."""
    return _has_tag(INDEX, REFERENCE) & (col("value") != "")


def _has_tag(*tags: str) -> Column:
    return col("tag").isin(*tags)


def _with_context(lines: DataFrame) -> DataFrame:
    """Tag each line and add the positions of the nearest tagged lines in its file, including the line itself.

    ``header`` is the preceding ``#index`` line and ``next_header_no`` is the line number of the next one.
    ``tag_no`` and ``abstract_no`` are the line numbers of the most recent tagged line and ``#!`` line.
    """
    line_no = col("line_no")
    running_aggs = {
        "next_header_no": reverse_running_min(when(_has_tag(INDEX), line_no)),
        "header": running_max(
            when(_has_tag(INDEX), struct(line_no, col("value").alias("key")))
        ),
        "tag_no": running_max(when(col("tag") != "", line_no)),
        "abstract_no": running_max(when(_has_tag(ABSTRACT), line_no)),
    }
    return with_running_aggregates(
        tag_lines(lines).drop("line"), ["file_id"], "line_no", BLOCK_LINES, running_aggs
    )


def _filter_by_tags(lines: DataFrame, *tags: str) -> DataFrame:
    """Keep only lines with the given tags to reduce shuffle size; abstracts make up most of a dump's bytes."""
    return lines.filter(expr(" OR ".join(f"startswith(line, '{tag}')" for tag in tags)))


def _drop_abstract_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "line", when(col("line").startswith(ABSTRACT), ABSTRACT).otherwise(col("line"))
    )


def _last_detail(tag: str) -> Column:
    return nullif(ltrim(max_by("value", when(_has_tag(tag), col("line_no")))), lit(""))


def _last_abstract() -> Column:
    start = F.max(when(_has_tag(ABSTRACT), col("line_no")))
    parts = sort_array(
        collect_list(when(expr(_IN_ABSTRACT), struct("line_no", "value")))
    )
    text = array_join(
        F.filter(parts, lambda part: part["line_no"] >= start)["value"], " "
    )
    return when(start.isNotNull(), rstrip(text))


def parse_records(lines: DataFrame) -> DataFrame:
    """Return one row per ``#index`` line with a key: its position, metadata, ordered ``refs`` and ``abstract``.

    Metadata lines belong to the next ``#index`` line and all other lines to the preceding one. If a
    metadata field or abstract is repeated, the last is used. Lines before a file's first record are ignored.
    """
    record_line_no = when(
        _has_tag(TITLE, AUTHORS, YEAR, VENUE), col("next_header_no")
    ).otherwise(col("header.line_no"))
    reference = when(
        _has_tag(REFERENCE) & (col("value") != ""), struct("line_no", "value")
    )
    grouped = (
        _with_context(lines)
        .withColumn("owner", record_line_no)
        .filter("owner IS NOT NULL")
        .groupBy("file_id", "owner")
        .agg(
            F.max(when(_has_tag(INDEX), col("value"))).alias("paper_key"),
            _last_detail(TITLE).alias("title"),
            _last_detail(AUTHORS).alias("authors"),
            _last_detail(YEAR).alias("year"),
            _last_detail(VENUE).alias("venue"),
            sort_array(collect_list(reference))["value"].alias("refs"),
            _last_abstract().alias("abstract"),
        )
    )
    return grouped.filter("paper_key != ''").select(
        "file_id",
        col("owner").alias("line_no"),
        "paper_key",
        "title",
        "authors",
        when(col("year").rlike(_FOUR_DIGITS), col("year").try_cast("int")).alias(
            "pub_year"
        ),
        "venue",
        "refs",
        "abstract",
    )


def parse_record_details(lines: DataFrame) -> DataFrame:
    """Parse only the title, year and venue of each record."""
    return parse_records(_filter_by_tags(lines, INDEX, TITLE, YEAR, VENUE)).drop(
        "authors", "refs", "abstract"
    )


def parse_record_abstracts(lines: DataFrame) -> DataFrame:
    """Return the position, ``paper_key`` and ``abstract`` of each record that has an abstract."""
    abstract_lines = (
        _with_context(lines).filter(_IN_ABSTRACT).filter("header.key != ''")
    )
    records = abstract_lines.groupBy("file_id", "header").agg(
        _last_abstract().alias("abstract")
    )
    return records.selectExpr(
        "file_id", "header.line_no", "header.key AS paper_key", "abstract"
    )


def parse_record_outlines(lines: DataFrame) -> DataFrame:
    """Return each record with its ``refs`` and a ``has_abstract`` flag instead of the abstract text."""
    records = parse_records(
        _drop_abstract_text(_filter_by_tags(lines, INDEX, REFERENCE, ABSTRACT))
    )
    return records.selectExpr(
        "file_id",
        "line_no",
        "paper_key",
        "refs",
        "abstract IS NOT NULL AS has_abstract",
    )


def parse_record_headers(lines: DataFrame) -> DataFrame:
    """Return the position and ``paper_key`` of each record, without a shuffle."""
    headers = tag_lines(_filter_by_tags(lines, INDEX)).filter("value != ''")
    return headers.select("file_id", "line_no", col("value").alias("paper_key"))


def parse_record_references(lines: DataFrame) -> DataFrame:
    """Return one row per reference: the citing record's position and ``paper_key``, plus ``ref_no`` and ``ref_key``."""
    tagged_lines = _with_context(_filter_by_tags(lines, INDEX, REFERENCE))
    return tagged_lines.filter(
        _has_tag(REFERENCE) & (col("value") != "") & (col("header.key") != "")
    ).selectExpr(
        "file_id",
        "header.line_no AS line_no",
        "header.key AS paper_key",
        "line_no AS ref_no",
        "value AS ref_key",
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``paper_key``, keeping the last occurrence in the dump."""
    value_cols = [column for column in records.columns if column != "paper_key"]
    latest = max_by(struct(*value_cols), struct("file_id", "line_no"))
    return (
        records.groupBy("paper_key")
        .agg(latest.alias("last"))
        .select("paper_key", "last.*")
    )


def find_defects(lines: DataFrame) -> DataFrame:
    """Return one row per invalid line, with its text and the first ``defect`` that applies to it."""
    position = struct("file_id", "line_no")
    value = col("value")
    year = ltrim("value")
    line_defect = (
        when(_has_tag(REFERENCE, ABSTRACT) & col("header").isNull(), "orphan")
        .when(_has_tag(INDEX) & (value == ""), "empty_key")
        .when(_has_tag(REFERENCE) & (value == ""), "empty_reference")
        .when(_has_tag(REFERENCE) & (value == col("header.key")), "self_reference")
        .when(_has_tag(YEAR) & (year != "") & ~year.rlike(_FOUR_DIGITS), "bad_year")
    )
    candidates = (
        _with_context(_filter_by_tags(lines, INDEX, REFERENCE, ABSTRACT, YEAR))
        .select("file_id", "line_no", "tag", "value", line_defect.alias("defect"))
        .filter(col("defect").isNotNull() | has_paper_key())
    )
    first_records = materialize(
        parse_record_headers(lines)
        .groupBy("paper_key")
        .agg(F.min(position).alias("first_record"))
    )
    key_defect = when(
        _has_tag(INDEX) & (col("first_record") < position), "repeated_key"
    ).when(_has_tag(REFERENCE) & col("first_record").isNull(), "unknown_reference")
    return (
        candidates.join(first_records, value == col("paper_key"), "left")
        .withColumn("defect", coalesce("defect", key_defect))
        .filter("defect IS NOT NULL")
        .select("file_id", "line_no", concat("tag", "value").alias("line"), "defect")
    )
