"""Readers for job inputs, each accepting Parquet files, a stored table or text files.

Malformed text lines are counted and, if ``output`` is given, quarantined with their rejection
reasons under its ``rejected/LAYOUT/`` directory. Non-empty text with no valid lines raises ``InputError``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from citeloom.operators import graph, interchange
from citeloom.sources import sinks, text_files
from citeloom.sources.files import is_parquet
from citeloom.sources.tables import (
    SCHEMAS,
    InputError,
    conform_to_schema,
    read_rows,
    read_table,
)

log = logging.getLogger(__name__)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a tagged dump as ``(file_id, line_no, line)``."""
    if is_parquet(spark, path):
        return read_table(spark, path, "dump_lines")
    return text_files.read_numbered_lines(spark, path)


def read_import_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read the import lines for ``layout`` as ``line`` plus ``line_id`` (tables) or ``file`` (text files)."""
    if is_parquet(spark, path):
        return (
            read_table(spark, path, "import_lines")
            .filter(col("layout") == layout)
            .drop("layout")
        )
    return text_files.read_lines(spark, path)


def _read_text(
    spark: SparkSession, path: str, layout: str, output: str | None
) -> DataFrame:
    """Parse text files and return the valid rows. Malformed lines are reported, never silently dropped."""
    lines = text_files.read_lines(spark, path)
    valid_df, rejects = interchange.LAYOUT_PARSERS[layout](lines)
    counts = (
        lines.withColumn("reason", interchange.rejection_reason(layout))
        .agg(*interchange.line_counts())
        .first()
    )
    if counts.n_malformed:
        log.warning(
            "%s: %d of %d lines are malformed", path, counts.n_malformed, counts.n_lines
        )
    if output:
        sinks.write_table(
            rejects if counts.n_malformed else rejects.limit(0),
            f"{output}/rejected/{layout}/quarantine",
        )
        sinks.write_supported_papers(
            spark, f"{output}/rejected/{layout}", counts.asDict()
        )
    if counts.n_lines and not counts.n_valid:
        raise InputError(
            f"{path}: none of its {counts.n_lines} lines is valid in the layout '{layout}'"
        )
    return valid_df


def read_edges(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Read ``(src, dst, n_edges)`` from a citation table or ``src dst`` text files.

    A table may supply duplicate edge counts in its own ``n_edges`` column, as a stored graph does.
    """
    if not is_parquet(spark, path):
        return graph.citations_to_edges(_read_text(spark, path, "edges", output))
    df = read_rows(spark, path)
    edges = df if "n_edges" in df.columns else df.withColumn("n_edges", lit(1))
    return conform_to_schema(
        edges, path, "src bigint, dst bigint, n_edges bigint"
    ).filter("dst IS NOT NULL")


def read_abstracts(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Read ``(paper_id, text, added_at)`` from an abstracts table or ``id###text`` files. ``added_at`` may be null."""
    df = (
        read_rows(spark, path)
        if is_parquet(spark, path)
        else _read_text(spark, path, "abstracts", output)
    )
    abstracts = (
        df
        if "added_at" in df.columns
        else df.withColumn("added_at", lit(None).cast("timestamp"))
    )
    return conform_to_schema(abstracts, path, SCHEMAS["abstracts"])


def read_postings(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Read ``(term, paper_id)`` from a postings table or index files."""
    if is_parquet(spark, path):
        return read_table(spark, path, "term_postings")
    return _read_text(spark, path, "index", output)
