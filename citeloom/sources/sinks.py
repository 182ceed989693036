"""Writers for typed tables, reports and the text interchange formats.

Reruns replace each output using Spark's overwrite mode. Jobs write each output to its own
subdirectory, so other contents of the user's output directory are left untouched.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from citeloom.functions import formats
from citeloom.sources import files

log = logging.getLogger(__name__)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, overwriting any existing data."""
    df.write.mode("overwrite").parquet(path)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row. Reading the part files in name order preserves any sort order."""
    df.select(line).write.mode("overwrite").text(path)


def write_dump(lines: DataFrame, path: str) -> None:
    """Write dump lines partitioned by ``file_id``, preserving line order across part files."""
    ordered = lines.orderBy("file_id", "line_no").select("file_id", "line")
    ordered.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("file_id").text(path)


def write_ranking(ranks: DataFrame, path: str, paper_col: str = "paper_id") -> None:
    """Write ``(paper,rank)`` lines, highest rank first."""
    write_lines(
        ranks.orderBy(desc("rank"), paper_col),
        formats.format_tuple(paper_col, "rank"),
        path,
    )


def write_supported(papers: DataFrame, path: str, paper_col: str = "paper_id") -> None:
    """Write ``(paper,(referred,support))`` lines, highest support first."""
    line = formats.format_tuple(paper_col, formats.format_tuple("referred", "support"))
    write_lines(papers.orderBy(desc("support"), paper_col), line, path)


def write_supported_papers(
    spark: SparkSession, output: str | None, metrics: Mapping[str, object]
) -> None:
    """Log a job's summary metrics and, if ``output`` is given, write them to ``report.json`` in that directory."""
    text = json.dumps(dict(metrics), sort_keys=True)
    log.info("report: %s", text)
    if output:
        files.write_note(spark, f"{output}/report.json", text + "\n")
