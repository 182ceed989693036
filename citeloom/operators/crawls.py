"""Citation counts crawled from an external service, allowing for failed, duplicate and late-arriving attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct

from citeloom.sources.scratch import materialize


def attempts_to_counts(crawls: DataFrame) -> DataFrame:
    """Convert each crawl attempt to ``(paper_id, cited_count, counted_at, last_tried_at)``."""
    return crawls.selectExpr(
        "paper_id",
        "cited_count",
        "IF(cited_count IS NULL, NULL, crawled_at) AS counted_at",
        "crawled_at AS last_tried_at",
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Reduce rows with the ``attempts_to_counts`` schema to the latest count per paper, taking the largest on a tie.

    The merge is commutative, associative and idempotent, so stored and new rows can be merged freely.
    """
    latest = F.max(struct("counted_at", "cited_count")).alias("newest")
    merged = counts.groupBy("paper_id").agg(
        latest, F.max("last_tried_at").alias("last_tried_at")
    )
    return merged.select(
        "paper_id", "newest.cited_count", "newest.counted_at", "last_tried_at"
    )


def latest_citation_counts(crawls: DataFrame) -> DataFrame:
    """Return materialized ``(paper_id, citations)`` rows from each paper's latest successful crawl, if any."""
    merged = merge_counts(attempts_to_counts(crawls.filter("cited_count IS NOT NULL")))
    return materialize(merged.selectExpr("paper_id", "cited_count AS citations"))


def with_citations(papers: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each paper's ``citations`` from ``latest_citation_counts``, defaulting to 0."""
    return papers.join(counts, "paper_id", "left").withColumn(
        "citations", coalesce("citations", lit(0))
    )
