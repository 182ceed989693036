"""Load tables from a data directory with the schemas that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import by_history, crawls, graph
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.tables import load_table, table_path


def load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(paper_id, text)`` for every abstract."""
    return load_table(spark, data_dir, "abstracts", "paper_id", "text")


def load_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(src, dst)`` for every citation, including unresolved ones."""
    return load_table(spark, data_dir, "citations", "src", "dst")


def load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one edge per resolved citation."""
    return graph.citations_to_edges(load_citations(spark, data_dir))


def load_counted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the edges, aggregating duplicates into an ``n_edges`` count."""
    return materialize(graph.counted_edges(load_citations(spark, data_dir)))


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the deduplicated edges, excluding self-citations."""
    return materialize(graph.simple_edges(load_citations(spark, data_dir)))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the latest crawled citation count for each paper."""
    return crawls.latest_citation_counts(load_table(spark, data_dir, "citation_crawls"))


def load_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``(reader_id, paper_id, read_at)`` for every row of the reading log."""
    return load_table(
        spark, data_dir, "reading_log", "reader_id", "paper_id", "read_at"
    )


def load_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct papers that each reader has opened."""
    return by_history.reader_histories(
        load_table(spark, data_dir, "reading_log", "reader_id", "paper_id")
    )


def join_paper_details(
    spark: SparkSession, data_dir: str, papers: DataFrame
) -> DataFrame:
    """Add ``title``, ``pub_year`` and ``citations`` to a small set of papers, shuffling only the matching rows."""
    papers = materialize(papers)

    def load_matching_rows(table: str, *columns: str) -> DataFrame:
        return load_table(spark, data_dir, table, *columns).join(
            papers, "paper_id", "left_semi"
        )

    with_titles = papers.join(
        load_matching_rows("papers", "paper_id", "title", "pub_year"),
        "paper_id",
        "left",
    )
    enriched = crawls.with_citations(
        with_titles,
        crawls.latest_citation_counts(load_matching_rows("citation_crawls")),
    )
    return enriched.select(*papers.columns, "title", "pub_year", "citations")


def build_job_paths(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return the paths of a job's input ``tables``, followed by a new scratch path for its output."""
    return [*(table_path(data_dir, table) for table in tables), scratch_path(spark)]
