"""Analyses of the full citation graph: degrees, data quality, ranks, structure and co-citation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citeloom.operators import (
    cocitation,
    communities,
    connectivity,
    crawls,
    graph,
    rank,
)
from citeloom.operators.audit import audit_citations
from citeloom.operators.by_keywords import LIST_LENGTH, rank_groups
from citeloom.operators.ordering import top_papers
from citeloom.plans.loaders import (
    build_job_paths,
    load_citations,
    load_counts,
    load_edges,
    load_pairs,
)
from citeloom.sources import files, sinks
from citeloom.sources.inputs import read_edges
from citeloom.sources.scratch import materialize
from citeloom.sources.stored import StoredTable
from citeloom.sources.tables import load_table


def rank_graph(
    spark: SparkSession, citations: str, output: str, iterations: int = rank.ITERATIONS
) -> DataFrame:
    """Rank every paper in a citation table or edge-list files, and write ``(id,rank)`` lines to ``ranking/``."""
    edges = read_edges(spark, citations, output)
    ranks = rank.rank_papers(edges, iterations=iterations)
    sinks.write_ranking(ranks, f"{output}/ranking")
    return ranks


def rank_graph_until_settled(
    spark: SparkSession, citations: str, output: str, tolerance: float = rank.TOLERANCE
) -> DataFrame:
    """Iterate until no rank changes by more than ``tolerance``, write ``ranking/`` and report the iteration count.

    Intermediate ranks are checkpointed to ``progress/``. A rerun on the same input resumes from the last checkpoint.
    """
    edges = read_edges(spark, citations, output)
    checkpoint_dir = f"{output}/progress/{files.fingerprint(spark, citations)}"
    checkpoint = StoredTable(spark, checkpoint_dir, "paper_id bigint, rank double")
    n_completed = max(
        (int(version.label) for version in checkpoint.live_versions()), default=0
    )

    def save_checkpoint(progress: rank.Progress) -> None:
        checkpoint.replace(progress.ranks, label=str(n_completed + progress.iterations))

    result = rank.rank_until_converged(
        edges, tolerance, checkpoint.read() if n_completed else None, save_checkpoint
    )
    sinks.write_ranking(result.ranks, f"{output}/ranking")
    metrics = {
        "iterations": n_completed + result.iterations,
        "resumed_after": n_completed,
        "last_change": result.last_change,
    }
    sinks.write_supported_papers(spark, output, metrics)
    return result.ranks


def citation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every paper in the citation graph using 50 iterations."""
    return rank_graph(spark, *build_job_paths(spark, data_dir, "citations"))


def citation_rank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every paper in the citation graph, iterating until convergence."""
    return rank_graph_until_settled(
        spark, *build_job_paths(spark, data_dir, "citations")
    )


def field_classics(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` papers in each research field, ranked by citations within that field."""
    papers = load_table(
        spark, data_dir, "papers", "paper_id", "field", "title", "pub_year"
    )
    ranks = rank_groups(
        load_edges(spark, data_dir),
        papers.select("field", "paper_id").dropna(),
        "field",
    )
    top_by_field = materialize(top_papers(ranks, "rank", k, ["field"])).join(
        papers.drop("field"), "paper_id"
    )
    return top_by_field.select("field", "rk", "paper_id", "rank", "title", "pub_year")


def paper_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree, in-degree and distinct citer count of every paper in the graph."""
    return graph.degrees(graph.aggregate_duplicate_edges(load_edges(spark, data_dir)))


def citation_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row counting the citation table's data quality issues that distort ranks."""
    papers = load_table(spark, data_dir, "papers", "paper_id", "pub_year")
    return audit_citations(load_citations(spark, data_dir), papers)


def citer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and maximum of the crawled citation counts of each paper's citers."""
    edges = load_edges(spark, data_dir)
    papers = materialize(
        crawls.with_citations(graph.vertices(edges), load_counts(spark, data_dir))
    )
    aggregations = {"n_messages": count, "message_sum": F.sum, "message_max": F.max}
    citer_stats = graph.aggregate_messages(
        edges, papers, col("citations"), aggregations
    )
    return citer_stats.fillna(0, ["n_messages", "message_sum"]).withColumnRenamed(
        "citations", "own_count"
    )


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's connected component, to identify papers disconnected from the rest of the graph."""
    return connectivity.connected_components(load_edges(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of papers that form citation cycles, which inflate their ranks."""
    return connectivity.circles(
        graph.aggregate_duplicate_edges(load_edges(spark, data_dir))
    )


def citation_communities(
    spark: SparkSession, data_dir: str, tolerance: float = communities.TOLERANCE
) -> DataFrame:
    """Detect research communities from citations alone, iterating while modularity improves by ``tolerance``."""
    return communities.find_communities(load_citations(spark, data_dir), tolerance)


def cocited_papers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` papers most frequently co-cited with each paper."""
    return cocitation.top_cocited(load_pairs(spark, data_dir), k)


def frequent_reference_sets(
    spark: SparkSession, data_dir: str, min_support: int = 10
) -> DataFrame:
    """Find pairs and triples of papers that co-occur in at least ``min_support`` reference lists."""
    return cocitation.frequent_sets(load_pairs(spark, data_dir), min_support)
