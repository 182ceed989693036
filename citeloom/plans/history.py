"""History-based recommendation plans, for a single reading history or for every reader in the reading log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import by_history, connectivity, graph, motifs, rank, similarity
from citeloom.operators.by_history import LIST_LENGTH
from citeloom.plans import defaults
from citeloom.plans.loaders import (
    join_paper_details,
    load_citations,
    load_counted_edges,
    load_edges,
    load_histories,
    load_pairs,
    load_texts,
)
from citeloom.sources import sinks
from citeloom.sources.inputs import read_edges
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.tables import load_table, table_path, values_table


def _history_table(spark: SparkSession, history: Sequence[int]) -> DataFrame:
    return values_table(spark, "paper_id", "bigint", history)


def recommend_by_history(
    spark: SparkSession,
    citations: str,
    history: Sequence[int],
    output: str,
    threshold: int = by_history.STRICT,
    unread_only: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Recommend papers for one reading history, and write ``(id,(referred,support))`` lines to ``recommendations/``.

    ``citations`` is the path to a table or edge-list files. ``reverse`` reverses the citation edges, which finds
    recent work instead of older, foundational papers.
    """
    edges = read_edges(spark, citations, output)
    edges = graph.reverse(edges) if reverse else edges
    history_df = _history_table(spark, history)
    recommendations = materialize(
        by_history.recommend(
            edges, history_df, threshold=threshold, unread_only=unread_only
        )
    )
    sinks.write_supported(recommendations, f"{output}/recommendations")
    return recommendations


def history_recommendation(
    spark: SparkSession, data_dir: str, history: Sequence[int] = defaults.HISTORY
) -> DataFrame:
    """Recommend papers that are cited repeatedly by a reading history's direct references."""
    return recommend_by_history(
        spark, table_path(data_dir, "citations"), history, scratch_path(spark)
    )


def history_reading_list(
    spark: SparkSession,
    data_dir: str,
    history: Sequence[int] = defaults.HISTORY,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` unread papers for a reading history, with title, year and citation count."""
    candidates = by_history.recommend(
        load_edges(spark, data_dir), _history_table(spark, history), unread_only=True
    )
    return join_paper_details(
        spark, data_dir, by_history.top_k_by_support(candidates, k)
    )


def reversed_history_recommendation(
    spark: SparkSession, data_dir: str, history: Sequence[int] = defaults.HISTORY
) -> DataFrame:
    """Recommend recent work that repeatedly cites the papers citing a reading history."""
    return by_history.recommend(
        graph.reverse(load_edges(spark, data_dir)), _history_table(spark, history)
    )


def reversed_pattern_recommendation(
    spark: SparkSession, data_dir: str, history: Sequence[int] = defaults.HISTORY
) -> DataFrame:
    """Recommend recent unread papers that reach a paper in the history through triangle and diamond motifs."""
    return motifs.recommend_patterns(
        graph.reverse(load_citations(spark, data_dir)), _history_table(spark, history)
    )


def personalized_rank(
    spark: SparkSession, data_dir: str, history: Sequence[int] = defaults.HISTORY
) -> DataFrame:
    """Rank unread papers by personalized PageRank seeded with a reading history."""
    return rank.rank_from_history(load_edges(spark, data_dir), history)


def citation_lineage(
    spark: SparkSession, data_dir: str, history: Sequence[int] = defaults.HISTORY
) -> DataFrame:
    """Return all papers that transitively cite or are cited by a reading history, with hop counts."""
    return connectivity.trace_lineage(
        graph.simple_edges(load_citations(spark, data_dir)), history
    )


def content_recommendation(
    spark: SparkSession,
    data_dir: str,
    history: Sequence[int] = defaults.HISTORY,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the unread papers whose abstracts are most similar to a reading history, including uncited papers."""
    return similarity.recommend_similar_to_history(
        load_texts(spark, data_dir), history, k
    )


def _load_graph_and_histories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_counted_edges(spark, data_dir), load_histories(spark, data_dir)


def reader_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` history-based recommendations for each reader."""
    return by_history.recommend_to_readers(
        *_load_graph_and_histories(spark, data_dir), k
    )


def reader_unread_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unread recommendations for each reader, requiring only one triangle or diamond motif."""
    edges, histories = _load_graph_and_histories(spark, data_dir)
    return by_history.recommend_to_readers(
        edges, histories, threshold=by_history.LOOSE, unread_only=True
    )


def triangle_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's unread papers that close a citation triangle with a paper in their history."""
    return motifs.recommend_triangles(
        load_pairs(spark, data_dir), load_histories(spark, data_dir)
    )


def diamond_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's unread papers that close a citation diamond with a paper in their history."""
    return motifs.recommend_diamonds(
        load_pairs(spark, data_dir), load_histories(spark, data_dir)
    )


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the most cited unread papers for readers whose history is missing or too sparse for recommendations."""
    readers, requesters = (
        load_table(spark, data_dir, table, "reader_id")
        for table in ("reading_log", "keyword_requests")
    )
    return by_history.cold_start(
        *_load_graph_and_histories(spark, data_dir),
        readers.union(requesters).dropna().distinct(),
        k,
    )
