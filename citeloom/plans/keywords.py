"""Keyword-based recommendations for a single query or for every request in the search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import by_keywords, graph, keyword_index, matching
from citeloom.operators.by_keywords import LIST_LENGTH
from citeloom.operators.ordering import top_papers
from citeloom.plans import defaults
from citeloom.plans.loaders import (
    join_paper_details,
    load_edges,
    load_reads,
    load_texts,
)
from citeloom.sources import sinks
from citeloom.sources.inputs import read_edges, read_postings
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.tables import load_table, table_path


def recommend_by_keywords(
    spark: SparkSession,
    citations: str,
    index: str,
    keywords: str,
    output: str,
    strict: bool = False,
) -> DataFrame:
    """Rank the papers matching all comma-separated ``keywords``, and write ``(id,rank)`` lines to ``ranking/``.

    Both inputs may be tables or text files. If ``keywords`` is empty, the whole graph is ranked. A keyword
    missing from the index is ignored unless ``strict`` is set, in which case no papers match.
    """
    edges = read_edges(spark, citations, output)
    ranks = by_keywords.rank_matches(
        edges, read_postings(spark, index, output), keywords, strict
    )
    sinks.write_ranking(ranks, f"{output}/ranking")
    return ranks


def keyword_recommendation(
    spark: SparkSession, data_dir: str, keywords: str = defaults.KEYWORDS
) -> DataFrame:
    """Rank the papers matching all keywords within their citation subgraph."""
    citations = table_path(data_dir, "citations")
    index = table_path(data_dir, "term_postings")
    return recommend_by_keywords(spark, citations, index, keywords, scratch_path(spark))


def keyword_subgraph(
    spark: SparkSession, data_dir: str, keywords: str = defaults.KEYWORDS
) -> DataFrame:
    """Return the weighted citation subgraph of the papers matching all keywords."""
    matches = materialize(
        matching.find_matching_papers(
            load_table(spark, data_dir, "term_postings"), keywords
        )
    )
    return graph.with_weights(graph.subgraph(load_edges(spark, data_dir), matches))


def keyword_reading_list(
    spark: SparkSession,
    data_dir: str,
    keywords: str = defaults.KEYWORDS,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Find the top ``k`` papers on a topic from abstracts and citations, with title, year and citation count.

    The intermediate keyword index is written to ``postings/`` for reuse by later queries.
    """
    postings = keyword_index.build_postings(load_texts(spark, data_dir))
    postings = sinks.save_table(
        keyword_index.sort_by_term(postings),
        f"{output or scratch_path(spark)}/postings",
    )
    ranks = by_keywords.rank_matches(load_edges(spark, data_dir), postings, keywords)
    return join_paper_details(
        spark, data_dir, top_papers(ranks, "rank", k).select("rk", "paper_id", "rank")
    )


def _load_requests_and_postings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "keyword_requests"), load_table(
        spark, data_dir, "term_postings"
    )


def request_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers matching each logged request, both ignoring unknown keywords and requiring all keywords."""
    return matching.count_matches(*_load_requests_and_postings(spark, data_dir))


def request_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` papers in each logged request's citation subgraph, computed in a single batch."""
    return by_keywords.answer_requests(
        *_load_requests_and_postings(spark, data_dir), load_edges(spark, data_dir), k
    )


def keyword_and_history_recommendations(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` matches for each logged request, excluding papers its reader had already read."""
    reads = load_reads(spark, data_dir)
    return by_keywords.answer_requests_unread(
        *_load_requests_and_postings(spark, data_dir),
        load_edges(spark, data_dir),
        reads,
        k,
    )
