"""Keyword-based recommender: rank the papers that match a query by the citations among them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when

from citeloom.operators import graph, matching, rank
from citeloom.operators.ordering import number_rows, top_papers
from citeloom.operators.unread import first_unread, exclude_read_before_request
from citeloom.session import run_concurrently, with_scaled_partitions
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import repartition_small_input

LIST_LENGTH = 8

# Sentinel query for "every paper". It cannot collide with a resolved query, whose words are distinct.
_WHOLE_GRAPH = ","


@tidy
def rank_matches(
    edges: DataFrame, postings: DataFrame, keywords: str, strict: bool = False
) -> DataFrame:
    """Return ``(paper_id, rank)`` for matching papers in the graph, or for the whole graph if ``keywords`` is empty.

    Most queries match few papers, so the subgraph size is checked before running distributed iterations.
    """
    edges = with_scaled_partitions(edges)
    if not keywords:
        return rank.rank_papers(edges)
    matches = materialize(matching.find_matching_papers(postings, keywords, strict))
    # In one pass, keep the edges incident to a match and set their unmatched endpoints to null.
    for endpoint in ("src", "dst"):
        joined = edges.join(
            graph.as_endpoint(matches, endpoint, match="paper_id"), endpoint, "left"
        )
        edges = joined.withColumn(endpoint, col("match")).drop("match")
    incident_edges = materialize(
        edges.filter("src IS NOT NULL OR dst IS NOT NULL").withColumn("query", lit(0))
    )
    members = graph.vertices(incident_edges, ["query"]).dropna()
    return materialize(
        rank.rank_subgraphs(incident_edges.dropna(), members, "query").drop("query")
    )


def rank_groups(edges: DataFrame, members: DataFrame, by: str) -> DataFrame:
    """Return the ``members`` that are in the graph, each with a ``rank`` based on citations within its group.

    Group keys are temporarily encoded as integers, since they would otherwise dominate the size of each edge row.
    """
    n_edges = edges.count()
    vertices = materialize(graph.vertices(with_scaled_partitions(edges, n_edges)))
    members = materialize(
        with_scaled_partitions(members, n_edges).join(vertices, "paper_id", "left_semi")
    )
    group_ids = number_rows(members.groupBy(by).count(), [desc("count"), by], "_group")
    group_ids = group_ids.select(by, col("_group").cast("int"))
    encoded_members = materialize(members.join(group_ids, by, "left").drop(by))
    ranks = rank.rank_subgraphs(
        graph.subgraphs(edges, encoded_members, "_group"), encoded_members, "_group"
    )
    return ranks.join(group_ids, "_group", "left").select(*members.columns, "rank")


def _rank_requests(
    requests: DataFrame,
    postings: DataFrame,
    edges: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct requests with their ``query``, and each query's ``(paper_id, rank)`` rows after ``prune``.

    Each distinct query is ranked once, regardless of how many requests use it.
    """
    no_keywords = coalesce("keywords", lit("")) == ""

    def rank_queries() -> tuple[DataFrame, DataFrame]:
        queries = matching.resolve_queries(
            requests, matching.count_postings_per_term(postings)
        )
        members = matching.match_queries(repartition_small_input(queries), postings)
        return queries, materialize(prune(rank_groups(edges, members, "query")))

    def rank_whole_graph() -> DataFrame | None:
        if requests.filter(no_keywords).isEmpty():
            return None
        return materialize(
            prune(
                rank.rank_papers(with_scaled_partitions(edges)).withColumn(
                    "query", lit(_WHOLE_GRAPH)
                )
            )
        )

    (queries, ranks), global_ranks = run_concurrently(
        requests.sparkSession, rank_queries, rank_whole_graph
    )
    resolved = requests.distinct().join(queries, "keywords", "left")
    with_query = resolved.withColumn(
        "query", when(no_keywords, _WHOLE_GRAPH).otherwise(col("query"))
    )
    answerable = with_query.filter("query IS NOT NULL").drop("keywords", "n_known")
    return answerable, (
        ranks if global_ranks is None else ranks.unionByName(global_ranks)
    )


@tidy
def answer_requests(
    requests: DataFrame, postings: DataFrame, edges: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` papers for each ``(request_id, keywords)``. Null or empty keywords match every paper."""
    requests = requests.select("request_id", "keywords")
    resolved, recs = _rank_requests(
        requests, postings, edges, lambda ranks: top_papers(ranks, "rank", k, ["query"])
    )
    return resolved.join(recs, "query").select("request_id", "rk", "paper_id", "rank")


@tidy
def answer_requests_unread(
    requests: DataFrame,
    postings: DataFrame,
    edges: DataFrame,
    reads: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Like ``answer_requests``, but exclude papers that the reader opened before making the request."""
    resolved, ranks = _rank_requests(requests, postings, edges, lambda ranks: ranks)

    def get_top_per_query(depth: int) -> DataFrame:
        return top_papers(ranks, "rank", depth, ["query"])

    recs = first_unread(
        materialize(resolved),
        "request_id",
        get_top_per_query,
        exclude_read_before_request(reads),
        k,
    )
    return recs.select("request_id", "rk", "paper_id", "rank")
