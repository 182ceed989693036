"""The citation graph as DataFrames: edges ``(src, dst, n_edges)``, where ``src`` cites ``dst``.

Functions with a ``by`` argument treat each value of those columns as a separate graph.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
)

from citeloom.sources.scratch import materialize

# Maximum number of groups per paper to collect into an array and join to its edges.
MAX_LISTED_GROUPS = 64


def citations_to_edges(citations: DataFrame) -> DataFrame:
    """Return one edge per resolved citation, including duplicates and self-citations. Requires no shuffle."""
    return citations.filter("dst IS NOT NULL").selectExpr("src", "dst", "1L AS n_edges")


def aggregate_duplicate_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``(src, dst)`` pair, summing ``n_edges`` over duplicates."""
    return edges.groupBy(*by, "src", "dst").agg(F.sum("n_edges").alias("n_edges"))


def counted_edges(citations: DataFrame) -> DataFrame:
    """Return the resolved citations as edges, with duplicates aggregated into ``n_edges``."""
    return aggregate_duplicate_edges(citations_to_edges(citations))


def simple_edges(citations: DataFrame) -> DataFrame:
    """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
    return citations.filter("src != dst").select("src", "dst").distinct()


def reverse(edges: DataFrame) -> DataFrame:
    """Reverse every edge so that it points from the cited paper to the citing paper."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan; ``forward`` marks the original direction."""
    forward_edge = "struct(true AS forward, src, dst)"
    reverse_edge = "struct(false AS forward, dst AS src, src AS dst)"
    return edges.selectExpr(f"inline(array({forward_edge}, {reverse_edge}))")


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``paper_id``."""
    return edges.select(*by, explode(array("src", "dst")).alias("paper_id")).distinct()


def self_loops(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a self-loop for every paper. These carry state to the next iteration without a second join."""
    return vertices(edges, by).selectExpr(*by, "paper_id AS src", "paper_id AS dst")


def degrees(edges: DataFrame) -> DataFrame:
    """Compute each paper's ``out_degree``, ``in_degree`` and ``n_citers`` (excluding itself) from aggregated edges."""
    endpoints = edges.select(
        "*", posexplode(array("src", "dst")).alias("is_cited", "paper_id")
    )
    return endpoints.groupBy("paper_id").agg(
        expr("sum(n_edges * (1 - is_cited)) AS out_degree"),
        expr("sum(n_edges * is_cited) AS in_degree"),
        expr("count_if(is_cited = 1 AND src != dst) AS n_citers"),
    )


def citer_counts(edges: DataFrame) -> DataFrame:
    """Return ``(paper_id, n_citers)`` for every cited paper in a simple graph."""
    return edges.groupBy(col("dst").alias("paper_id")).agg(count("*").alias("n_citers"))


def as_endpoint(papers: DataFrame, end: str, **columns: str) -> DataFrame:
    """Select and alias paper columns for a join on an edge endpoint, e.g. ``as_endpoint(t, 'src', src_year='year')``."""
    return papers.selectExpr(
        f"paper_id AS {end}",
        *(f"{source} AS {name}" for name, source in columns.items()),
    )


def subgraph(edges: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the induced subgraph: the edges with both endpoints in ``papers``."""
    induced_edges = edges.join(as_endpoint(papers, "src"), "src", "left_semi").join(
        as_endpoint(papers, "dst"), "dst", "left_semi"
    )
    return induced_edges.select(*edges.columns)


def subgraphs(edges: DataFrame, members: DataFrame, by: str) -> DataFrame:
    """Return the induced subgraph of each group in the materialized ``members``. Groups may overlap.

    Each edge is joined to the group arrays of its endpoints and assigned to their intersection, so it
    is shuffled as one row regardless of the group count. Skewed papers, which belong to too many
    groups for an array, have their edges handled by ``_probe_groups``.
    """
    group_counts = materialize(
        members.groupBy("paper_id").agg(count("*").alias("n_groups"))
    )
    skewed_papers = materialize(
        group_counts.filter(col("n_groups") > MAX_LISTED_GROUPS)
    )
    unskewed_members = members.join(skewed_papers, "paper_id", "left_anti").groupBy(
        "paper_id"
    )
    group_arrays = materialize(
        unskewed_members.agg(sort_array(collect_list(by)).alias("groups"))
    )
    induced_edges = (
        as_endpoint(group_arrays, "src", src_groups="groups")
        .join(edges, "src")
        .join(as_endpoint(group_arrays, "dst", dst_groups="groups"), "dst")
        .select(
            explode(array_intersect("src_groups", "dst_groups")).alias(by),
            *edges.columns,
        )
    )
    if skewed_papers.isEmpty():
        return induced_edges
    outgoing = edges.join(as_endpoint(skewed_papers, "src"), "src", "left_semi")
    incoming = edges.join(as_endpoint(skewed_papers, "dst"), "dst", "left_semi").join(
        as_endpoint(skewed_papers, "src"), "src", "left_anti"
    )
    return induced_edges.unionByName(
        _probe_groups(outgoing.unionByName(incoming), members, group_counts, by)
    )


def _probe_groups(
    edges: DataFrame, members: DataFrame, group_counts: DataFrame, by: str
) -> DataFrame:
    """Find the groups shared by each edge's endpoints, starting from the one with fewer groups to limit join fan-out."""
    oriented = (
        edges.join(as_endpoint(group_counts, "src", src_groups="n_groups"), "src")
        .join(as_endpoint(group_counts, "dst", dst_groups="n_groups"), "dst")
        .selectExpr(
            *edges.columns,
            "IF(src_groups <= dst_groups, src, dst) AS paper_id",
            "IF(src_groups <= dst_groups, dst, src) AS other_id",
        )
    )
    candidates = oriented.join(members.select(by, "paper_id"), "paper_id")
    other_members = members.select(by, col("paper_id").alias("other_id"))
    return candidates.join(other_members, [by, "other_id"], "left_semi").select(
        by, *edges.columns
    )


def with_weights(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate duplicate edges and add ``weight``: ``n_edges`` divided by the out-degree of ``src``."""
    out_degrees = materialize(
        edges.groupBy(*by, "src").agg(F.sum("n_edges").alias("out_degree"))
    )
    # Aggregating after the join avoids an extra shuffle.
    weighted = aggregate_duplicate_edges(
        edges.join(out_degrees, [*by, "src"]), [*by, "out_degree"]
    )
    return weighted.selectExpr(
        *by, "src", "dst", "n_edges", "n_edges / out_degree AS weight"
    )


def aggregate_messages(
    edges: DataFrame,
    state: DataFrame,
    message: Column,
    aggregators: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Send one message along every edge row and aggregate the messages by destination paper.

    ``state`` has one row per ``paper_id`` and should be materialized. ``message`` may use the columns
    of the edge and of its sender's state. ``aggregators`` maps output column names to aggregate functions
    such as ``F.sum``. Returns ``state`` plus those columns, which are null if no message was received.
    """
    edges_with_state = edges.join(state.withColumnRenamed("paper_id", "src"), "src")
    received = edges_with_state.groupBy(col("dst").alias("paper_id")).agg(
        *(aggregate(message).alias(name) for name, aggregate in aggregators.items())
    )
    return state.join(received, "paper_id", "left")
