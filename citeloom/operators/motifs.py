"""Count citation triangles and diamonds over materialized, distinct ``(src, dst)`` edges without self-citations.

Let m be the number of papers that A cites and that cite D. If A cites D too, they form m
triangles; either way they form m(m-1)/2 diamonds. Diamonds are counted from m, never enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from citeloom.operators import graph
from citeloom.session import deal, with_scaled_partitions, session_for_row_count
from citeloom.sources.scratch import materialize, rebind_to_session
from citeloom.sources.tables import repartition_small_input

# With up to this many references at each hop, a paper's two-hop paths can be counted in one task.
MAX_WALKED_LIST = 1_000


def _reference_counts(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy(col("src").alias("paper_id")).agg(
            count("*").alias("n_references")
        )
    )


def _outgoing_edges(edges: DataFrame, starts: DataFrame | None) -> DataFrame:
    return (
        repartition_small_input(edges)
        if starts is None
        else repartition_small_input(edges).join(
            graph.as_endpoint(starts, "src"), "src", "left_semi"
        )
    )


def count_triangles(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Return ``(from_id, to_id, n_triangles)`` for triangles that begin at one of ``starts`` (default: all papers).

    For each edge A -> B, only the shorter of the two reference lists is expanded and the other is
    probed, so a high-degree paper never fans out to in-degree times out-degree rows.
    """
    out_degrees = _reference_counts(edges)
    first_hops = (
        _outgoing_edges(edges, starts)
        .join(graph.as_endpoint(out_degrees, "src", src_length="n_references"), "src")
        .join(graph.as_endpoint(out_degrees, "dst", dst_length="n_references"), "dst")
        .selectExpr(
            "src AS from_id",
            "IF(src_length < dst_length, src, dst) AS walked",
            "IF(src_length < dst_length, dst, src) AS probed",
        )
    )
    candidates = first_hops.join(
        edges.selectExpr("src AS walked", "dst AS to_id"), "walked"
    )
    triangles = candidates.join(
        edges.selectExpr("src AS probed", "dst AS to_id"),
        ["probed", "to_id"],
        "left_semi",
    )
    return triangles.groupBy("from_id", "to_id").agg(count("*").alias("n_triangles"))


def count_paths(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Return ``(from_id, to_id, m, is_cited)`` for papers within two hops of a start, including all that form a pattern.

    A hub's out-degree exceeds the squared mean out-degree or ``MAX_WALKED_LIST``. Probing a reference list
    instead of expanding it adds a shuffle of the start's other paths, so it is only worthwhile near hubs.
    """
    edges = with_scaled_partitions(edges)
    first_hops = _outgoing_edges(edges, starts).selectExpr(
        "src AS from_id", "dst AS middle"
    )
    if starts is not None:
        first_hops = materialize(first_hops)
    out_degrees = _reference_counts(edges)
    mean_degree, max_degree = out_degrees.selectExpr(
        "zeroifnull(avg(n_references))", "zeroifnull(max(n_references))"
    ).first()
    hub_threshold = min(int(mean_degree**2), MAX_WALKED_LIST)
    # A task holds its rows twice: in the partial and in the final aggregate.
    n_rows = 2 * _count_total_paths(
        first_hops, out_degrees.filter(col("n_references") <= hub_threshold)
    )
    if max_degree <= hub_threshold:
        return _count_paths_by_expansion(first_hops, edges, n_rows)

    hubs = materialize(out_degrees.filter(col("n_references") > hub_threshold))
    hub_citers = first_hops.join(
        graph.as_endpoint(hubs, "middle"), "middle", "left_semi"
    ).select("from_id")
    near_hubs = materialize(
        hub_citers.union(graph.as_endpoint(hubs, "from_id")).distinct()
    )
    probed_counts = _count_paths_by_probing(
        materialize(first_hops.join(near_hubs, "from_id", "left_semi")),
        edges,
        out_degrees,
    )
    expanded_counts = _count_paths_by_expansion(
        first_hops.join(near_hubs, "from_id", "left_anti"), edges, n_rows
    )
    return with_scaled_partitions(probed_counts, n_rows).unionByName(expanded_counts)


def _count_total_paths(first_hops: DataFrame, out_degrees: DataFrame) -> int:
    """Count the first hops plus their two-hop extensions through papers in ``out_degrees``."""
    in_degrees = first_hops.groupBy("middle").count()
    degrees = in_degrees.join(
        graph.as_endpoint(out_degrees, "middle", length="n_references"),
        "middle",
        "left",
    )
    return degrees.selectExpr(
        "zeroifnull(sum(count * (1 + zeroifnull(length))))"
    ).first()[0]


def _count_paths_by_expansion(
    first_hops: DataFrame, edges: DataFrame, n_rows: int
) -> DataFrame:
    """Compute ``count_paths`` for starts whose paths fit in one task, aggregating them with a single shuffle."""
    two_hop_paths = first_hops.join(
        edges.selectExpr("src AS middle", "dst AS to_id"), "middle"
    ).filter("from_id != to_id")
    direct_citations = first_hops.selectExpr(
        "from_id", "middle AS to_id", "true AS is_cited"
    )
    paths = two_hop_paths.selectExpr("from_id", "to_id", "false AS is_cited").union(
        direct_citations
    )
    return (
        deal(paths, n_rows, "from_id")
        .groupBy("from_id", "to_id")
        .agg(count_if(~col("is_cited")).alias("m"), F.max("is_cited").alias("is_cited"))
    )


def _count_paths_by_probing(
    first_hops: DataFrame, edges: DataFrame, out_degrees: DataFrame
) -> DataFrame:
    """Compute ``count_paths`` for starts with any number of paths.

    The longest reference list among a start's cited papers is not expanded, only probed for targets
    reached by other paths. This avoids a cross product of a hub's citers and references, and misses no
    pattern, since a pattern has at least two paths from A to D.
    """
    hops_with_degree = first_hops.join(
        graph.as_endpoint(out_degrees, "middle", length="n_references"), "middle"
    )
    n_expanded = (F.sum("length") - F.max("length") + count("*")).alias("n_walked")
    longest_lists = materialize(
        hops_with_degree.groupBy("from_id").agg(
            max_by("middle", "length").alias("probed"), n_expanded
        )
    )
    session = session_for_row_count(
        edges.sparkSession, longest_lists.agg(F.sum("n_walked")).first()[0] or 0
    )

    second_hops = edges.selectExpr("src AS middle", "dst AS to_id")
    hops_with_probe = rebind_to_session(longest_lists, session).join(
        first_hops, "from_id"
    )
    two_hop_paths = (
        hops_with_probe.filter("middle != probed")
        .join(second_hops, "middle")
        .filter("from_id != to_id")
    )
    partial_counts = (
        two_hop_paths.selectExpr(
            "from_id", "probed", "to_id", "1 AS n_paths", "false AS is_cited"
        )
        .union(hops_with_probe.selectExpr("from_id", "probed", "middle", "0", "true"))
        .groupBy("from_id", "probed", "to_id")
        .agg(F.sum("n_paths").alias("n_paths"), F.max("is_cited").alias("is_cited"))
    )
    probe_sources = materialize(longest_lists.selectExpr("probed AS src").distinct())
    probe_edges = edges.join(probe_sources, "src", "left_semi").selectExpr(
        "src AS probed", "dst AS to_id", "1 AS hit"
    )
    counts_with_hits = partial_counts.join(probe_edges, ["probed", "to_id"], "left")
    return counts_with_hits.selectExpr(
        "from_id", "to_id", "n_paths + coalesce(hit, 0) AS m", "is_cited"
    )


def _as_patterns(path_counts: DataFrame) -> DataFrame:
    count_exprs = "IF(is_cited, m, 0) AS n_triangles", "m * (m - 1) div 2 AS n_diamonds"
    return path_counts.selectExpr("from_id", "to_id", *count_exprs).filter(
        "n_triangles > 0 OR n_diamonds > 0"
    )


def patterns(edges: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Return ``(from_id, to_id, n_triangles, n_diamonds)`` for pairs with a pattern that begins at one of ``starts``."""
    return _as_patterns(count_paths(edges, starts))


def patterns_between(
    ends: DataFrame, out_edges: DataFrame, in_edges: DataFrame
) -> DataFrame:
    """Compute ``patterns`` for given pairs, from the out-edges of ``from_id`` and the in-edges of ``to_id``."""
    second_hops = in_edges.selectExpr("src AS middle", "dst AS to_id")
    first_hops = out_edges.selectExpr("src AS from_id", "dst AS middle").join(
        second_hops, "middle", "left_semi"
    )
    paths = ends.join(first_hops, "from_id").join(
        second_hops, ["middle", "to_id"], "left_semi"
    )
    direct_citations = in_edges.selectExpr(
        "src AS from_id", "dst AS to_id", "true AS is_cited"
    )
    path_counts = (
        paths.filter("from_id != to_id")
        .groupBy("from_id", "to_id")
        .agg(count("*").alias("m"))
    )
    return _as_patterns(
        path_counts.join(direct_citations, ["from_id", "to_id"], "left")
    )


def _aggregate_by_reader(
    pattern_counts: DataFrame, histories: DataFrame, count_col: str
) -> DataFrame:
    """Sum pattern counts per reader and unread paper. Each read paper's counts are computed once for all its readers."""
    per_paper = materialize(
        pattern_counts.filter(col(count_col) > 0).select("from_id", "to_id", count_col)
    )
    candidates = histories.withColumnRenamed("paper_id", "from_id").join(
        per_paper, "from_id"
    )
    return (
        deal(
            candidates.withColumnRenamed("to_id", "paper_id"),
            candidates.count(),
            "reader_id",
            "paper_id",
        )
        .groupBy("reader_id", "paper_id")
        .agg(F.sum(count_col).alias("n_patterns"))
        .join(histories, ["reader_id", "paper_id"], "left_anti")
    )


def _distinct_read_papers(histories: DataFrame) -> DataFrame:
    return materialize(histories.select("paper_id").distinct())


def recommend_triangles(edges: DataFrame, histories: DataFrame) -> DataFrame:
    """Return ``(reader_id, paper_id, n_patterns)`` for unread papers that close triangles with a read paper."""
    return _aggregate_by_reader(
        count_triangles(edges, _distinct_read_papers(histories)),
        histories,
        "n_triangles",
    )


def recommend_diamonds(edges: DataFrame, histories: DataFrame) -> DataFrame:
    """Return ``(reader_id, paper_id, n_patterns)`` for unread papers that close diamonds with a read paper."""
    return _aggregate_by_reader(
        patterns(edges, _distinct_read_papers(histories)), histories, "n_diamonds"
    )


def patterns_from(citations: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute ``patterns`` for a few starts from raw citations, shuffling only the citations within two hops."""
    sources = graph.as_endpoint(starts, "src")
    neighborhood = materialize(
        citations.join(sources, "src", "left_semi")
        .selectExpr("dst AS src")
        .union(sources)
        .distinct()
    )
    return patterns(
        materialize(
            graph.simple_edges(citations.join(neighborhood, "src", "left_semi"))
        ),
        starts,
    )


def recommend_patterns(citations: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(paper_id, n_triangles, n_diamonds)`` for unread papers that close a pattern with one reading history."""
    by_target = patterns_from(citations, history).groupBy(
        col("to_id").alias("paper_id")
    )
    totals = by_target.agg(
        F.sum("n_triangles").alias("n_triangles"),
        F.sum("n_diamonds").alias("n_diamonds"),
    )
    return totals.join(history, "paper_id", "left_anti")
