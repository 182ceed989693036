"""Graph connectivity: shortest paths, connected components and citation cycles, with no limit on path length."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    when,
    xxhash64,
)

from citeloom.operators import graph, pieces
from citeloom.operators.pinned import CachedEdges
from citeloom.sources.scratch import advance_state, materialize, release, tidy

# Number of propagation steps run as one Spark job between convergence checks.
STEPS_PER_CHECK = 8

# Citation paths are usually short. After this many checks, use pointer doubling whenever the
# update count fails to halve, since that indicates a long chain.
CHECKS_BEFORE_LEAPING = 4

_HAS_NEWS = "value IS DISTINCT FROM before"


def _propagate_min(pairs: DataFrame, start: Column, cost: int) -> DataFrame:
    """Propagate minimum values in both edge directions and return ``(forward, paper_id, value)``.

    Each paper is initialized to ``start``, which may be null, and each edge adds ``cost``. Both
    directions run together, and a paper sends messages only when its value has just decreased. After
    the first convergence check, each step processes only the papers updated since the last check.
    """
    min_value = expr(f"min(IF(src = dst, value, value + {cost})) AS value")
    prev_value = expr("min(IF(src = dst, value, NULL)) AS before")
    should_send = expr(f"src = dst OR {_HAS_NEWS}")
    keys = ["forward", "paper_id"]
    merge_exprs = (
        "coalesce(value, resting) AS value",
        "IF(value IS NULL, resting, before) AS before",
    )
    edges = graph.bidirectional_edges(
        pairs.select("src", "dst").union(graph.self_loops(pairs))
    )
    with CachedEdges(edges, ["forward"]) as cache:
        papers = cache.edges.filter("src = dst").selectExpr(
            "forward", "src AS paper_id"
        )
        state = papers.withColumns({"value": start, "before": lit(None)})
        for _ in range(STEPS_PER_CHECK):
            state = cache.send(state, should_send).agg(min_value, prev_value)
        checkpoint, prev_n_updated = cache.save(state), 0
        for n_checks in itertools.count(1):
            if not (n_updated := checkpoint.filter(_HAS_NEWS).count()):
                return checkpoint.select(*keys, "value")
            if n_checks >= CHECKS_BEFORE_LEAPING and 2 * n_updated > prev_n_updated:
                checkpoint = _propagate_by_pointer_doubling(edges, checkpoint, cost)
            state, baseline, prev_n_updated = (
                checkpoint.filter(_HAS_NEWS),
                cache.rest(checkpoint, "value"),
                n_updated,
            )
            for _ in range(STEPS_PER_CHECK):
                received = (
                    cache.send(state, should_send)
                    .agg(min_value, prev_value)
                    .hint("shuffle_hash")
                )
                state = (
                    received.join(baseline, keys)
                    .filter("resting IS NULL OR value < resting")
                    .drop("resting")
                )
            state = (
                state.hint("shuffle_hash")
                .join(baseline, keys, "right")
                .selectExpr(*keys, *merge_exprs)
            )
            checkpoint = cache.save(state, replacing=checkpoint)


def _propagate_by_pointer_doubling(
    edges: DataFrame, state: DataFrame, cost: int
) -> DataFrame:
    """Propagate values over any distance by pointer doubling, following one incoming edge per paper."""
    pointer = expr("max_by(src, struct(src != dst, src)) AS pointer")
    pointers = edges.groupBy("forward", col("dst").alias("paper_id")).agg(pointer)
    state = advance_state(state, state.join(pointers, ["forward", "paper_id"]))
    while True:
        ancestors = state.selectExpr(
            "forward",
            "paper_id AS pointer",
            "pointer AS further",
            f"value + {cost} AS offer",
        )
        next_state = state.join(ancestors, ["forward", "pointer"]).selectExpr(
            "forward",
            "paper_id",
            "before",
            "further AS pointer",
            "least(value, offer) IS DISTINCT FROM value AS has_gained",
            "least(value, offer) AS value",
        )
        state = advance_state(state, next_state)
        cost = 2 * cost
        if state.filter("has_gained").isEmpty():
            return state


def trace_lineage(pairs: DataFrame, history: Sequence[int]) -> DataFrame:
    """Return ``(direction, paper_id, hops)``, the shortest distance from ``history`` to each 'source' and 'follower'."""
    distances = _propagate_min(
        pairs, when(col("paper_id").isin(list(history)), 0), cost=1
    ).filter("value > 0")
    return distances.selectExpr(
        "IF(forward, 'source', 'follower') AS direction", "paper_id", "value AS hops"
    )


def assign_group_ids(labels: DataFrame, id_col: str) -> DataFrame:
    """Convert materialized ``(paper_id, label)`` rows to ``(paper_id, <smallest id in its group>, n_papers)``."""
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("paper_id").alias(id_col), count("*").alias("n_papers")
        )
    )
    return labels.join(groups, "label").select("paper_id", id_col, "n_papers")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    return (
        edges.join(graph.as_endpoint(labels, "src", src_label="label"), "src")
        .join(graph.as_endpoint(labels, "dst", dst_label="label"), "dst")
        .withColumns({"src": col("src_label"), "dst": col("dst_label")})
        .select(*edges.columns)
    )


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Map each first-level paper to its final label through the coarser levels, joining the smallest tables first."""
    labels = levels[-1]
    for finer in reversed(levels[:-1]):
        coarser = labels.selectExpr("paper_id AS label", "label AS final")
        labels = finer.join(coarser, "label", "left").selectExpr(
            "paper_id", "coalesce(final, label) AS label"
        )
    return materialize(labels)


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of a small in-memory undirected graph and, for each, the smallest vertex in its component."""
    vertices, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(vertices))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return vertices, vertices[parent]


def _label_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    papers, labels = local_connected_components(
        edges["src"].to_numpy(), edges["dst"].to_numpy()
    )
    yield pa.record_batch({"paper_id": papers, "label": labels})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(paper_id, component_id, n_papers)`` for every edge endpoint, ignoring edge direction.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each pass draws a new random
    order and merges every paper into the minimum of itself and its neighbours. The graph shrinks by
    a constant factor per pass, so even a long chain needs only O(log n) passes. Once the remaining
    edge count is small enough, a single task labels the rest.
    """
    edges, levels = edges.select("src", "dst"), []
    for seed in itertools.count():
        # xxhash64 is a permutation of the bigints, so it randomises the order without label collisions.
        # The first pass orders by id: early papers tend to be hubs, so most of the graph contracts at once.
        src, dst = (
            xxhash64(lit(seed), end) if seed else col(end) for end in ("src", "dst")
        )
        endpoints = edges.select(
            explode(array("src", "dst")).alias("paper_id"),
            least(src, dst).alias("label"),
        )
        levels.append(
            materialize(
                endpoints.groupBy("paper_id").agg(F.min("label").alias("label"))
            )
        )
        contracted = relabel_edges(edges, levels[-1]).filter("src != dst")
        edges = advance_state(
            edges,
            contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct(),
        )
        if (n_remaining := edges.count()) <= pieces.MAX_TASK_EDGES:
            break
    if n_remaining:
        levels.append(
            materialize(
                edges.coalesce(1).mapInArrow(
                    _label_remainder, "paper_id bigint, label bigint"
                )
            )
        )
    labels = compose_labels(levels)
    release(edges, *levels)
    return assign_group_ids(labels, "component_id")


def _min_reachability_labels(pairs: DataFrame, seed: int) -> DataFrame:
    """Label each paper with the minimum hash of the papers that reach it (``above``) and that it reaches (``below``)."""
    labels = _propagate_min(pairs, xxhash64(lit(seed), "paper_id"), cost=0)
    agg_exprs = (
        expr("min(IF(forward, value, NULL)) AS above"),
        expr("min(IF(forward, NULL, value)) AS below"),
    )
    return materialize(labels.groupBy("paper_id").agg(*agg_exprs))


@tidy
def strong_components(pairs: DataFrame) -> DataFrame:
    """Return ``(paper_id, label)`` with one label per strongly connected component (SCC); singletons may be omitted.

    All papers in an SCC share the same ``above`` and ``below`` reachability labels. If the two are
    equal, the SCC is resolved. An edge whose endpoints have different labels cannot be on a cycle,
    and dropping such edges splits the rest into independent subgraphs. Large subgraphs go through
    another pass, and small ones are each solved within a single task.
    """
    label_dfs = []
    for seed in itertools.count():
        reachability = _min_reachability_labels(pairs, seed)
        unresolved = reachability.filter("above != below")
        same_label_edges = pairs.join(
            unresolved.withColumnRenamed("paper_id", "src"), "src"
        ).join(
            unresolved.withColumnRenamed("paper_id", "dst"),
            ["dst", "above", "below"],
            "left_semi",
        )
        keyed_edges = same_label_edges.selectExpr(
            "xxhash64(above, below) AS piece", "src", "dst"
        )
        small, large = pieces.split_by_size(keyed_edges, "piece")
        for labels in (
            reachability.filter("above = below").withColumnRenamed("above", "label"),
            _label_local_sccs(small),
        ):
            label_dfs.append(
                labels.selectExpr(
                    "paper_id", f"struct({len(label_dfs)} AS source, label) AS label"
                )
            )
        if large is None:
            return materialize(reduce(DataFrame.union, label_dfs))
        pairs = large.select("src", "dst")


def _label_local_sccs(grouped_edges: GroupedData) -> DataFrame:
    """Label the SCCs of small subgraphs with Kosaraju's algorithm: one forward and one reverse depth-first search."""

    def dfs_postorder(
        root: int, adjacency: dict[int, list[int]], seen: set[int]
    ) -> Iterator[int]:
        stack = [] if root in seen else [root]
        seen.add(root)
        while stack:
            if not adjacency[stack[-1]]:
                yield stack.pop()
            elif (paper := adjacency[stack[-1]].pop()) not in seen:
                seen.add(paper)
                stack.append(paper)

    def label_sccs(edges: pa.Table) -> pa.Table:
        references = defaultdict(list)
        citers = defaultdict(list)
        visited = set()
        labelled = set()
        for src, dst in zip(edges["src"].to_pylist(), edges["dst"].to_pylist()):
            references[src].append(dst)
            citers[dst].append(src)
        postorder = [
            paper
            for root in list(references)
            for paper in dfs_postorder(root, references, visited)
        ]
        labels = {
            paper: root
            for root in reversed(postorder)
            for paper in dfs_postorder(root, citers, labelled)
        }
        return pa.table({"paper_id": list(labels), "label": list(labels.values())})

    return grouped_edges.applyInArrow(label_sccs, "paper_id bigint, label bigint")


@tidy
def circles(edges: DataFrame) -> DataFrame:
    """Return ``(paper_id, group_id, n_papers, is_closed)`` for papers on a cycle, given distinct ``(src, dst)`` pairs.

    A self-citation is a cycle of length one. A closed group has no outgoing citations, so it is a rank sink.
    """
    edges = materialize(edges.select("src", "dst"))
    pairs = edges.filter("src != dst")
    candidates = graph.degrees(pairs.withColumn("n_edges", lit(1))).filter(
        "in_degree > 0 AND out_degree > 0"
    )
    trimmed_edges = materialize(
        graph.subgraph(pairs, materialize(candidates.select("paper_id")))
    )
    groups = assign_group_ids(strong_components(trimmed_edges), "group_id").filter(
        "n_papers > 1"
    )
    self_loops = edges.filter("src = dst").selectExpr(
        "src AS paper_id", "src AS group_id", "1L AS n_papers"
    )
    members = materialize(
        groups.union(self_loops.join(groups, "paper_id", "left_anti"))
    )
    outgoing = edges.join(
        graph.as_endpoint(members, "src", group_id="group_id"), "src"
    ).join(
        graph.as_endpoint(members, "dst", group_id="group_id"),
        ["dst", "group_id"],
        "left_anti",
    )
    open_groups = materialize(
        outgoing.selectExpr("group_id", "false AS is_closed").distinct()
    )
    flagged = members.join(open_groups, "group_id", "left").fillna(True, ["is_closed"])
    return flagged.select("paper_id", "group_id", "n_papers", "is_closed")
