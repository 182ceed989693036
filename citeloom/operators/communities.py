"""Modularity-based community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Plain label propagation would let one widely cited paper collapse the whole graph into a single
community. With modularity, only edges beyond those expected from a community's size favour joining it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from citeloom.operators import graph
from citeloom.operators.connectivity import (
    compose_labels,
    assign_group_ids,
    relabel_edges,
)
from citeloom.operators.pinned import CachedEdges
from citeloom.sources.scratch import advance_state, materialize, release

TOLERANCE = 0.02

# Percentage of nodes that may move in one iteration. If all could, neighbours would swap labels indefinitely.
_MOVING_PERCENT = 75

# Nodes with more edges than this are salted, so their neighbours' labels are scored across several tasks.
_PART_LINKS = 20_000


def find_communities(citations: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return ``(paper_id, community_id, n_papers)`` for every paper with an edge to another paper.

    At each level, nodes move to the neighbouring community with the highest modularity gain, and the
    communities then become the nodes of the next level. Labels propagate only along edges. Both
    iterations and levels continue while they improve modularity by at least ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    undirected = (
        graph.bidirectional_edges(citations.filter("src != dst"))
        .select("src", "dst")
        .distinct()
    )
    edges = materialize(undirected.withColumn("weight", lit(1).cast("bigint")))
    total_degree, levels = max(edges.count(), 1), []
    while True:
        nodes, gain = _optimize_level(edges, total_degree, tolerance, seed=len(levels))
        levels.append(nodes)
        if gain < tolerance:
            break
        edges = advance_state(
            edges, _sum_weights(relabel_edges(edges, nodes), "src", "dst")
        )
    labels = compose_labels(levels)
    release(edges, *levels)
    return assign_group_ids(labels, "community_id")


def _sum_weights(edges: DataFrame, *by: str) -> DataFrame:
    return edges.groupBy(*by).agg(F.sum("weight").alias("weight"))


def _optimize_level(
    edges: DataFrame, total_degree: int, tolerance: float, seed: int
) -> tuple[DataFrame, float]:
    """Run one Louvain level and return the labelled nodes and the modularity gain.

    Progress is measured over two iterations so that a single poor one does not end the level.
    """
    degrees = edges.groupBy(col("dst").alias("paper_id")).agg(
        F.sum("weight").alias("degree"), ceil(count("*") / _PART_LINKS).alias("n_parts")
    )
    nodes, modularities = materialize(degrees.withColumn("label", col("paper_id"))), []
    hubs = broadcast(
        graph.as_endpoint(nodes.filter("n_parts > 1"), "dst", n_parts="n_parts")
    )
    adjacency = (
        edges.filter("src != dst")
        .union(nodes.selectExpr("paper_id", "paper_id", "0L"))
        .join(hubs, "dst", "left")
    )
    with CachedEdges(adjacency) as cached_edges:
        for iteration in itertools.count():
            node_hash = xxhash64(lit(seed), lit(iteration), "paper_id")
            nodes = _move_nodes(cached_edges, nodes, total_degree, node_hash)
            score, best_score = (
                total or 0.0
                for total in nodes.agg(F.sum("worth"), F.sum("best_worth")).first()
            )
            modularities.append(score / total_degree)
            if best_score - score < 1e-6 or (
                iteration >= 2 and modularities[-1] - modularities[-3] < 2 * tolerance
            ):
                return nodes, modularities[-1] - modularities[0]


def _move_nodes(
    cached_edges: CachedEdges, nodes: DataFrame, total_degree: int, node_hash: Column
) -> DataFrame:
    """Run one iteration: each node sampled by ``node_hash`` takes the best of its own and its neighbours' labels.

    ``worth`` is the modularity contribution of the node's previous label, times the total degree, and
    ``best_worth`` is the same for the best label. The edges are not shuffled, and their messages are shuffled once.
    """
    volumes = materialize(nodes.groupBy("label").agg(F.sum("degree").alias("volume")))
    node_labels = materialize(
        nodes.join(volumes, "label").select("paper_id", "label", "volume")
    )
    candidates = cached_edges.messages(node_labels).selectExpr(
        "dst AS paper_id",
        "pmod(xxhash64(label), coalesce(n_parts, 1)) AS part",
        "label",
        "volume",
        "weight",
    )
    salted_nodes = nodes.selectExpr(
        "paper_id",
        "explode(sequence(0, n_parts - 1)) AS part",
        "degree",
        "n_parts",
        "label AS own_label",
    )
    score = expr(
        f"weight - degree * ((volume - IF(label = own_label, degree, 0)) / {total_degree})"
    )
    tie_break = xxhash64(node_hash, "label") / 2.0**63 * 1e-9
    may_move = pmod(node_hash, lit(100)) < _MOVING_PERCENT
    updated_nodes = cached_edges.save(
        _sum_weights(
            candidates.repartition("paper_id", "part"),
            "paper_id",
            "part",
            "label",
            "volume",
        )
        .join(salted_nodes.hint("shuffle_hash"), ["paper_id", "part"])
        .groupBy("paper_id", "degree", "n_parts", "own_label")
        .agg(
            when(may_move, max_by("label", score + tie_break))
            .otherwise(col("own_label"))
            .alias("label"),
            F.max(when(col("label") == col("own_label"), score)).alias("worth"),
            F.max(score).alias("best_worth"),
        )
    )
    release(nodes, volumes, node_labels)
    return updated_nodes
