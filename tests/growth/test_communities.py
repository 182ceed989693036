"""Test that each community detection iteration shuffles candidate labels and weights only once."""

from __future__ import annotations

import itertools

from citeloom.operators import communities, graph, pinned
from tests.compare import collect_sorted_rows
from tests.growth.plans import shuffles


def test_iteration_shuffles_candidates_once_and_hub_splitting_preserves_labels(
    edges, monkeypatch, written
):
    cliques = [
        pair
        for start in (10, 20)
        for pair in itertools.combinations(range(start, start + 4), 2)
    ]
    citations = cliques + [(paper, 7) for paper in (10, 11, 12, 13, 20, 21)]
    weighted_edges = graph.bidirectional_edges(edges(citations)).selectExpr(
        "src", "dst", "1L AS weight"
    )
    plans, labels = written(pinned, shuffles), []
    for edges_per_split in (2, 99):
        monkeypatch.setattr(communities, "_PART_LINKS", edges_per_split)
        nodes, _ = communities._optimize_level(
            weighted_edges, 2 * len(citations), tolerance=1.0, seed=0
        )
        labels.append(dict(collect_sorted_rows(nodes.select("paper_id", "label"))))
    assert labels[0] == labels[1] and len(set(labels[0].values())) < len(labels[0])
    assert sum({"label", "weight"} <= columns for columns in plans[-1]) == 1
