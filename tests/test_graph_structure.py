"""Test components, cycles, distances, communities and structural similarity against brute-force results."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from citeloom.operators import cocitation, communities, connectivity, graph, pieces
from tests import brute_force, samples
from tests.compare import assert_rows, collect_sorted_rows


def _cycle_edges(papers: list[int]) -> list[tuple[int, int]]:
    return list(itertools.pairwise([*papers, papers[0]]))


LONG_CYCLE = _cycle_edges(random.Random(1).sample(range(1000, 5000), 3000))
EDGE_CASE_GRAPH = [
    (-5, -5),
    (2**62, -(2**62)),
    (-(2**62), 2**62),
    (700, 701),
    (700, 701),
    (701, 701),
]


@pytest.mark.parametrize("task_edges", [0, 30])
def test_connected_components_handle_long_paths(edges, monkeypatch, task_edges):
    monkeypatch.setattr(pieces, "MAX_TASK_EDGES", task_edges)
    citations = samples.random_graph(2, 300, 220) + LONG_CYCLE[:120] + EDGE_CASE_GRAPH
    assert_rows(
        connectivity.connected_components(edges([*citations, (800, None)])),
        brute_force.components(citations),
    )


def test_strongly_connected_components_handle_long_cycles(edges):
    citations = samples.random_graph(3, 200, 290) + LONG_CYCLE + EDGE_CASE_GRAPH
    assert_rows(
        connectivity.circles(graph.aggregate_duplicate_edges(edges(citations))),
        brute_force.strongly_connected_components(citations),
    )


def test_strongly_connected_components_handle_cycle_chain_exceeding_task_limit(
    edges, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_TASK_EDGES", 12)
    citations = [
        edge
        for i in range(0, 36, 3)
        for edge in [*_cycle_edges([i, i + 1, i + 2]), (i, i + 3)]
    ]
    assert_rows(
        connectivity.circles(edges(citations)),
        brute_force.strongly_connected_components(citations),
    )


def test_lineage_finds_shortest_paths_in_both_directions_on_long_cycle(edges):
    sources = [
        ("source", paper, paper if paper < 900 else paper - 799)
        for paper in range(1, 2000)
    ]
    followers = [
        ("follower", paper, 2000 - paper if paper > 100 else 1201 - paper)
        for paper in range(1, 2000)
    ]
    assert_rows(
        connectivity.trace_lineage(
            edges([*_cycle_edges(list(range(2000))), (100, 900)]), [0]
        ),
        sources + followers,
    )


def test_hub_node_does_not_merge_communities(edges):
    cliques = [range(start, start + 8) for start in (10, 20, 30, 40)]
    clique_edges = [
        pair for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    citations = (
        clique_edges
        + [(paper, 7) for clique in cliques for paper in clique]
        + [(1, 2), (2, 1), (3, 3), (4, None)]
    )
    result = collect_sorted_rows(communities.find_communities(edges(citations)))
    members = brute_force.group_by_key(
        (community, paper) for paper, community, _ in result
    )
    assert sorted(sorted(group - {7}) for group in members.values()) == [
        [1, 2],
        *map(list, cliques),
    ]
    assert all(
        (label, size) == (min(members[label]), len(members[label]))
        for _, label, size in result
    )


def test_community_detection_converges_to_high_modularity(edges):
    result = collect_sorted_rows(communities.find_communities(edges(LONG_CYCLE)))
    assert (
        brute_force.modularity(
            LONG_CYCLE, {paper: community for paper, community, _ in result}
        )
        > 0.95
    )


def test_cocitation_of_long_overlapping_lists_is_exact_with_bounded_intermediate_rows(
    table, monkeypatch
):
    rng, row_counts = random.Random(5), []
    reference_lists = [
        rng.sample(range(300), length) for length in [290, 280, 200, *[150] * 9, 5, 3]
    ]
    pair_counts = Counter(
        pair for refs in reference_lists for pair in itertools.permutations(refs, 2)
    )

    def track_row_counts(make_pairs):
        return (
            lambda *args: row_counts.append((pairs := make_pairs(*args)).count())
            or pairs
        )

    for name in ("_expand", "_expand_in_tiles", "_pair_up"):
        monkeypatch.setattr(
            cocitation, name, track_row_counts(getattr(cocitation, name))
        )
    pairs = table(
        "src bigint, dst bigint",
        [(src, dst) for src, refs in enumerate(reference_lists) for dst in refs],
    )
    cocited = brute_force.group_by_key(
        (paper, (-n, other)) for (paper, other), n in pair_counts.items()
    )
    expected = [
        (paper_id, rank, other, -n)
        for paper_id in cocited
        for rank, (n, other) in enumerate(sorted(cocited[paper_id])[:3], 1)
    ]
    assert_rows(cocitation.top_cocited(pairs, 3), expected)
    assert all(row_counts) and sum(row_counts) < pair_counts.total() / 2
