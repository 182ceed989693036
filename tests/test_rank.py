"""Check PageRank against closed-form solutions and a reference power iteration."""

from __future__ import annotations

import pytest

from citeloom.operators import graph, pieces, pinned, rank
from tests import brute_force, samples
from tests.compare import assert_rows, collect_sorted_rows

# A random graph plus cycles of two to five papers, each with one incoming edge from outside the cycle.
CYCLES = [
    (100 * size + position, 100 * size + (position + 1) % size)
    for size in (2, 3, 4, 5)
    for position in range(size)
]
GRAPH = (
    samples.random_graph(5, 40, 90)
    + CYCLES
    + [(size, 100 * size) for size in (2, 3, 4, 5)]
)


def test_small_graphs_match_closed_form_ranks(edges):
    self_loop = [(1, 1)]
    one_citer = [(2, 3)]
    two_citers = [(4, 5), (6, 5)]
    mutual = [(7, 8), (8, 7)]
    duplicates = [(9, 10), (9, 10), (9, 11)]
    unresolved = [(2, None), (12, None)]
    ranks = rank.rank_papers(
        edges(self_loop + one_citer + two_citers + mutual + duplicates + unresolved)
    )
    expected = {3: 0.2775, 5: 0.405, 10: 0.235, 11: 0.1925}
    expected |= dict.fromkeys([1, 7, 8], 1 - 0.85**51) | dict.fromkeys(
        [2, 4, 6, 9], 0.15
    )
    assert_rows(ranks, expected.items())
    assert min(value for _, value in collect_sorted_rows(ranks)) == 0.15


@pytest.mark.parametrize("fitting_memory", [20, 1000])
def test_high_out_degree_paper_is_sharded_without_changing_ranks(
    edges, monkeypatch, fitting_memory
):
    monkeypatch.setattr(pinned, "MAX_PARTITION_EDGES", fitting_memory)
    monkeypatch.setattr(pinned, "MIN_PARTITION_EDGES", 10)
    graph_with_hub = GRAPH + [(1, paper) for paper in range(400)]
    with pinned.CachedEdges(edges(graph_with_hub)) as partitioned:
        assert (
            partitioned.edges.filter("src = 1").select("shard").distinct().count() > 1
        )
    assert_rows(
        rank.rank_papers(edges(graph_with_hub), iterations=4),
        brute_force.ranks(graph_with_hub, 4).items(),
    )


def test_small_and_large_subgraphs_are_ranked_independently(table, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_TASK_EDGES", 30)
    subgraphs = {
        name: samples.random_graph(size, 12, size)
        for name, size in {"a": 5, "b": 25, "c": 60, "d": 80}.items()
    }
    citations = table(
        "g string, src bigint, dst bigint",
        [(g, *edge) for g in subgraphs for edge in subgraphs[g]],
    )
    expected = [
        (g, *paper_rank)
        for g in subgraphs
        for paper_rank in brute_force.ranks(subgraphs[g], 5).items()
    ] + [("e", 1, 0.15)]
    members = table("g string, paper_id bigint", [row[:2] for row in expected])
    assert_rows(
        rank.rank_subgraphs(
            citations.selectExpr("*", "1L AS n_edges"), members, "g", iterations=5
        ),
        expected,
    )


def test_personalised_rank_propagates_one_hop_per_iteration(edges):
    chain = [(paper, paper + 1) for paper in range(6)]
    expected = [(1 + hops, 0.15 * 0.85**hops) for hops in (1, 2, 3)]
    assert_rows(rank.rank_from_history(edges(chain), [1, 99], iterations=3), expected)


def test_converged_ranks_are_within_error_bound(edges):
    converged = rank.rank_until_converged(edges(GRAPH))
    assert converged.last_change <= rank.TOLERANCE
    assert dict(collect_sorted_rows(converged.ranks)) == pytest.approx(
        brute_force.ranks(GRAPH, 300), rel=rank.TOLERANCE / rank.RESET_PROBABILITY
    )


def test_edge_weights_are_normalised_by_out_degree(edges):
    weighted = graph.with_weights(edges([(1, 2), (1, 2), (1, 1), (1, 3), (2, 3)]))
    assert_rows(
        weighted, [(1, 1, 1, 0.25), (1, 2, 2, 0.5), (1, 3, 1, 0.25), (2, 3, 1, 1.0)]
    )


def test_invalid_stopping_criteria_are_rejected(edges):
    with pytest.raises(ValueError, match="iterations"):
        rank.rank_papers(edges(GRAPH), iterations=0)
    with pytest.raises(ValueError, match="tolerance"):
        rank.rank_until_converged(edges(GRAPH), tolerance=0)
