"""PageRank iterations are cheap once most papers have converged."""

from __future__ import annotations

from citeloom.operators import pieces, rank
from tests import brute_force
from tests.compare import assert_rows
from tests.growth.loops import track_last_iteration_papers


def test_converged_papers_are_pruned_while_cycle_keeps_updating(edges, monkeypatch):
    citations = [(1, 2), (2, 1), (2, 3)] + [(n, n + 100) for n in range(100, 140)]
    active_papers = track_last_iteration_papers(monkeypatch)
    assert_rows(
        rank.rank_papers(edges(citations), iterations=8),
        brute_force.ranks(citations, 8).items(),
    )
    assert active_papers[-1] == {1, 2, 3}


def test_large_subgraphs_iterate_only_over_unconverged_papers(table, monkeypatch):
    monkeypatch.setattr(pieces, "MAX_TASK_EDGES", 1)
    groups = {"a": [(1, 2), (2, 1), (5, 1), (6, 7)], "b": [(1, 1), (1, 3), (5, 2)]}
    citations = table(
        "g string, src bigint, dst bigint",
        [(g, *edge) for g in groups for edge in groups[g]],
    )
    expected = [
        (g, *ranked)
        for g in groups
        for ranked in brute_force.ranks(groups[g], 7).items()
    ]
    members = table("g string, paper_id bigint", [row[:2] for row in expected])
    active_papers = track_last_iteration_papers(monkeypatch)
    assert_rows(
        rank.rank_subgraphs(
            citations.selectExpr("*", "1L AS n_edges"), members, "g", iterations=7
        ),
        expected,
    )
    assert active_papers[-1] == {1, 2, 3}
