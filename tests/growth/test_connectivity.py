"""Test that the strongly connected components search stays cheap once most papers have converged."""

from __future__ import annotations

from citeloom.operators import connectivity
from tests import brute_force
from tests.compare import assert_rows
from tests.growth.loops import track_last_iteration_papers


def test_converged_papers_are_pruned_from_state_while_traversing_long_cycle(
    edges, monkeypatch
):
    monkeypatch.setattr(connectivity, "STEPS_PER_CHECK", 3)
    citations = [(n, (n + 1) % 8) for n in range(8)] + [
        (n, n ^ 1) for n in range(100, 140)
    ]
    active_papers = track_last_iteration_papers(monkeypatch)
    assert_rows(
        connectivity.circles(edges(citations)),
        brute_force.strongly_connected_components(citations),
    )
    assert len(active_papers) > 1 and all(
        papers <= set(range(8)) for papers in active_papers[1:]
    )
