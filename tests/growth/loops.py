"""Helpers for tracking which papers remain in an iterative algorithm's state."""

from __future__ import annotations

from citeloom.operators.pinned import CachedEdges


def track_last_iteration_papers(monkeypatch) -> list[set[int]]:
    """On each subsequent ``CachedEdges.save``, record the paper IDs in the latest iteration's input state."""
    original_send = CachedEdges.send
    original_save = CachedEdges.save
    states = []
    active_papers = []

    def spy_send(cached_edges, state, only=None):
        states.append(state)
        return original_send(cached_edges, state, only)

    def spy_save(cached_edges, state, replacing=None):
        active_papers.append({row.paper_id for row in states[-1].collect()})
        return original_save(cached_edges, state, replacing)

    monkeypatch.setattr(CachedEdges, "send", spy_send)
    monkeypatch.setattr(CachedEdges, "save", spy_save)
    return active_papers
