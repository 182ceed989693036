"""The task count for motif counting scales with the number of citation paths."""

from __future__ import annotations

import pytest

from citeloom.operators import motifs
from tests import brute_force, samples
from tests.compare import assert_rows
from tests.growth.plans import shuffle_tasks, shuffles

DIAMONDS = [(src, middle) for src in range(20) for middle in (50, 51, 52)] + [
    (50, 99),
    (51, 99),
    (52, 99),
]


def test_path_counting_tasks_scale_with_input(table, many_tasks):
    default_tasks = many_tasks(100)
    result = motifs.patterns(table("src bigint, dst bigint", DIAMONDS))
    assert_rows(result, [(src, 99, 0, 3) for src in range(20)])
    assert shuffle_tasks(result) > default_tasks


def test_diamond_recommendation_tasks_scale_with_input(table, many_tasks):
    default_tasks = many_tasks(20)
    histories = table(
        "reader_id bigint, paper_id bigint",
        [(src % 2, src) for src in range(20)] + [(1, 99)],
    )
    result = motifs.recommend_diamonds(
        table("src bigint, dst bigint", DIAMONDS), histories
    )
    assert_rows(result, [(0, 99, 30)])
    assert result.rdd.getNumPartitions() > default_tasks


def test_non_hub_paths_are_shuffled_once(table):
    ring = [(paper, (paper + step) % 30) for paper in range(30) for step in (1, 2, 3)]
    result = motifs.patterns(table("src bigint, dst bigint", ring))
    path_shuffles = [
        columns for columns in shuffles(result) if {"from_id", "to_id"} <= columns
    ]
    assert path_shuffles == [{"from_id", "to_id", "is_cited"}]
    assert_rows(result, brute_force.patterns(ring))


@pytest.mark.parametrize("walked_list", [0, 5, 1000])
def test_patterns_are_independent_of_probe_threshold(table, monkeypatch, walked_list):
    monkeypatch.setattr(motifs, "MAX_WALKED_LIST", walked_list)
    hub_edges = [(hub, paper) for hub in (3, 4) for paper in range(0, 300, hub)]
    citations = {
        edge
        for edge in [*samples.random_graph(2, 80, 400), *hub_edges]
        if edge[0] != edge[1]
    }
    assert_rows(
        motifs.patterns(table("src bigint, dst bigint", citations)),
        brute_force.patterns(citations),
    )


def test_hub_references_are_not_expanded_per_citing_paper(table):
    star = [(src, 0) for src in range(1, 51)] + [(0, dst) for dst in range(100, 150)]
    assert motifs.count_paths(table("src bigint, dst bigint", star)).count() <= len(
        star
    )
