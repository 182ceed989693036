"""Many overlapping subgraphs are extracted and ranked with few edge shuffles."""

from __future__ import annotations

import pytest

from citeloom.operators import by_keywords, graph, pieces
from citeloom.session import derive_session
from citeloom.sources.scratch import materialize
from tests import brute_force, samples
from tests.compare import assert_rows
from tests.growth.plans import shuffles

CITATIONS = samples.random_graph(3, 13, 60) + [(6, 12), (6, 12), (6, 6)]
GROUPS = {f"every {step}": range(0, 13, step) for step in (1, 2, 3)}
MEMBERS = "g string, paper_id bigint", [
    (g, paper) for g in GROUPS for paper in GROUPS[g]
]


@pytest.mark.parametrize("listed_groups", [1, 2, 3])
def test_overlapping_group_ranks_are_independent_of_probe_threshold(
    edges, table, monkeypatch, listed_groups
):
    monkeypatch.setattr(graph, "MAX_LISTED_GROUPS", listed_groups)
    vertices = {paper for edge in CITATIONS for paper in edge}
    expected = []
    for name, papers in GROUPS.items():
        ranks = brute_force.ranks(
            [(src, dst) for src, dst in CITATIONS if src in papers and dst in papers],
            50,
        )
        expected += [
            (name, paper, ranks.get(paper, 0.15))
            for paper in papers
            if paper in vertices
        ]
    ranked = by_keywords.rank_groups(edges(CITATIONS), table(*MEMBERS), "g")
    assert_rows(ranked.select("g", "paper_id", "rank"), expected)


def test_edges_are_not_shuffled_once_per_group(spark, edges, table):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    subgraph_edges = graph.subgraphs(
        materialize(edges(CITATIONS), session),
        materialize(table(*MEMBERS), session),
        "g",
    )
    assert shuffles(subgraph_edges) and not any(
        {"g", "src", "dst"} <= columns for columns in shuffles(subgraph_edges)
    )


def test_graphs_that_fit_one_task_are_grouped_individually_as_small(
    spark, table, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_TASK_EDGES", 2)
    sizes = [6, 1] + [5] * (8 + spark.sparkContext.defaultParallelism)
    edges_df = table(
        "g int, src bigint, dst bigint",
        [(g, n, n + 1) for g, size in enumerate(sizes) for n in range(size)],
    )
    small, large = pieces.split_by_size(edges_df, "g", max_lone_edges=5)
    assert_rows(small.count().select("count"), [(size,) for size in sizes[1:]])
    assert_rows(large, [(0, n, n + 1) for n in range(6)])
