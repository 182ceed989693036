"""Test history-based recommendations, motifs and message passing against hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from citeloom.operators import by_history, graph, motifs, unread
from citeloom.sources.tables import values_table
from tests.compare import assert_rows

REFERENCES = {
    1: [2, 3],
    2: [3, 4, 6, 9],
    3: [4, 6],
    4: [1],
    5: [3, 6, 9],
    6: [5, 7],
    7: [4],
    8: [1],
}
GRAPH = [(src, dst) for src, dsts in REFERENCES.items() for dst in dsts]


@pytest.fixture(scope="module")
def history(spark):
    return values_table(spark, "paper_id", "bigint", [6, 1, 1, 404])


def test_referred_papers_returns_papers_cited_by_history(edges, history):
    assert_rows(by_history.referred_papers(edges(GRAPH), history), zip([2, 3, 5, 7]))


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [(3, 1.0, 2.0), (4, 0.0, 3.0), (6, 0.0, 3.0)]),
        (
            {"threshold": by_history.LOOSE},
            [(3, 1.0, 2.0), (4, 0.0, 3.0), (6, 0.0, 3.0), (9, 0.0, 2.0)],
        ),
        ({"unread_only": True}, [(3, 1.0, 2.0), (4, 0.0, 3.0)]),
    ],
)
def test_recommendations_meet_support_threshold(edges, history, options, expected):
    assert_rows(by_history.recommend(edges(GRAPH), history, **options), expected)


def test_reversed_graph_recommends_recent_papers(edges, history):
    assert_rows(
        by_history.recommend(graph.reverse(edges(GRAPH)), history), [(2, 1.0, 2.0)]
    )


def test_duplicate_citations_add_support_but_referred_papers_are_deduplicated(
    edges, history
):
    citations = [(1, 2), (1, 2), (6, 2), (2, 3), (2, 3), (2, 3), (2, 4), (2, 4)]
    assert_rows(by_history.recommend(edges(citations), history), [(3, 0.0, 3.0)])


def test_empty_history_returns_no_recommendations(spark, edges):
    assert by_history.recommend(
        edges(GRAPH), values_table(spark, "paper_id", "bigint", [])
    ).isEmpty()


def test_motif_must_start_at_single_read_paper(edges, history):
    assert_rows(
        motifs.recommend_patterns(edges(GRAPH), history), [(3, 1, 0), (4, 0, 1)]
    )


def test_aggregate_messages_accepts_custom_message_and_aggregations(table, edges):
    years = table("paper_id bigint, year int", [(1, 2001), (2, 2010), (3, 1999)])
    aggregations = {"earliest": F.min, "mean": avg}
    result = graph.aggregate_messages(
        edges([(1, 3), (1, 3), (2, 3)]), years, col("year") - 2000, aggregations
    )
    assert_rows(
        result, [(1, 2001, None, None), (2, 2010, None, None), (3, 1999, 1, 4.0)]
    )


def test_finds_unread_papers_regardless_of_history_size(table):
    reads = (
        [(1, paper) for paper in range(97)]
        + [(2, paper) for paper in range(99)]
        + [(3, 1)]
    )
    result = unread.most_popular_unread(
        table("reader_id bigint", zip([1, 2, 3, 4])),
        table("reader_id bigint, paper_id bigint", reads),
        table(
            "paper_id bigint, n bigint", [(paper, 100 - paper) for paper in range(100)]
        ),
        "n",
        2,
    )
    assert_rows(
        result.drop("n"),
        [
            (1, 1, 97),
            (1, 2, 98),
            (2, 1, 99),
            (3, 1, 0),
            (3, 2, 2),
            (4, 1, 0),
            (4, 2, 1),
        ],
    )
