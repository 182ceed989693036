"""Tests for top-k selection, row numbering and ranking metrics."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col, desc

from citeloom.operators import evaluation, ordering, running
from tests.compare import assert_rows


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    numbered = ordering.number_rows(
        spark.range(200_000).repartition(5), [desc("id")], "number", start=10
    )
    assert numbered.filter("number + id = 200009").count() == 200_000


@pytest.mark.parametrize("largest", [30, 10**9])
def test_small_and_large_group_numbering_strategies_agree(spark, largest):
    df = spark.range(90).selectExpr("id % 3 AS g", "id")
    numbered = ordering.number_within(df, ["g"], ["id"], "number", largest)
    assert_rows(numbered, [(n % 3, n, n // 3 + 1) for n in range(90)])


def test_running_aggregates_carry_across_blocks(spark):
    df = spark.range(-20, 40).selectExpr(
        "pmod(id, 2) AS g", "id", "IF(id % 13 = 0, id, NULL) AS mark"
    )
    aggregates = {
        "total": running.running_sum(col("id")),
        "last": running.running_max(col("mark")),
        "next": running.reverse_running_min(col("mark")),
    }
    asc_window = "OVER (PARTITION BY g ORDER BY id)"
    desc_window = "OVER (PARTITION BY g ORDER BY id DESC)"
    expected = df.selectExpr(
        "*",
        f"sum(id) {asc_window}",
        f"max(mark) {asc_window}",
        f"min(mark) {desc_window}",
    )
    assert_rows(
        running.with_running_aggregates(df, ["g"], "id", 5, aggregates),
        expected.collect(),
    )


def test_top_k_is_exact_for_large_k(spark):
    top_rows = ordering.top_k(
        spark.range(9000).selectExpr("id % 2 AS g", "id"), ["id"], 1500, ["g"]
    )
    assert_rows(top_rows, [(n % 2, n, n // 2 + 1) for n in range(3000)])


def test_scores_within_tolerance_tie_across_rounding_boundary(table):
    scores = [
        (5, 0.5000000005001),
        (2, 0.5000000004999),
        (9, 0.500000003),
        (1, 0.1),
        (3, 0.1),
    ]
    top_rows = ordering.top_papers(
        table("paper_id bigint, score double", scores), "score", 4
    )
    assert_rows(top_rows.select("rk", "paper_id"), [(1, 9), (2, 2), (3, 5), (4, 1)])


def test_short_and_long_list_scoring_match_worked_examples(table):
    lists = {
        1: [33820, 10802, 9095, 3, 35014, 2060, 59, 474],
        2: [20024, 18008, 3625, 1639, 4594],
        3: [3, 3, 0],
    }
    entries = [
        (list_id, rk, count)
        for list_id in lists
        for rk, count in enumerate(lists[list_id], start=1)
    ]
    shown_lists = table("list_id bigint, rk int, paper_id bigint", entries)
    counts = (
        shown_lists.filter("paper_id > 0")
        .selectExpr("paper_id", "paper_id AS citations")
        .distinct()
    )
    for scores in (
        evaluation.score_top_lists(shown_lists, counts, "list_id"),
        evaluation.score_lists(shown_lists, counts),
    ):
        metrics = scores.select(
            "list_id", "inversions", "rank_distance", "top_citations"
        )
        assert_rows(metrics, [(1, 8, 1.75, 33820), (2, 2, 0.8, 20024), (3, 0, 0.0, 3)])


def test_inversion_count_is_exact_across_blocks(table, monkeypatch):
    monkeypatch.setattr(evaluation, "MIN_BLOCK", 4)
    citations = random.Random(4).choices(range(60), k=700)
    citation_order = sorted(range(700), key=lambda position: -citations[position])
    inversions = sum(
        earlier < later for earlier, later in itertools.combinations(citations, 2)
    )
    distance = (
        sum(
            abs(new_rank - old_rank) for new_rank, old_rank in enumerate(citation_order)
        )
        / 700
    )
    papers = table("paper_id bigint, citations bigint", enumerate(citations))
    assert_rows(
        evaluation.score_ranking(papers, ["paper_id"]), [(700, inversions, distance)]
    )


def test_chained_near_ties_are_compared_to_highest_remaining_score(table):
    scores = table(
        "paper_id bigint, score double",
        [(paper, 0.15 + paper * 8e-10) for paper in range(1, 41)],
    )
    for k in (2, 8):
        top_rows = ordering.top_papers(scores, "score", k).select("rk", "paper_id")
        assert_rows(top_rows, enumerate([39, 40, 37, 38, 35, 36, 33, 34][:k], start=1))


def test_top_k_is_exact_above_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_GROUP_ROWS", 10)
    assert_rows(
        ordering.top_k(spark.range(99), [desc("id")], 30),
        [(99 - rk, rk) for rk in range(1, 31)],
    )
