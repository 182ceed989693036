"""Test that candidate references are shuffled once and reused for both training and prediction."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql.functions import expr

from citeloom.models import links
from tests import samples
from tests.compare import assert_rows, collect_sorted_rows
from tests.growth.plans import shuffles


def _expected_candidates(edges):
    paths = Counter(
        (src, dst)
        for src, middle in edges
        for start, dst in edges
        if start == middle and src != dst
    )
    in_degree = Counter(dst for _, dst in edges)
    return [
        (*pair, n_paths, in_degree[pair[1]])
        for pair, n_paths in paths.items()
        if pair not in edges
    ]


def test_training_and_prediction_share_one_profile_shuffle(
    table, monkeypatch, written, many_tasks
):
    pairs = {(src, dst) for src, dst in samples.random_graph(7, 25, 120) if src != dst}
    known_edges = table("src bigint, dst bigint", pairs)
    examples = []
    holdout = set(
        collect_sorted_rows(known_edges.filter("pmod(xxhash64(1, src, dst), 10) = 0"))
    )

    def fake_fit(df, _, label):
        examples.extend(
            collect_sorted_rows(
                df.selectExpr(
                    "int(rint(expm1(paths)))", "int(rint(expm1(popularity)))", label
                )
            )
        )
        return expr("rint(expm1(paths)) * rint(expm1(popularity))")

    monkeypatch.setattr(links, "fit_probability", fake_fit)
    many_tasks(600)
    plans = written(links, shuffles)
    papers = table("paper_id bigint, field string, pub_year int", [])
    keywords = table("paper_id bigint, term string", [])
    suggestions = links.suggest_references(
        known_edges, papers, keywords, 99, 1, links.CandidateLimits(0, 0)
    )
    assert_rows(
        suggestions.drop("rk"),
        [(*row[:2], float(math.prod(row[2:]))) for row in _expected_candidates(pairs)],
    )
    assert sorted(examples) == sorted(
        (*row[2:], row[:2] in holdout) for row in _expected_candidates(pairs - holdout)
    )
    pair_shuffles = [cols for plan in plans for cols in plan if {"src", "dst"} <= cols]
    assert sum("cited" in cols for cols in pair_shuffles) == 1 and not any(
        "citing" in cols for cols in pair_shuffles
    )
