from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from citeloom.llm import jaccard
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    generate_words,
    generate_near_duplicate_docs,
    min_id_by_component,
    words_of,
)


def _brute_force(rows, threshold, width):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, fold=True)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    pairs = combinations(shingles.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x & y and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), root)
        for doc_id, root in min_id_by_component(shingles, edges).items()
    )


@pytest.mark.parametrize(
    "threshold, width, subset_size, boundary",
    [(0.8, 5, 2, None), (0.8, 5, 2, 42), (0.5, 2, 3, 25)],
)
def test_matches_brute_force_for_any_size_boundary(
    cluttered, threshold, width, subset_size, boundary
):
    rows = generate_near_duplicate_docs(boundary or 0)
    result = jaccard.find_near_duplicate_groups(
        cluttered(rows), threshold, width, subset_size, boundary, block_bytes=30_000
    )
    assert collect_sorted_rows(result) == _brute_force(rows, threshold, width)


def test_threshold_is_inclusive_and_grouping_is_transitive(cluttered):
    letters = " ".join("abcdefghijklmnop")
    rows = [
        (9, letters[:15]),
        (8, letters[:17].upper()),
        (7, letters[:19]),
        (6, letters[:23]),
        (5, None),
        (4, None),
    ]
    duplicate_and_null_id_rows = [(9, letters[:15]), (6, "a"), (None, letters[:21])]
    result = jaccard.find_near_duplicate_groups(
        cluttered(rows + duplicate_and_null_id_rows)
    )
    assert collect_sorted_rows(result) == [
        (4, 0, 4),
        (5, 0, 5),
        (6, 8, 6),
        (7, 6, 7),
        (8, 5, 7),
        (9, 4, 7),
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    cluttered, monkeypatch
):
    text = " ".join(generate_words(random.Random(1), 60))
    pair_counts = []
    verify = jaccard._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    deduplicated = jaccard.drop_near_duplicates(
        cluttered([(doc_id, f"{text} {doc_id}") for doc_id in range(500)])
    )
    assert (
        collect_sorted_rows(deduplicated.select("doc_id", "size")) == [(0, "extra")]
        and sum(pair_counts) < 1000
    )


def test_size_boundary_minimises_total_cost():
    assert (
        jaccard.choose_size_boundary(
            [(40, 30, 500), (10, 3, 50), (20, 11, 10), (80, 900, 100)]
        )
        == 41
    )
    assert (
        jaccard.choose_size_boundary([(10, 5, 4)])
        == jaccard.choose_size_boundary([])
        == 0
    )


def test_empty_input(cluttered):
    assert collect_sorted_rows(jaccard.find_near_duplicate_groups(cluttered([]))) == []
