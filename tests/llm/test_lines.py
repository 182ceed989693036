from __future__ import annotations

import random
from fractions import Fraction

import pytest

from citeloom.llm import lines
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    generate_words,
    words_of,
)


def _generate_corpus(seed):
    rng, all_lines = random.Random(seed), []
    for n_words in [1, 2, 4, 5, 5, 9, 10, 10, 15, 30, 80, 900]:
        variants = [generate_words(rng, n_words, 30 if n_words < 80 else 5000)]
        for _ in range(50 if n_words < 80 else 8):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randrange(3 + n_words // 5)
                )
            )
        all_lines += map(" ".join, variants)
    rng.shuffle(all_lines)
    return numbered(
        rng,
        [
            "\n".join(all_lines[start : start + 6])
            for start in range(0, len(all_lines), 6)
        ]
        + EDGE_CASE_TEXTS,
    )


def _brute_force(rows, threshold):
    seen, ratio = set(), Fraction(str(threshold))
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate((text or "").split("\n")):
            words = frozenset(words_of(line, fold=True))
            if words and any(
                len(words & other) >= ratio * len(words | other) for other in seen
            ):
                yield doc_id, line_no
            seen.add(words)


@pytest.mark.parametrize(
    "threshold, max_list_length, quota", [(0.8, 4096, 4), (0.6, 5, 1)]
)
def test_matches_brute_force_for_any_max_list_length(
    cluttered, monkeypatch, threshold, max_list_length, quota
):
    monkeypatch.setattr(lines, "_FIRST_QUOTA", quota)
    rows = _generate_corpus(quota)
    result = lines.find_near_duplicate_lines(
        cluttered(rows), threshold, max_list_length, block_bytes=20_000
    )
    assert collect_sorted_rows(result) == list(_brute_force(rows, threshold))


def test_search_continues_when_initial_candidates_fail_verification(
    cluttered, monkeypatch
):
    monkeypatch.setattr(lines, "_FIRST_QUOTA", 1)
    monkeypatch.setattr(lines, "MAX_BROADCAST_PAIRS", 0)
    monkeypatch.setattr(lines, "bitmaps", lambda _, offsets: [0 * offsets[1:]] * 2)
    rows = _generate_corpus(7)
    assert collect_sorted_rows(
        lines.find_near_duplicate_lines(cluttered(rows))
    ) == list(_brute_force(rows, 0.8))


def test_removes_later_near_duplicates_and_preserves_other_lines(cluttered):
    rows = [
        (1, "a b c d\n\nx y\r\n \nD C B A a"),
        (2, "a b c d e\n\nx y z\n"),
        (3, "a b c d e f"),
        (4, None),
        (5, ""),
    ]
    result = lines.remove_similar_lines(
        cluttered([*rows, rows[0], (2, "a"), (None, "x y z")])
    )
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines_removed", "lines")
    ) == [
        (1, "a b c d\n\nx y\r\n ", 1, "extra"),
        (2, "\nx y z\n", 1, "extra"),
        (3, "", 1, "extra"),
        (4, None, 0, "extra"),
        (5, "", 0, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_input_without_words_is_unchanged(cluttered, rows):
    assert (
        collect_sorted_rows(
            lines.remove_similar_lines(cluttered(rows)).select("doc_id", "text")
        )
        == rows
    )
