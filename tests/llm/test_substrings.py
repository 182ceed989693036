from __future__ import annotations

import pytest

from citeloom.llm import count_min
from citeloom.llm.substrings import remove_repeated_windows
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_near_duplicate_docs, words_of


def _brute_force(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        words = words_of(text)
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        covered = {
            start + n
            for start, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        seen.update(windows)
        yield doc_id, [
            word for index, word in enumerate(words) if index not in covered
        ], len(words), len(covered)


@pytest.mark.parametrize("width, shard_bits, depth", [(13, 23, 2), (2, 16, 1)])
def test_matches_brute_force_across_sketch_configs(
    cluttered, monkeypatch, width, shard_bits, depth
):
    monkeypatch.setattr(count_min, "_SHARD_BITS", shard_bits)
    rows = generate_near_duplicate_docs(width)
    result = collect_sorted_rows(
        remove_repeated_windows(
            cluttered(rows), width, depth, cells_per_byte=0.1, block_bytes=20_000
        )
    )
    assert [
        (doc_id, words_of(text), *counts) for doc_id, text, *counts in result
    ] == list(_brute_force(rows, width))


def test_matches_brute_force_when_wide_sketch_uses_relays(cluttered):
    rows = [
        (doc_id, " ".join(map(str, range(7 * doc_id, 7 * doc_id + 12))))
        for doc_id in range(30)
    ]
    result = remove_repeated_windows(cluttered(rows), width=3, cells_per_byte=5e10)
    assert "relay" in result._jdf.queryExecution().toString()
    assert [
        (doc_id, words_of(text), *counts)
        for doc_id, text, *counts in collect_sorted_rows(result)
    ] == [*_brute_force(rows, 3)]


def test_removes_repeated_windows_and_preserves_remaining_whitespace(cluttered):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ta b c\n\ny  b c a "),
        (3, "c y b"),
        (4, None),
        (5, "A b c"),
    ]
    duplicate_and_null_id_rows = [(1, "a b c a b c"), (1, "a"), (None, "A b c")]
    assert collect_sorted_rows(
        remove_repeated_windows(cluttered(rows + duplicate_and_null_id_rows), width=3)
    ) == [
        (1, "a b c a b c", 6, 0),
        (2, " x\ty  ", 8, 6),
        (3, "", 3, 3),
        (4, None, 0, 0),
        (5, "A b c", 3, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_tables_without_words(cluttered, rows):
    assert collect_sorted_rows(remove_repeated_windows(cluttered(rows))) == [
        (*row, 0, 0) for row in rows
    ]
