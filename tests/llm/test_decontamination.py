from __future__ import annotations

import random
import re

import pytest

from citeloom.llm import decontamination
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    generate_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def _brute_force(docs, items, percent=80, max_width=5):
    def shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    for item_id, item in items:
        width = max(
            (width for width in range(1, max_width + 1) if shingles(item, width)),
            default=1,
        )
        item_shingles = shingles(item, width)
        item_13grams = shingles(item, 13)
        for doc_id, text in docs:
            n_shared = len(item_shingles & shingles(text, width))
            if (
                n_shared and 100 * n_shared >= percent * len(item_shingles)
            ) or item_13grams & shingles(text, 13):
                yield doc_id, item_id, n_shared / len(item_shingles)


@pytest.mark.parametrize("max_broadcast", [0, decontamination.MAX_BROADCAST_BYTES])
def test_matches_brute_force_for_all_sizes(cluttered, monkeypatch, max_broadcast):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", max_broadcast)
    rng = random.Random(max_broadcast)
    benchmark_items = [
        generate_words(rng, n_words, 5000)
        for n_words in [1, 3, 4, 5, 6, 9, 14, 20, 21, 37, 60, 200]
    ]
    doc_words = [
        generate_words(rng, rng.choice([0, 5, 900]))
        + apply_random_edits(rng, item, rng.randrange(2 + len(item) // 15))
        + generate_words(rng, n)
        for item in benchmark_items
        for n in range(7)
    ]
    docs = numbered(rng, [*map(" ".join, doc_words), *EDGE_CASE_TEXTS])
    items = list(enumerate([*map(" ".join, benchmark_items), None, "", "?!"]))
    expected = list(_brute_force(docs, items))
    assert any(containment < 1 for *_, containment in expected)
    assert_rows(
        decontamination.find_contamination(
            cluttered(docs), cluttered(items, ITEMS_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("percent, width", [(80, 5), (50, 5), (50, 20)])
def test_ngram_rule_flags_every_13_word_overlap_but_none_shorter(
    cluttered, percent, width
):
    # The benchmark items and their excerpts are synthetic.
    words = [f"word{n}" for n in range(150)]
    items = list(
        enumerate(map(" ".join, [words, words[:24], ["again"] * 13 + words[::-1]]))
    )
    excerpts = [
        words[start : start + length]
        for length in (12, 13)
        for start in range(len(words))
    ]
    excerpts += [["again"] * 12, ["again"] * 13, [*words[50:62], "gap", *words[58:70]]]
    docs = list(
        enumerate(
            " ".join([*padding, *excerpt, *padding])
            for excerpt in excerpts
            for padding in ([], ["filler"])
        )
    )
    result = decontamination.find_contamination(
        cluttered(docs), cluttered(items, ITEMS_SCHEMA), percent / 100, width
    )
    assert_rows(result, _brute_force(docs, items, percent, width))


def test_ignores_case_and_punctuation_and_keeps_clean_documents(cluttered):
    question = "What is the boiling point of made-up metal?"
    items = cluttered(
        [(1, question), (1, question), (2, question), (None, question)], ITEMS_SCHEMA
    )
    contaminated = "filler " * 30_000 + "WHAT is\nthe (boiling) point, of made up metal"
    docs = cluttered(
        [
            (1, contaminated),
            (1, contaminated),
            (2, "What is the boiling point of water?"),
            (3, None),
            (None, question),
        ]
    )
    assert collect_sorted_rows(decontamination.find_contamination(docs, items)) == [
        (1, 1, 1.0),
        (1, 2, 1.0),
        (1, None, 1.0),
    ]
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert collect_sorted_rows(clean_docs.select("doc_id", "item")) == [
        (2, "extra"),
        (3, "extra"),
    ]


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_corpus_or_benchmark(cluttered, docs, items):
    assert (
        collect_sorted_rows(
            decontamination.find_contamination(
                cluttered(docs), cluttered(items, ITEMS_SCHEMA)
            )
        )
        == []
    )
