"""Term-context co-occurrences are counted without shuffling the pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

from citeloom.models import related_terms
from tests.compare import assert_rows, collect_sorted_rows
from tests.growth.plans import shuffle_tasks, shuffles


def test_cooccurrences_are_counted_in_slices_within_partitions(
    table, monkeypatch, many_tasks
):
    rng = random.Random(2)
    schema = "paper_id bigint, term string"
    postings = [
        (paper, term) for paper in range(40) for term in rng.sample("abcdefghijkl", 6)
    ]
    keywords = table(schema, postings[::3])
    cooccurrences = [
        (term, context)
        for paper, term in postings
        for other, context in postings[::3]
        if paper == other
    ]
    term_counts, context_counts = map(Counter, zip(*cooccurrences))
    feature_by_term = dict(
        collect_sorted_rows(keywords.selectExpr("term", "pmod(xxhash64(term), 5)"))
    )
    expected = Counter()
    for (term, context), n in Counter(cooccurrences).items():
        if (
            term != context
            and (
                lift := n
                / term_counts[term]
                * len(cooccurrences)
                / context_counts[context]
            )
            > 1
        ):
            expected[term, feature_by_term[context]] += math.sqrt(n) * math.log(lift)

    monkeypatch.setattr(related_terms, "_SLICE_MEETINGS", 25)
    default_tasks = many_tasks(160)
    vectors = related_terms._build_context_vectors(table(schema, postings), keywords, 5)
    assert shuffle_tasks(vectors) > default_tasks and [
        "text" in columns for columns in shuffles(vectors)
    ] == [True]
    assert_rows(vectors, [(*entry, weight) for entry, weight in expected.items()])
