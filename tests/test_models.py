"""Tests for nearest-neighbour search, model behaviour and leakage of held-out data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import expr

from citeloom.models import links, related_terms, taste, topics
from citeloom.operators import by_history, similarity
from tests import brute_force, samples
from tests.compare import assert_rows, collect_sorted_rows
from tests.statements import QUERIES

ABSTRACTS_SCHEMA = "paper_id bigint, text string"
VECTORS_SCHEMA = "id bigint, feature string, weight double"


def test_nearest_neighbours_are_exact_for_small_input(table):
    rng = random.Random(8)
    entries = [
        (n, feature, rng.random())
        for n in range(40)
        for feature in rng.sample("abcdefghijkl", 4)
    ]
    entries += [(n, feature, 1.0) for n in range(200, 220) for feature in "abz"] + [
        (300, "a", 0.0),
        (301, "y", 1.0),
    ]
    cosines = brute_force.cosines(entries)
    expected = {
        (n, rk): cosine
        for n in cosines
        for rk, (_, cosine) in enumerate(cosines[n].most_common(3), start=1)
    }
    actual = collect_sorted_rows(
        similarity.find_nearest_neighbours(
            table(VECTORS_SCHEMA, entries), k=3, quality=0.5
        )
    )
    assert {(n, rk): cosine for n, rk, _, cosine in actual} == pytest.approx(expected)


def test_approximate_neighbours_reach_target_quality(table, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_VECTORS", 2)
    rng = random.Random(9)
    entries = [
        (n, feature, rng.random())
        for n in range(400)
        for feature in rng.sample("abcdefghijklmnopqrst", 5)
    ]
    optimal_total = sum(
        cosine
        for neighbours in brute_force.cosines(entries).values()
        for _, cosine in neighbours.most_common(5)
    )
    actual = collect_sorted_rows(
        similarity.find_nearest_neighbours(
            table(VECTORS_SCHEMA, entries), k=5, quality=0.8
        )
    )
    assert sum(cosine for *_, cosine in actual) >= 0.8 * optimal_total


def test_terms_with_shared_contexts_are_related_without_cooccurrence(table):
    texts = [
        "car engine wheel",
        "automobile engine wheel",
        "cat whisker paw",
        "kitten whisker paw",
    ] * 2
    abstracts = table(ABSTRACTS_SCHEMA, enumerate(texts))
    requests = table(
        "keywords string", zip(["Car", "kitten", "engine", "unheard", None])
    )
    expanded = related_terms.widen_requests(abstracts, requests, k=1, enough=3).select(
        "keywords", "related_term"
    )
    assert collect_sorted_rows(expanded) == [("Car", "automobile"), ("kitten", "cat")]


def test_term_similarity_uses_all_contexts(table):
    contexts = [f"context{first}{second}" for first in "abcdef" for second in "abcdef"]
    term_contexts = [("asked", context) for context in contexts] + [
        ("half", context) for context in contexts[::2]
    ]
    texts = [*map(" ".join, term_contexts * 2), *["other thing"] * 200]
    requests = table("keywords string", [("asked",)])
    expanded = related_terms.widen_requests(
        table(ABSTRACTS_SCHEMA, enumerate(texts)), requests, k=1, enough=99
    )
    ((related, cosine),) = collect_sorted_rows(
        expanded.select("related_term", "similarity")
    )
    shared_pmi, exclusive_pmi = (
        math.log(2 * 4 * len(texts) / (4 * len(contexts) * n_cooccurrences))
        for n_cooccurrences in (8, 4)
    )
    assert related == "half" and cosine == pytest.approx(
        shared_pmi / math.hypot(shared_pmi, exclusive_pmi)
    )


def test_topics_handle_long_terms_and_papers_with_only_rare_terms(table):
    long_terms = ["a" * 50, "b" * 50, "c" * 50, "d" * 50]
    texts = [f"the {term} {term}s" for term in long_terms] * 5 + ["unheard"]
    result = topics.discover_topics(
        table(ABSTRACTS_SCHEMA, enumerate(texts)), n_topics=5, seed=1
    )
    topic_by_paper = dict(collect_sorted_rows(result.assignments))
    assert len(set(topic_by_paper.values())) == 5 and all(
        topic_by_paper[paper] == topic_by_paper[paper % 4] for paper in range(20)
    )
    top_terms = dict(
        collect_sorted_rows(
            result.leading_terms.filter("rk = 1").select("topic", "term")
        )
    )
    assert [top_terms[topic_by_paper[paper]] for paper in (0, 1, 2, 3, 20)] == [
        *long_terms,
        "unheard",
    ]


@pytest.mark.parametrize(
    "hub_references, expected", [(99, [10, 11, 12, 20]), (2, [10, 11, 12, 20])]
)
def test_candidates_are_generated_from_every_reference(
    table, monkeypatch, hub_references, expected
):
    monkeypatch.setattr(by_history, "HUB_REFERENCES", hub_references)
    known_edges = table(
        "src bigint, dst bigint",
        [(1, 2), (1, 3), (2, 10), (2, 11), (2, 12), (3, 20), (4, 12)],
    )
    papers = table("paper_id bigint, field string, pub_year int", [])
    keywords = table("paper_id bigint, term string", [])
    suggestions = links.suggest_references(
        known_edges,
        papers,
        keywords,
        9,
        seed=1,
        leaders=links.CandidateLimits(0, 0, of_hub=2),
    )
    assert collect_sorted_rows(suggestions.select("src", "dst")) == [
        (1, paper) for paper in expected
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_hub_pruning_matches_exhaustive_scoring(table, monkeypatch, sign):
    score_expr = "paths + 0.7 * popularity + 1.3 * same_field - 1.9 * is_newer + 0.9 * shared_keywords + is_overall_leader"
    monkeypatch.setattr(
        links,
        "fit_probability",
        lambda *_: expr(f"{sign} * ({score_expr}) + list_length"),
    )
    monkeypatch.setattr(links, "_DEEPENING", 3)
    rng, ids = random.Random(3), range(60)
    pairs = {(hub, paper) for hub in range(3) for paper in rng.sample(ids, 30)}
    pairs |= {
        (paper, other)
        for paper in ids
        for other in [*rng.sample(range(4), 2), *rng.sample(ids, 2)]
    }
    known_edges = table(
        "src bigint, dst bigint", [(src, dst) for src, dst in pairs if src != dst]
    )
    paper_rows = [
        (paper, rng.choice(["a", "b", None]), rng.choice([2001, 2002, None]))
        for paper in ids[:55]
    ]
    papers = table("paper_id bigint, field string, pub_year int", paper_rows)
    terms = [
        (paper, term) for paper in ids[5:] for term in rng.sample("abcdefghijklmnop", 2)
    ]
    keywords = table("paper_id bigint, term string", terms)
    suggestions = []
    for hub_references in (10, 99):
        monkeypatch.setattr(by_history, "HUB_REFERENCES", hub_references)
        suggestions.append(
            collect_sorted_rows(
                links.suggest_references(
                    known_edges, papers, keywords, 3, 1, links.CandidateLimits(1, 1, 2)
                )
            )
        )
    assert_rows(*suggestions)


def test_recommends_next_unread_neighbour_before_popularity_fallback(table):
    reads = {
        1: [1, 2],
        2: [1, 2, 3],
        3: [1, 2],
        **{reader: [9] for reader in range(4, 9)},
    }
    histories = table(
        "reader_id bigint, paper_id bigint",
        [(reader, paper) for reader in reads for paper in reads[reader]],
    )
    assert collect_sorted_rows(
        taste.recommend(histories, k=1, neighbours=1)
        .filter("reader_id = 1")
        .select("paper_id")
    ) == [(3,)]


def _alter_held_out_data(tables: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Return the tables with held-out field and relevance labels changed, and held-out citations and reads dropped."""
    return {
        "papers": [
            (*row[:6], "other" if row[0] % 5 == 0 else row[6], row[7])
            for row in tables["papers"]
        ],
        "citations": [
            row
            for row in tables["citations"]
            if row[1] is None or (row[0] + row[1]) % 10
        ],
        "shown_lists": [
            (*row[:5], not row[5] if row[0] % 5 == 0 else row[5])
            for row in tables["shown_lists"]
        ],
        "reading_log": [
            row for row in tables["reading_log"] if row[2] < samples.CUTOFF
        ],
    }


class TestHeldOutData:
    # Model name -> (ground-truth table, prediction columns).
    MODELS = {
        "field_classifier": ("papers", ["paper_id", "predicted_field"]),
        "citation_prediction": ("citations", ["src", "rk", "round(score, 4)"]),
        "relevance_reranker": (
            "shown_lists",
            ["list_id", "rk", "round(probability, 4)"],
        ),
        "reader_taste_model": ("reading_log", ["reader_id", "rk", "paper_id"]),
    }

    @pytest.fixture(scope="class")
    @classmethod
    def predictions(cls, spark, odd_dir, run_ahead, tmp_path_factory):
        tables = samples.generate_dirty_tables()
        altered_dirs = {
            name: samples.write_tables(
                tmp_path_factory.mktemp(name), **{**tables, name: rows}
            )
            for name, rows in _alter_held_out_data(tables).items()
        }

        def predict(name: str, data_dir: str) -> list[tuple]:
            return collect_sorted_rows(
                QUERIES[name](spark, data_dir).selectExpr(*cls.MODELS[name][1])
            )

        baseline = run_ahead(lambda name: predict(name, odd_dir))
        return baseline, run_ahead(
            lambda name: predict(name, altered_dirs[cls.MODELS[name][0]])
        )

    @pytest.mark.parametrize("name", MODELS)
    def test_does_not_influence_predictions(self, predictions, name):
        baseline, altered = predictions
        assert baseline[name].result() == altered[name].result()
