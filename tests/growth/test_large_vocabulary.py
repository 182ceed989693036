"""Test that partition sizes stay bounded after term counting when the vocabulary is too large to broadcast."""

from __future__ import annotations

import math

import pytest

from citeloom import session
from citeloom.models import topics
from citeloom.operators import by_keywords, keyword_index, similarity, tfidf
from citeloom.sources.scratch import materialize
from tests.compare import assert_rows
from tests.growth.plans import shuffle_tasks, shuffles

PAPERS = range(12)


@pytest.fixture
def usual(many_tasks) -> int:
    """Return the default task count, after lowering ``TASK_ROWS`` so that even one row per paper needs more tasks."""
    return many_tasks(len(PAPERS))


@pytest.fixture
def abstracts(table, monkeypatch):
    """Create abstracts that each have one common term ("a" for even IDs, "b" for odd) and one unique rare term."""
    monkeypatch.setattr(tfidf, "COMMON_TERMS", 2)
    return table(
        "paper_id bigint, text string", [(n, f"{'ab'[n % 2]} x{n}x") for n in PAPERS]
    )


def test_author_term_merge_partitions_scale_with_corpus_size(abstracts, table, usual):
    papers = table(
        "paper_id bigint, author_keywords array<string>",
        [(0, ["A"]), (99, ["b", "alone"])],
    )
    postings = keyword_index.with_author_terms(tfidf.keywords(abstracts), papers)
    assert_rows(
        postings,
        [("ab"[n % 2], n, "abstract" if n else "both") for n in PAPERS]
        + [("b", 99, "author")],
    )
    assert shuffle_tasks(postings) > usual


@pytest.mark.parametrize("task_rows", [0.5, 1000])
def test_rare_terms_are_shuffled_and_joined_back_to_papers(
    abstracts, monkeypatch, task_rows
):
    monkeypatch.setattr(session, "TASK_ROWS", task_rows)
    keywords = tfidf.keywords(abstracts)
    assert {"paper_id", "term", "tf"} in shuffles(keywords)
    assert not any("score" in columns for columns in shuffles(keywords))
    expected = [
        (n, *ranked) for n in PAPERS for ranked in ((1, f"x{n}x"), (2, "ab"[n % 2]))
    ]
    assert_rows(keywords.select("paper_id", "rk", "term"), expected)


def test_popular_keyword_partitions_scale_with_corpus_size(abstracts, usual):
    popular = keyword_index.popular_keywords(tfidf.keywords(abstracts), 2)
    assert_rows(popular, [(1, "a", 6, 6, 1.0), (2, "b", 6, 6, 1.0)])
    assert shuffle_tasks(popular) > usual


def test_posting_list_partitions_scale_with_posting_count(table, usual):
    index = keyword_index.build_posting_lists(
        table("term string, paper_id bigint", [("ab"[n % 2], n) for n in PAPERS])
    )
    assert_rows(index, [("a", 6, list(PAPERS[::2])), ("b", 6, list(PAPERS[1::2]))])
    assert shuffle_tasks(index) > usual


def test_index_sort_and_match_ranking_partitions_scale_with_input_size(
    abstracts, edges, usual
):
    postings = keyword_index.sort_by_term(keyword_index.build_postings(abstracts))
    ranks = by_keywords.rank_matches(edges([(n, 0) for n in PAPERS[1:]]), postings, "a")
    assert_rows(
        ranks, [(n, 0.15 if n else 0.15 + 0.85 * 5 * 0.15) for n in PAPERS[::2]]
    )
    assert shuffle_tasks(postings) > usual and shuffle_tasks(ranks) > usual


def test_external_counts_are_broadcast_when_auto_broadcast_is_disabled(
    spark, abstracts, table
):
    texts = materialize(
        abstracts,
        session.derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}),
    )
    scores = tfidf.external_tf_idf(
        texts, table("term string, doc_count bigint", [("a", 10)]), 100
    )
    assert shuffles(tfidf.best_terms(scores)) == [{"paper_id", "text"}]


def test_terms_missing_from_large_external_vocabulary_default_to_doc_count_of_one(
    abstracts, table
):
    external = table(
        "term string, doc_count bigint",
        [("a", 100), ("x0x", 10), ("x1x", 0), ("x2x", -3), ("y", 10)],
    )
    scores = tfidf.external_tf_idf(abstracts, external, 100).select(
        "paper_id", "term", "score"
    )
    rare_scores = [(n, f"x{n}x", 2.0 if n else 1.0) for n in PAPERS]
    assert_rows(
        scores,
        rare_scores + [(n, "b", 2.0) if n % 2 else (n, "a", 0.0) for n in PAPERS],
    )


def test_history_similarity_ranking_partitions_scale_with_corpus_size(abstracts, usual):
    recommendations = similarity.recommend_similar_to_history(abstracts, [0], 2)
    cosine = math.log10(2) ** 2 / (math.log10(2) ** 2 + math.log10(12) ** 2)
    assert_rows(recommendations, [(1, 2, cosine), (2, 4, cosine)])
    assert shuffle_tasks(recommendations) > usual


def test_topic_term_partitions_scale_with_corpus_size(abstracts, usual):
    result = topics.discover_topics(abstracts, 2, seed=1, max_row_share=0.5)
    assert_rows(result.leading_terms.drop("topic"), [(1, "a", 6), (1, "b", 6)])
    assert shuffle_tasks(result.leading_terms) > usual


def test_smoothed_tf_idf_join_partitions_scale_with_corpus_size(abstracts, usual):
    scores = tfidf.smoothed_tf_idf(abstracts)
    idfs = [
        (n, term, math.log10(13 / (df + 1)))
        for n in PAPERS
        for term, df in (("ab"[n % 2], 6), (f"x{n}x", 1))
    ]
    assert_rows(scores.select("paper_id", "token", "tf_idf"), idfs)
    assert shuffle_tasks(scores) > usual
