"""Test that term-counting queries repartition their texts according to corpus size."""

from __future__ import annotations

import pytest

from citeloom.operators import tfidf
from tests.statements import QUERIES

QUERY_NAMES = [
    "author_keyword_index",
    "keyword_popularity",
    "keyword_index_build",
    "keyword_reading_list",
    "outside_idf_keywords",
    "content_recommendation",
    "abstract_topics",
    "smoothed_tfidf",
]


class StopAfterRepartition(Exception):
    """Raised to stop a query once its texts have been repartitioned."""


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_text_partitions_scale_with_corpus_size(
    spark, odd_dir, monkeypatch, many_tasks, name
):
    repartition = tfidf.deal

    def check_repartition(texts, n_terms, *keys):
        default_tasks = many_tasks(n_terms)
        assert repartition(texts, n_terms, *keys).rdd.getNumPartitions() > default_tasks
        raise StopAfterRepartition

    monkeypatch.setattr(tfidf, "deal", check_repartition)
    with pytest.raises(StopAfterRepartition):
        QUERIES[name](spark, odd_dir)
