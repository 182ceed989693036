"""The task count for computing term frequencies scales with the corpus size."""

from __future__ import annotations

import pytest

from citeloom.operators import tfidf
from citeloom.session import derive_session
from citeloom.sources.scratch import materialize
from tests.compare import assert_rows
from tests.growth.plans import shuffles

ABSTRACTS_SCHEMA = "paper_id bigint, text string"


@pytest.mark.parametrize("gathered_rows", [1, 1000])
def test_task_count_doubles_when_corpus_doubles(
    table, monkeypatch, many_tasks, gathered_rows
):
    monkeypatch.setattr(tfidf, "MAX_GATHERED_ROWS", gathered_rows)
    default_tasks = many_tasks(128)
    repartition = tfidf.deal
    partitioned_dfs = []
    monkeypatch.setattr(
        tfidf,
        "deal",
        lambda *args: partitioned_dfs.append(repartition(*args)) or partitioned_dfs[-1],
    )
    for n_papers in (32, 64):
        term_counts = tfidf.term_frequencies(
            table(
                ABSTRACTS_SCHEMA, [(n, "deep graphs deep") for n in range(n_papers)] * 2
            )
        )
        assert_rows(
            term_counts,
            [
                (n, *count)
                for n in range(n_papers)
                for count in (("deep", 4), ("graphs", 2))
            ],
        )
    assert [df.rdd.getNumPartitions() for df in partitioned_dfs] == [
        2 * default_tasks,
        4 * default_tasks,
    ]


def test_bounded_vocabulary_is_broadcast_when_auto_broadcast_is_disabled(spark, table):
    session = derive_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    abstracts = materialize(
        table(ABSTRACTS_SCHEMA, [(1, "deep graphs"), (2, "deep search")]), session
    )
    assert shuffles(tfidf.keywords(abstracts)) == [{"paper_id", "text"}]
