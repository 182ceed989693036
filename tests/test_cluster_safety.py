"""Test cluster safety: shared scratch storage, scan pruning and the absence of Cartesian joins."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeloom.operators import matching, tfidf
from citeloom.operators.pinned import CachedEdges
from citeloom.plans import corpus, history, loaders
from citeloom.session import derive_session, run_concurrently
from citeloom.sources import scratch
from citeloom.sources.tables import load_table
from tests.samples import random_graph


def _explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_tables_use_checkpoint_dir_and_release_preserves_source_files(
    spark, odd_dir
):
    checkpoint_dir = urlparse(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ).path
    papers = load_table(spark, odd_dir, "papers")
    scratch_df = scratch.materialize(papers)
    scratch_files = _input_files(scratch_df)
    assert scratch_files and all(
        file.is_relative_to(checkpoint_dir) and file.exists() for file in scratch_files
    )
    scratch.release(scratch_df, papers, None)
    assert not any(file.exists() for file in scratch_files) and all(
        file.exists() for file in _input_files(papers)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_inherit_scratch_scope(spark):
    with scratch.scratch_scope(spark):
        scratch_df, count = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3)), spark.range(5).count
        )
        scratch_files = _input_files(scratch_df)
    assert (
        count == 5
        and scratch_files
        and not any(file.exists() for file in scratch_files)
    )


def test_retained_table_persists_until_outer_scope_exits(spark):
    with scratch.scratch_scope(spark):
        with scratch.scratch_scope(spark) as retain:
            scratch_files = _input_files(retain(scratch.materialize(spark.range(3))))
        assert scratch_files and all(file.exists() for file in scratch_files)
    assert not any(file.exists() for file in scratch_files)


def test_tidy_retains_only_tables_scanned_by_result(spark):
    @scratch.tidy
    def duplicate_rows(df):
        intermediate_df = scratch.materialize(df)
        intermediate_files.extend(_input_files(intermediate_df))
        return scratch.materialize(intermediate_df).union(df)

    intermediate_files = []
    assert duplicate_rows(scratch.materialize(spark.range(3))).count() == 6
    assert intermediate_files and not any(file.exists() for file in intermediate_files)


def test_derived_session_inherits_config_without_modifying_parent(spark):
    parent = derive_session(spark, {"spark.sql.shuffle.partitions": 3})
    child = derive_session(parent, {"spark.sql.adaptive.enabled": "false"})
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert parent.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("fitting_memory, partitions", [(1000, 2), (2, 25)])
def test_each_iteration_shuffles_only_messages(
    edges, capsys, monkeypatch, fitting_memory, partitions
):
    monkeypatch.setattr("citeloom.operators.pinned.MAX_PARTITION_EDGES", fitting_memory)
    with CachedEdges(
        edges(random_graph(1, 20, 50)).withColumn("g", col("src") % 2), ["g"]
    ) as cached:
        state, shuffle_counts = (
            cached.edges.selectExpr("g", "src AS paper_id", "1 AS value"),
            [],
        )
        for _ in range(3):
            state = cached.send(state).agg(F.sum("value").alias("value"))
            shuffle_counts.append(_explain_plan(state, capsys).count(") Exchange"))
        assert cached.edges.rdd.getNumPartitions() == partitions
    assert shuffle_counts[1:] == [shuffle_counts[0] + 1, shuffle_counts[0] + 2]
    assert "ShuffledHashJoin" in _explain_plan(state, capsys)


def test_keyword_and_paper_filters_are_pushed_down(spark, odd_dir, capsys):
    postings = load_table(spark, odd_dir, "term_postings")
    assert "In(term, [deep,learning])" in _explain_plan(
        matching.find_matching_papers(postings, "deep,learning"), capsys
    )
    assert "EqualTo(paper_id,6)" in _explain_plan(
        corpus.abstract_lookup(spark, odd_dir), capsys
    )


def test_keyword_extraction_does_not_shuffle_term_rows(spark, odd_dir, capsys):
    plan = _explain_plan(tfidf.keywords(loaders.load_texts(spark, odd_dir)), capsys)
    assert re.findall(r"\) Exchange\nInput \[2\]: \[(\w+)#\w+, (\w+)#\w+\]", plan) == [
        ("paper_id", "text")
    ]
    assert plan.count(") Exchange") == 1


def test_reader_recommendations_limit_before_shuffle_and_prune_columns(
    spark, odd_dir, capsys
):
    plan = _explain_plan(history.reader_recommendations(spark, odd_dir), capsys)
    assert "row_number(), 5, Partial" in plan
    assert not re.search("Cartesian|NestedLoop|EvalPython|read_at|added_at", plan)
