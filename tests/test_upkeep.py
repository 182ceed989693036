"""Tests for failure recovery and idempotent updates of stored tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import expr, raise_error

from citeloom.plans import corpus_sql, network, upkeep, upkeep_sql
from citeloom.sources import files, inputs, stored
from citeloom.sources.stored import StoredTable
from citeloom.sources.tables import load_table, table_path
from tests import brute_force, samples, stops
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows

SCHEMA = "id bigint, name string"


@pytest.fixture
def names(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), SCHEMA, ["id"])


def test_upsert_updates_inserts_and_deletes_by_key(names, table):
    assert_rows(names.read(), [])
    names.replace(table(SCHEMA, [(1, "a"), (2, "b"), (3, "c")]))
    initial_snapshot = names.read()
    names.upsert(
        table(SCHEMA, [(2, None), (4, "d")]), delete=table(SCHEMA, [(1,), (3,)])
    )
    names.upsert(table(SCHEMA, [(1, "again"), (4, "e")]))
    assert_rows(names.read(), [(1, "again"), (2, None), (4, "e")])
    assert_rows(initial_snapshot, [(1, "a"), (2, "b"), (3, "c")])


def test_small_deltas_are_compacted_without_rewriting_base_version(
    spark, names, table, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_VERSIONS", 3)
    names.replace(spark.range(50_000).selectExpr("id", "'old' AS name"))
    for batch in range(5):
        names.upsert(
            table(SCHEMA, [(0, f"new {batch}")]),
            f"batch-{batch}",
            delete=table(SCHEMA, [(batch + 1,)]),
        )
    names.upsert(table(SCHEMA, [(0, "replayed")]), "batch-0")
    assert_rows(names.read().filter("id <= 6"), [(0, "new 4"), (6, "old")])
    assert names.superseded() == [version.folder for version in names.versions()[1:-1]]


def test_labelled_writes_are_idempotent_and_retryable_after_failure(names, table):
    names.replace(table(SCHEMA, [(1, "old")]), "first")
    names.replace(table(SCHEMA, [(1, "replayed")]), "first")
    with pytest.raises(Exception, match="disk on fire"):
        names.replace(
            names.read().withColumn("name", raise_error("disk on fire")), "second"
        )
    assert_rows(names.read(), [(1, "old")])
    names.replace(table(SCHEMA, [(1, "new")]), "second")
    assert_rows(names.read(), [(1, "new")])


def test_metadata_reads_per_commit_do_not_grow_with_history(names, table, monkeypatch):
    df = table(SCHEMA, [(1, "a")])
    read_note = files.read_note
    metadata_reads = []
    names.replace(df)
    monkeypatch.setattr(files, "child_names", stops.stop)
    monkeypatch.setattr(
        files,
        "read_note",
        lambda *args: metadata_reads.append(batch) or read_note(*args),
    )
    for batch in range(6):
        names.replace(df, f"batch-{batch}")
    assert metadata_reads.count(5) == metadata_reads.count(0)


def test_recovers_last_complete_commit_when_metadata_is_truncated(
    names, table, tmp_path
):
    for name in ("first", "second", "torn"):
        names.upsert(table(SCHEMA, [(1, name)]), name)
    for metadata_file in ("_commits/000000003", "_newest"):
        files.write_note(names.spark, f"{tmp_path}/{metadata_file}", '{"val')
    assert_rows(names.read(), [(1, "second")])
    names.upsert(table(SCHEMA, [(1, "again")]), "torn")
    assert_rows(names.read(), [(1, "again")])


def test_lookup_pushes_down_small_key_sets_and_joins_large_ones(
    spark, names, monkeypatch, capsys
):
    names.replace(spark.range(100).selectExpr("id", "'old' AS name"))
    names.upsert(spark.range(1).selectExpr("id", "'new' AS name"))
    names.look_up(spark.range(2)).explain("formatted")
    assert "In(id, [" in capsys.readouterr().out
    for limit in (2, 1):
        monkeypatch.setattr(stored, "MAX_PUSHED_VALUES", limit)
        assert_rows(names.look_up(spark.range(2)), [(0, "new"), (1, "old")])


def test_reapplying_dump_leaves_ids_catalog_and_graph_unchanged(
    spark, odd_dir, tmp_path
):
    citations, papers, dump = (
        table_path(odd_dir, name) for name in ("citations", "papers", "dump_lines")
    )

    def apply_dump() -> tuple[set, list]:
        actions = {
            row.action
            for row in upkeep.upsert_catalog(
                spark, papers, dump, str(tmp_path)
            ).collect()
        }
        upkeep.merge_graph(spark, citations, papers, dump, str(tmp_path))
        tables = (
            upkeep.stored_table(spark, str(tmp_path), name)
            for name in ("dictionary", "catalog", "graph")
        )
        return actions, [collect_sorted_rows(table.read()) for table in tables]

    actions, snapshots = apply_dump()
    assert actions == {"inserted", "updated", "unchanged"}
    assert apply_dump() == ({"unchanged"}, snapshots)


def test_crawl_batches_resume_after_failure_and_are_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    job_args = (spark, table_path(odd_dir, "citation_crawls"), str(tmp_path), 3)
    counts = upkeep.stored_table(spark, str(tmp_path), "citation_counts")
    with monkeypatch.context() as patch, pytest.raises(stops.SimulatedJobFailure):
        patch.setattr(upkeep, "apply_crawls", stops.fail_after(upkeep.apply_crawls))
        upkeep.upsert_citation_counts(*job_args)
    assert len(counts.versions()) == 1
    upkeep.upsert_citation_counts(*job_args)
    assert len(counts.versions()) == 3
    upkeep.apply_crawls(
        load_table(spark, odd_dir, "citation_crawls").filter(
            "crawled_at < '2024-09-30'"
        ),
        str(tmp_path),
    )
    assert_matches_sql(counts.read(), odd_dir, upkeep_sql.CITATION_COUNTS_UPSERT)


def test_incremental_index_matches_full_rebuild_with_overlapping_batches(
    spark, odd_dir, tmp_path
):
    abstracts = load_table(spark, odd_dir, "abstracts")
    store = str(tmp_path / "store")
    source_path = table_path(str(tmp_path), "abstracts")

    def assert_equals_rebuild() -> None:
        rebuild_sql = f"SELECT term, unnest(paper_ids) AS paper_id FROM ({corpus_sql.KEYWORD_INDEX_BUILD})"
        assert_matches_sql(
            inputs.read_postings(spark, f"{store}/postings"), str(tmp_path), rebuild_sql
        )

    for predicate in ("added_at < '2024-10-01'", "added_at >= '2024-10-01'"):
        abstracts.filter(predicate).write.mode("append").parquet(source_path)
        assert not upkeep.refresh_keyword_index(spark, source_path, store).isEmpty()
        assert_equals_rebuild()
    assert upkeep.apply_abstracts(abstracts.filter("paper_id % 2 = 1"), store).isEmpty()

    refetched = abstracts.filter("paper_id = 7").withColumn(
        "added_at", expr("added_at + INTERVAL 1 YEAR")
    )
    refetched.write.mode("append").parquet(source_path)
    assert not upkeep.apply_abstracts(refetched, store).isEmpty()
    assert upkeep.refresh_keyword_index(spark, source_path, store).isEmpty()
    assert_equals_rebuild()


def test_replaying_older_dump_does_not_overwrite_newer_data(spark, tmp_path):
    papers = table_path(
        samples.write_tables(tmp_path, papers=[(1, "key", "old")]), "papers"
    )
    for title in ("old", "new"):
        (tmp_path / title).write_text(f"#*{title}\n#indexkey\n")
    dumps = (str(tmp_path / title) for title in ("old", "new", "old"))
    results = (
        upkeep.upsert_catalog(spark, papers, dump, str(tmp_path / "store"))
        for dump in dumps
    )
    actual = [tuple(result.select("title", "action").first()) for result in results]
    assert actual == [("old", "unchanged"), ("new", "updated"), ("new", "unchanged")]


def test_rank_refresh_uses_edge_counts_from_stored_graph(spark, table, tmp_path):
    graph = upkeep.stored_table(spark, str(tmp_path), "graph")
    graph.replace(table(graph.schema, [(8, 9, 1, "stored")]))
    graph.replace(table(graph.schema, [(1, 2, 2, "dump"), (1, 3, 1, "dump")]))
    upkeep.refresh_ranks(spark, graph.path, str(tmp_path))
    assert_rows(
        upkeep.read_stored(spark, str(tmp_path), "ranks"),
        [(1, 0.15), (2, 0.235), (3, 0.1925)],
    )


def test_ranking_resumes_from_checkpoint_after_failure(spark, tmp_path, monkeypatch):
    citations = [(paper, (paper + 1) % 5) for paper in range(5)] + [(9, 0)]
    job_args = (
        spark,
        table_path(samples.write_tables(tmp_path, citations=citations), "citations"),
        str(tmp_path / "out"),
    )
    with monkeypatch.context() as patch, pytest.raises(stops.SimulatedJobFailure):
        patch.setattr(StoredTable, "replace", stops.fail_after(StoredTable.replace))
        network.rank_graph_until_settled(*job_args)
    ranks = network.rank_graph_until_settled(*job_args)
    report = json.loads((tmp_path / "out" / "report.json").read_text())
    assert (
        report["iterations"] > report["resumed_after"] > 0
        and report["last_change"] <= 1e-4
    )
    assert dict(collect_sorted_rows(ranks)) == pytest.approx(
        brute_force.ranks(citations, 300), rel=0.001
    )
    assert [
        line[1] for line in samples.read_output_lines(tmp_path / "out" / "ranking")
    ] == list("012349")
