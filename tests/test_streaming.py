"""Check that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from citeloom.sources import files
from citeloom.sources.stored import StoredTable
from citeloom.sources.tables import SCHEMAS, table_path
from citeloom.streaming import citations, corpus, reading, search
from tests import stops
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import arrow_table
from tests.statements import STATEMENTS

# Query name -> (job, streaming input tables, static input tables).
JOBS = {
    "stream_reader_recommendations": (
        reading.track_reader_recommendations,
        ["reading_log"],
        ["citations"],
    ),
    "stream_pattern_detection": (citations.detect_patterns, ["citations"], []),
    "stream_request_answers": (
        search.answer_requests,
        ["keyword_requests"],
        ["term_postings", "citation_crawls"],
    ),
    "stream_request_follow_ups": (
        search.track_follow_ups,
        ["keyword_requests", "reading_log"],
        [],
    ),
    "stream_citation_counts": (citations.track_citation_counts, ["citations"], []),
    "stream_dump_ingest": (corpus.ingest_dump, ["dump_lines"], []),
    "stream_document_frequencies": (
        corpus.track_document_frequencies,
        ["abstracts"],
        [],
    ),
    "stream_reading_histories": (reading.track_reading_histories, ["reading_log"], []),
    "stream_weekly_reads": (reading.track_weekly_reads, ["reading_log"], []),
}

NUM_BATCHES = 3


def _write_input_batch(
    data_dir: str, table_name: str, input_dir: Path, batch_id: int
) -> None:
    """Write one random split of a table to ``input_dir``. Dump files stay whole and are assigned latest first."""
    rows = pq.read_table(table_path(data_dir, table_name))
    rng = random.Random(table_name)
    row_batch_ids = [rng.randrange(NUM_BATCHES) for _ in range(len(rows))]
    if table_name == "dump_lines":
        file_ids_desc = sorted(set(rows["file_id"].to_pylist()), reverse=True)
        row_batch_ids = [
            file_ids_desc.index(file_id) % NUM_BATCHES
            for file_id in rows["file_id"].to_pylist()
        ]
    input_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows.filter([row_batch_id == batch_id for row_batch_id in row_batch_ids]),
        input_dir / f"{batch_id}.parquet",
    )


class TestStoppedAndResumed:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, odd_dir, run_ahead, tmp_path_factory):
        """Run each job on one batch, then on two more with a failure after that run's first commit, then restart it."""
        root = tmp_path_factory.mktemp("streams")
        write_note = files.write_note
        jobs_to_fail = set()

        def commit_then_fail(session, path: str, text: str = "") -> None:
            write_note(session, path, text)
            if (
                "/_commits/" in path
                and (name := Path(path).relative_to(root).parts[0]) in jobs_to_fail
            ):
                jobs_to_fail.remove(name)
                stops.stop()

        def run_with_restart(name: str):
            job, streaming_tables, static_tables = JOBS[name]
            inputs = [str(root / name / table) for table in streaming_tables] + [
                table_path(odd_dir, table) for table in static_tables
            ]

            def process_batches(*batch_ids: int):
                for batch_id in batch_ids:
                    for table in streaming_tables:
                        _write_input_batch(
                            odd_dir, table, root / name / table, batch_id
                        )
                return job(
                    spark, *inputs, str(root / name / "store"), files_per_batch=1
                )

            process_batches(0)
            jobs_to_fail.add(name)
            with pytest.raises(Exception, match=stops.STOP_MESSAGE):
                process_batches(1, 2)
            return process_batches().toArrow()

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "write_note", commit_then_fail)
            yield run_ahead(run_with_restart)

    @pytest.mark.parametrize("name", JOBS)
    def test_processes_records_exactly_once(self, results, odd_dir, name):
        assert_matches_sql(results[name].result(), odd_dir, STATEMENTS[name])


def test_raw_dump_files_are_ordered_by_file_number_not_arrival(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, content in {
        "dump 10.txt": "#indexA\r\n#%C\r\n",
        "dump 9.txt": "#indexB\n#!text\n\n#indexA\n#%B",
    }.items():
        (input_dir / name).write_text(content)
        records = corpus.ingest_dump(
            spark, str(input_dir), str(tmp_path / "store"), text=True
        )
    assert_rows(records, [("A", 2, 10, 1, ["C"], False), ("B", 1, 9, 1, [], True)])


def test_dump_files_are_parsed_separately_and_invalid_names_are_quarantined(
    spark, tmp_path
):
    contents = {
        "dump-2024-1-12.txt": "#indexA\n#%X\n#%Y",
        "dump-2024-11-2.txt": "#indexB\n#%P\n#%Q",
        "east-7.txt": "#indexC\n#%E\n#indexD",
        "west-7.txt": "#indexD\n#%W",
        "notes.txt": "#indexN",
    }
    (tmp_path / "inbox").mkdir()
    for name, content in contents.items():
        (tmp_path / "inbox" / name).write_text(content)
    records = corpus.ingest_dump(
        spark, str(tmp_path / "inbox"), str(tmp_path), text=True
    )
    expected = [
        ("A", 2024_0001_0012, ["X", "Y"]),
        ("B", 2024_0011_0002, ["P", "Q"]),
        ("C", 7, ["E"]),
        ("D", 7, ["W"]),
    ]
    assert_rows(records.select("paper_key", "file_id", "refs"), expected)
    (quarantined,) = StoredTable.find(spark, f"{tmp_path}/quarantine").read().collect()
    assert quarantined.path.endswith("/notes.txt")


def test_dump_split_across_parquet_files_is_ingested_once_in_full(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for line_no, line in enumerate(["#indexA", "#%B"], start=1):
        pq.write_table(
            arrow_table(SCHEMAS["dump_lines"], [(1, line_no, line)]),
            tmp_path / f"inbox/{line_no}.parquet",
        )
    records = corpus.ingest_dump(
        spark, str(tmp_path / "inbox"), str(tmp_path), files_per_batch=1
    )
    assert_rows(records, [("A", 1, 1, 1, ["B"], False)])


def test_new_edge_from_highly_cited_paper_rewrites_only_changed_pairs(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    known_edges = [(citer, cited) for citer in range(100, 400) for cited in (7, 8)] + [
        (7, 8),
        (100, 9),
        (101, 5),
        (5, 9),
    ]
    for name, batch in {"known": known_edges, "new": [(7, 9)]}.items():
        pq.write_table(
            arrow_table(SCHEMAS["citations"], batch), tmp_path / f"inbox/{name}.parquet"
        )
        patterns = citations.detect_patterns(
            spark, str(tmp_path / "inbox"), str(tmp_path)
        )
    rewritten = spark.read.parquet(
        StoredTable.find(spark, f"{tmp_path}/patterns").versions()[-1].folder
    )
    assert_rows(rewritten.select(*patterns.columns), [(100, 9, 1, 0), (101, 9, 0, 1)])
    assert patterns.count() == 302


def test_late_reads_are_written_to_side_table_once(spark, odd_dir, tmp_path):
    for _ in range(2):
        reading.track_weekly_reads(
            spark, table_path(odd_dir, "reading_log"), str(tmp_path)
        )
    late_reads_sql = "SELECT * FROM reading_log WHERE paper_id IS NOT NULL AND epoch_us(logged_at) - epoch_us(read_at) > 86400e6"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "late_reads")), odd_dir, late_reads_sql
    )
