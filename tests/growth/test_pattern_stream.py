"""Task counts for storage, lookup and pattern detection scale with the citation batch size."""

from __future__ import annotations

import pyarrow.parquet as pq

from citeloom.operators import motifs
from citeloom.sources import stored
from citeloom.streaming import citations
from tests import brute_force, samples
from tests.compare import assert_rows
from tests.growth.plans import shuffle_tasks

PAIRS_SCHEMA = "src bigint, dst bigint"
DIAMONDS = [(src, middle) for src in range(10) for middle in (50, 51)] + [
    (50, 99),
    (51, 99),
]


def test_bulk_lookup_tasks_scale_with_table_size(
    spark, table, tmp_path, monkeypatch, many_tasks
):
    monkeypatch.setattr(stored, "MAX_PUSHED_VALUES", 1)
    default_tasks = many_tasks(len(DIAMONDS))
    lookup_keys = table("paper_id bigint", [(50,), (51,)])
    references = stored.StoredTable(spark, tmp_path / "references", PAIRS_SCHEMA)
    assert references.look_up(lookup_keys).isEmpty()
    references.append(table(PAIRS_SCHEMA, DIAMONDS))
    result = references.look_up(lookup_keys)
    assert_rows(result, [(50, 99), (51, 99)])
    assert shuffle_tasks(result) > default_tasks


def test_reference_counting_tasks_scale_with_input(table, many_tasks, written):
    default_tasks = many_tasks(len(DIAMONDS))
    task_counts = written(motifs, shuffle_tasks)
    assert_rows(
        motifs.patterns(table(PAIRS_SCHEMA, DIAMONDS)),
        [(src, 99, 0, 1) for src in range(10)],
    )
    assert min(task_counts) > default_tasks


def ingest_citations(spark, base_dir, name: str, rows: list[tuple]):
    (base_dir / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        samples.arrow_table(PAIRS_SCHEMA, rows), base_dir / "inbox" / f"{name}.parquet"
    )
    return citations.detect_patterns(
        spark, str(base_dir / "inbox"), str(base_dir / "store")
    )


def test_batch_does_not_look_up_its_own_edges(spark, tmp_path, monkeypatch):
    look_up, results = stored.StoredTable.look_up, []
    monkeypatch.setattr(
        stored.StoredTable,
        "look_up",
        lambda *args: results.append(df := look_up(*args)) or df,
    )
    for offset in (0, 100):
        patterns = ingest_citations(
            spark,
            tmp_path,
            str(offset),
            [(src + offset, dst + offset) for src, dst in DIAMONDS],
        )
    assert_rows(
        patterns,
        [(src + offset, 99 + offset, 0, 1) for offset in (0, 100) for src in range(10)],
    )
    assert results and all(df.isEmpty() for df in results)


def test_nulls_duplicates_and_edgeless_batches_do_not_affect_patterns(spark, tmp_path):
    invalid_edges = [(0, None), (None, 50), (None, None), (50, 50)]
    new_edges = [(0, 99), (99, 0), (50, 51)]
    assert ingest_citations(spark, tmp_path, "odd", invalid_edges).isEmpty()
    assert_rows(
        ingest_citations(spark, tmp_path, "twice", 2 * DIAMONDS + invalid_edges),
        brute_force.patterns(DIAMONDS),
    )
    assert_rows(
        ingest_citations(spark, tmp_path, "again", DIAMONDS + new_edges),
        brute_force.patterns(DIAMONDS + new_edges),
    )
