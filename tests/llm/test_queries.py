"""Test the corpus queries on the supplied tables and the corpus pipeline on synthetic documents."""

from __future__ import annotations

import random
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from citeloom.llm import queries, queries_sql
from citeloom.llm.documents import SCHEMAS, load
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import table_path
from tests.compare import assert_rows
from tests.llm.corpus import generate_words
from tests.samples import arrow_table


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
    ],
    ids=["substring_dedup", "jaccard_groups"],
)
def test_matches_sql(spark, supplied_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{table_path(supplied_dir, 'documents')}')"
        )
        assert_rows(query(spark, supplied_dir), connection.sql(sql).fetchall())


def test_language_id_accuracy_on_holdout_set(spark, supplied_dir):
    result = (
        queries.language_id(spark, supplied_dir)
        .join(load(spark, supplied_dir, "documents"), "doc_id")
        .toPandas()
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.97 and result.score.between(0, 1).all()


def test_overall_and_per_label_quality_accuracy_on_holdout_set(spark, supplied_dir):
    result = (
        queries.quality_scores(spark, supplied_dir)
        .join(load(spark, supplied_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    is_correct = (result.predicted == result.quality)[result.held_out]
    assert (
        is_correct.mean() > 0.9
        and is_correct.groupby(result.quality).mean().min() > 0.6
    )


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Return a data directory with 100 clean documents plus a test case for each pipeline stage."""
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("planted"))

    def make_line(n_words=40):
        return " ".join(generate_words(rng, n_words, 5000))

    texts, item = [f"{make_line()}\n{make_line()}" for _ in range(100)], make_line(20)
    near_dup = texts[1].replace("\n", " ")
    texts += [
        None,
        "12 34",
        texts[0],
        f"{make_line()}\n{texts[0]}",
        near_dup,
        f"{make_line(30_000)} {item} {make_line()}",
    ]
    rows = [
        (n, text, "xx" if n % 9 else None, ("a", "a", "b", None)[n % 4], None)
        for n, text in enumerate(texts)
    ]
    for name, table_rows in {
        "documents": [*rows, rows[5], (None, make_line())],
        "benchmark": [(1, item)],
    }.items():
        pq.write_table(
            arrow_table(SCHEMAS[name], table_rows), table_path(data_dir, name)
        )
    return data_dir


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs, removed_ids = load(spark, planted_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.COLUMNS
        conflicting_df = docs.withColumns(
            dict.fromkeys(
                ["score", "n_lines_removed", "component_id", "selected"], lit("")
            )
        )
        output_df = materialize(stage(spark, conflicting_df, planted_dir))
        removed_ids[name] = {
            row.doc_id
            for row in docs.select("doc_id")
            .subtract(output_df.select("doc_id"))
            .collect()
        }
        if name == "line_dedup":
            deduped_doc = output_df.where("doc_id = 103").first()
            assert "\n" not in deduped_doc.text and deduped_doc.n_chars == len(
                deduped_doc.text
            )
        docs = output_df
    assert 20 < len(removed_ids.pop("mixing")) < 60
    assert removed_ids == {
        "language_id": {100, 101},
        "line_dedup": {102, None},
        "near_duplicates": {104},
        "decontamination": {105},
    }


@pytest.mark.parametrize(
    "lengths, kept", [((13, 40, 3), [1]), ((12, 4, 12), [1]), ((6, 40, 6), [1, 2])]
)
def test_decontamination_uses_text_remaining_after_line_dedup(
    spark, table, tmp_path, lengths, kept
):
    first, repeated, last = (
        " ".join(f"{prefix}{n}" for n in range(length))
        for prefix, length in zip("abc", lengths)
    )
    item = f"{first}\n{repeated}\n{last}"
    data_dir = str(tmp_path)
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], [(1, item)]),
        table_path(data_dir, "benchmark"),
    )
    reordered = " ".join(reversed(repeated.split()))
    docs = table(
        SCHEMAS["documents"],
        [(1, reordered, "xx", "a", None), (2, item, "xx", "a", None)],
    )
    deduped_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs, data_dir)
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), [(1, reordered), (2, f"{first}\n{last}")]
    )
    assert_rows(
        corpus_pipeline.decontaminate(spark, deduped_df, data_dir).select("doc_id"),
        zip(kept),
    )


def test_pipeline_runs_end_to_end_on_supplied_and_empty_tables(
    spark, supplied_dir, tmp_path
):
    for name in ("documents", "benchmark"):
        pq.write_table(arrow_table(SCHEMAS[name], []), table_path(str(tmp_path), name))
    mixed_df, empty_df, contaminated_df = run_concurrently(
        spark,
        lambda: corpus_pipeline.run(spark, supplied_dir),
        lambda: corpus_pipeline.run(spark, str(tmp_path)),
        lambda: queries.benchmark_contamination(spark, supplied_dir).where(
            "contaminated"
        ),
    )
    assert empty_df.count() == 0 and empty_df.schema == mixed_df.schema
    assert 400 < mixed_df.count() == mixed_df.select("text").distinct().count()
    unchanged_df = mixed_df.join(
        load(spark, supplied_dir, "documents"), ["doc_id", "text"], "left_semi"
    )
    assert (
        contaminated_df.count() > 0
        and unchanged_df.join(contaminated_df, "doc_id").count() == 0
    )
