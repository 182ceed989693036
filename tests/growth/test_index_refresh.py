"""Test that stored term counts are read once and rescored in partitions of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import lit, timestamp_seconds, udf

from citeloom.operators import tfidf
from citeloom.plans import upkeep
from citeloom.sources.stored import StoredTable
from tests.compare import assert_rows


def test_scoring_partitions_scale_with_stored_term_counts(
    table, monkeypatch, many_tasks, tmp_path
):
    default_tasks = many_tasks(40)
    best_terms = tfidf.best_terms
    score_dfs = []
    monkeypatch.setattr(
        tfidf,
        "best_terms",
        lambda scores: score_dfs.append(scores) or best_terms(scores),
    )
    abstracts = table(
        "paper_id bigint, text string", [(n, "deep graphs") for n in range(20)]
    )
    changes = upkeep.apply_abstracts(
        abstracts.withColumn("added_at", timestamp_seconds(lit(0))), str(tmp_path)
    )
    assert_rows(
        changes, [(term, n, "added") for term in ("deep", "graphs") for n in range(20)]
    )
    assert score_dfs[0].rdd.getNumPartitions() > default_tasks


def ingest_abstracts(table, rows: list[tuple], store_dir):
    abstracts = table("paper_id bigint, text string", rows).withColumn(
        "added_at", timestamp_seconds(lit(0))
    )
    return upkeep.apply_abstracts(abstracts, str(store_dir))


def test_batch_ingest_reads_stored_term_counts_once(
    spark, table, tmp_path, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    original_read = StoredTable.read

    @udf("boolean")
    def count_tf_rows(kind):
        n_read.add(int(kind == "tf"))
        return True

    def spy_read(stored_table: StoredTable):
        df = original_read(stored_table)
        return df.filter(count_tf_rows("kind")) if "kind" in df.columns else df

    monkeypatch.setattr(StoredTable, "read", spy_read)
    ingest_abstracts(table, [(paper, "deep graphs") for paper in range(20)], tmp_path)
    assert n_read.value == 40


def test_null_texts_and_duplicate_rows_count_towards_corpus_size(table, tmp_path):
    assert ingest_abstracts(table, [], tmp_path).isEmpty()
    rare = "abcdefghij"
    texts = [(paper, f"{' '.join(rare)} often often") for paper in (1, 2)] + 2 * [
        (3, "often")
    ]
    assert_rows(
        ingest_abstracts(table, texts, tmp_path),
        [(term, paper, "added") for term in rare for paper in (1, 2)],
    )
    # At 8 rows, 2 * log(N / 4) ties with log(N / 2); the ninth row makes "often" outrank the rare terms.
    assert ingest_abstracts(
        table, [(4, None), (4, None), (5, ""), (6, "123")], tmp_path
    ).isEmpty()
    changes = [("often", paper, "added") for paper in (1, 2, 3)] + [
        ("j", paper, "removed") for paper in (1, 2)
    ]
    assert_rows(ingest_abstracts(table, [(7, None)], tmp_path), changes)
    assert ingest_abstracts(table, texts, tmp_path).isEmpty()
