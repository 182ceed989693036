"""Check queries against DuckDB SQL on supplied and dirty tables, and against Python reference implementations."""

from __future__ import annotations

import json
from statistics import fmean

import pytest

from citeloom.operators import (
    by_history,
    cocitation,
    dump,
    evaluation,
    ordering,
    pieces,
    pinned,
    tfidf,
    unread,
)
from tests.by_hand import ReferenceQueries
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    table_to_tuples,
)
from tests.statements import QUERIES, STATEMENTS

# These thresholds force the dirty test tables through the code paths for large tables and hot keys.
LOW_THRESHOLDS = {
    by_history: {"HUB_REFERENCES": 4},
    cocitation: {"SHORT_LIST": 3, "_BLOCK_LISTS": 4, "_LEAST_SAVING": 1.5},
    dump: {"BLOCK_LINES": 3},
    evaluation: {"MIN_BLOCK": 4},
    ordering: {"MAX_GROUP_ROWS": 6, "_MAP_SIDE_LIMIT": 6},
    pieces: {"MAX_TASK_EDGES": 20},
    pinned: {"MIN_PARTITION_EDGES": 10},
    tfidf: {"COMMON_TERMS": 12, "MAX_GATHERED_ROWS": 2},
    unread: {"_FIRST_DEPTH_FACTOR": 1, "_PAGE": 16},
}

SIZE_DEPENDENT_QUERIES = [
    "dump_records",
    "dump_validation",
    "paper_keywords",
    "smoothed_tfidf",
    "citation_lineage",
    "cocited_papers",
    "frequent_reference_sets",
    "keyword_recommendation",
    "keyword_and_history_recommendations",
    "reader_recommendations",
    "reader_unread_recommendations",
    "cold_start_recommendations",
    "history_holdout_accuracy",
    "sampled_history_experiment",
    "list_rank_quality",
    "whole_ranking_agreement",
]


def _make_arrow_fetcher(spark, data_dir):
    return lambda name: QUERIES[name](spark, data_dir).toArrow()


class TestSuppliedTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, supplied_dir, run_ahead):
        return run_ahead(_make_arrow_fetcher(spark, supplied_dir))

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_sql(self, results, supplied_dir, name):
        assert_matches_sql(results[name].result(), supplied_dir, STATEMENTS[name])


class TestOddTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, odd_dir, run_ahead):
        return run_ahead(_make_arrow_fetcher(spark, odd_dir))

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_sql(self, results, odd_dir, name):
        assert results[name].result().num_rows > 0
        assert_matches_sql(results[name].result(), odd_dir, STATEMENTS[name])

    @pytest.fixture(scope="class")
    @classmethod
    def by_hand(cls, spark, odd_dir):
        return ReferenceQueries(
            odd_dir, lambda name: collect_sorted_rows(QUERIES[name](spark, odd_dir))
        )

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches_python_reference(self, results, by_hand, name):
        assert_rows(table_to_tuples(results[name].result()), getattr(by_hand, name)())


class TestPathsForHugeTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, odd_dir, run_ahead):
        with pytest.MonkeyPatch.context() as patch:
            for module, thresholds in LOW_THRESHOLDS.items():
                for threshold_name, value in thresholds.items():
                    patch.setattr(module, threshold_name, value)
            yield run_ahead(_make_arrow_fetcher(spark, odd_dir))

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_matches_sql(self, results, odd_dir, name):
        assert_matches_sql(results[name].result(), odd_dir, STATEMENTS[name])


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, empty_dir, run_ahead):
        return run_ahead(_make_arrow_fetcher(spark, empty_dir))

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows_or_a_row_of_zeros(self, results, empty_dir, name):
        if name in STATEMENTS:
            assert_matches_sql(results[name].result(), empty_dir, STATEMENTS[name])
        else:
            assert results[name].result().num_rows == 0


def test_reports_summarise_the_results(spark, odd_dir, tmp_path):
    def run_query(name: str) -> tuple[list[dict], dict]:
        rows = QUERIES[name](spark, odd_dir, output=str(tmp_path)).toArrow().to_pylist()
        return rows, json.loads((tmp_path / "report.json").read_text())

    rows, report = run_query("smoothed_tfidf")
    rows.sort(key=lambda row: (-row["tf_idf"], row["paper_id"], row["token"]))
    assert report["highest_scores"] == rows[:20]
    rows, report = run_query("keyword_experiment")
    means = {
        f"mean_{name}": fmean(row[name] for row in rows)
        for name in ("inversions", "rank_distance")
    }
    assert report == pytest.approx({"n_requests": len(rows), **means})
