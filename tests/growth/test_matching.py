"""Papers that contain only one term of a multi-term query are filtered out before the shuffle."""

from __future__ import annotations

from pyspark.sql.functions import lit

from citeloom.operators import matching
from tests.compare import assert_rows

POSTINGS = (
    [("deep", n) for n in range(100)]
    + [("graphs", n) for n in range(98, 300)]
    + [("search", 99)]
)


def test_only_papers_matching_query_signature_are_candidates(table):
    queries = table("term string, words array<string>", [("deep", ["deep", "graphs"])])
    candidates = matching._find_candidates(
        queries, table("term string, paper_id bigint", POSTINGS)
    )
    assert_rows(candidates.select("paper_id"), [(98,), (99,)])


def test_matches_are_exact_even_if_all_signatures_collide(table, monkeypatch):
    monkeypatch.setattr(matching, "_signature", lambda term: lit(1).cast("bigint"))
    queries = table(
        "query string", [("deep,graphs",), ("deep,graphs,search",), ("search",)]
    )
    matches = matching.match_queries(
        queries, table("term string, paper_id bigint", POSTINGS * 2)
    )
    assert_rows(
        matches,
        [
            ("deep,graphs", 98),
            ("deep,graphs", 99),
            ("deep,graphs,search", 99),
            ("search", 99),
        ],
    )
