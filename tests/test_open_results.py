"""Check queries with no SQL equivalent against brute-force results, error bounds or held-out data."""

from __future__ import annotations

import inspect
import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from citeloom.plans import corpus_sql
from tests import brute_force
from tests.brute_force import group_by_key
from tests.compare import assert_rows, collect_sorted_rows, sql_rows
from tests.samples import CUTOFF, read_rows, write_tables
from tests.statements import QUERIES, STATEMENTS


def _read_resolved_edges(data_dir):
    return brute_force.resolved_edges(read_rows(data_dir, "citations", "src", "dst"))


def _read_distinct_edges(data_dir):
    return {(src, dst) for src, dst in _read_resolved_edges(data_dir) if src != dst}


def _fields(data_dir):
    return dict(read_rows(data_dir, "papers", "paper_id", "field"))


def _read_abstract_terms(data_dir):
    return [
        (paper, brute_force.terms(text))
        for paper, text in read_rows(data_dir, "abstracts", "paper_id", "text")
    ]


def _query_keywords(data_dir):
    return sql_rows(
        data_dir, f"SELECT paper_id, term, score FROM ({corpus_sql.PAPER_KEYWORDS})"
    )


def _split_citations(data_dir):
    held_out = {pair for pair in _read_distinct_edges(data_dir) if sum(pair) % 10 == 0}
    return _read_distinct_edges(data_dir) - held_out, held_out


def _split_reads_by_time(data_dir):
    reads = read_rows(data_dir, "reading_log", "reader_id", "paper_id", "read_at")
    split = group_by_key(
        (read_at < CUTOFF, (reader, paper))
        for reader, paper, read_at in reads
        if paper is not None
    )
    return split[True], split[False]


def _validate_and_group_rankings(rows, k):
    """Check that ``(key, rk, item, score)`` rows form valid top-k rankings and return ``{key: {item: score}}``."""
    rankings = {}
    for key, entries in group_by_key((row[0], row[1:]) for row in rows).items():
        ranks, items, scores = zip(*sorted(entries))
        assert ranks == tuple(range(1, len(set(items)) + 1)) and len(ranks) <= k
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
        rankings[key] = dict(zip(items, scores))
    assert sum(map(len, rankings.values())) == len(rows) > 0
    return rankings


class QueryInvariants:
    """Invariants that each query's output must satisfy for any input tables."""

    @staticmethod
    def citation_rank_converged(rows, data_dir):
        assert dict(rows) == pytest.approx(
            brute_force.ranks(_read_resolved_edges(data_dir), 100), rel=0.001
        )
        assert min(rank for _, rank in rows) >= 0.15

    @staticmethod
    def citation_rank_refresh(rows, data_dir):
        citations = read_rows(data_dir, "citations", "src", "dst", "added_at")
        old_ranks = brute_force.ranks(
            brute_force.resolved_edges(row[:2] for row in citations if row[2] < CUTOFF),
            100,
        )
        assert {
            paper: rank for paper, rank, _ in rows if rank is not None
        } == pytest.approx(old_ranks, rel=0.001)
        QueryInvariants.citation_rank_converged(
            [(paper, rank) for paper, _, rank in rows], data_dir
        )

    @staticmethod
    def citation_components(rows, data_dir):
        assert_rows(rows, brute_force.components(_read_resolved_edges(data_dir)))

    @staticmethod
    def citation_cycles(rows, data_dir):
        assert_rows(
            rows,
            brute_force.strongly_connected_components(_read_resolved_edges(data_dir)),
        )

    @staticmethod
    def citation_communities(rows, data_dir):
        component_by_paper = {
            paper: label
            for paper, label, _ in brute_force.components(
                list(_read_distinct_edges(data_dir))
            )
        }
        members = group_by_key((label, paper) for paper, label, _ in rows)
        assert [paper for paper, _, _ in rows] == sorted(component_by_paper)
        assert {row[1:] for row in rows} == {
            (min(group), len(group)) for group in members.values()
        }
        assert all(
            component_by_paper[paper] == component_by_paper[label]
            for paper, label, _ in rows
        )

    @staticmethod
    def approx_field_vocabulary(rows, data_dir):
        fields = {
            paper: field
            for paper, field in _fields(data_dir).items()
            if field is not None
        }
        documents = [
            (fields.get(paper, "(unknown)"), terms)
            for paper, terms in _read_abstract_terms(data_dir)
        ]
        vocabularies = group_by_key(
            (field, term) for field, terms in documents for term in terms
        )
        assert_rows(
            [row[:2] for row in rows], Counter(field for field, _ in documents).items()
        )
        assert all(
            size == pytest.approx(len(vocabularies[field]), rel=0.05, abs=2)
            for field, _, size in rows
        )

    @staticmethod
    def approx_frequent_terms(rows, data_dir):
        counts = Counter(
            term for _, terms in _read_abstract_terms(data_dir) for term in terms
        )
        threshold = counts.total() / 1000
        assert {term for term, count in counts.items() if count >= threshold} <= dict(
            rows
        ).keys()
        assert all(
            counts[term] >= threshold / 2 >= abs(counts[term] - estimate)
            for term, estimate in rows
        )

    @staticmethod
    def approx_citation_percentiles(rows, data_dir):
        crawls = read_rows(
            data_dir, "citation_crawls", "crawled_at", "cited_count", "paper_id"
        )
        latest_counts = {
            paper: count
            for _, count, paper in sorted(
                crawl for crawl in crawls if crawl[1] is not None
            )
        }
        papers_by_field = group_by_key(
            (field, paper)
            for paper, field in _fields(data_dir).items()
            if field is not None
        )
        assert [row[:2] for row in rows] == [
            (field, pct) for field in sorted(papers_by_field) for pct in (50, 90, 99)
        ]
        for field, pct, n_papers, value in rows:
            counts = [latest_counts.get(paper, 0) for paper in papers_by_field[field]]
            assert n_papers == len(counts) and value in counts
            assert (
                100 * sum(count < value for count in counts) <= (pct + 0.5) * n_papers
            )
            assert (
                100 * sum(count <= value for count in counts) >= (pct - 0.5) * n_papers
            )

    @staticmethod
    def approx_citation_reach(rows, data_dir):
        citers = group_by_key((dst, src) for src, dst in _read_distinct_edges(data_dir))
        assert_rows(
            [row[:2] for row in rows],
            [(paper, len(direct_citers)) for paper, direct_citers in citers.items()],
        )
        reach_pairs = [
            (estimate, len(brute_force.reachable(citers, paper, 3)) - 1)
            for paper, _, estimate in rows
        ]
        assert all(
            estimate == pytest.approx(exact, rel=0.5, abs=5)
            for estimate, exact in reach_pairs
        )
        assert sum(
            estimate == pytest.approx(exact, rel=0.15, abs=2)
            for estimate, exact in reach_pairs
        ) >= 0.95 * len(rows)

    @staticmethod
    def approx_similar_papers(rows, data_dir):
        cosines = brute_force.cosines(_query_keywords(data_dir))
        for paper, scores in _validate_and_group_rankings(rows, 5).items():
            assert (
                scores
                == pytest.approx({other: cosines[paper][other] for other in scores})
                and min(scores.values()) > 0
            )
        optimal_total = sum(
            cosine
            for neighbours in cosines.values()
            for _, cosine in neighbours.most_common(5)
        )
        assert sum(row[-1] for row in rows) >= 0.75 * optimal_total

    @staticmethod
    def structural_similarity(rows, data_dir):
        citers = group_by_key((dst, src) for src, dst in _read_distinct_edges(data_dir))
        ancestors = {paper: brute_force.reachable(citers, paper, 5) for paper in citers}
        for paper, scores in _validate_and_group_rankings(rows, 5).items():
            assert paper not in scores and all(
                0 < similarity < 1 for similarity in scores.values()
            )
            assert not any(
                ancestors[paper].isdisjoint(ancestors[other]) for other in scores
            )

    @staticmethod
    def field_classifier(rows, data_dir):
        fields = _fields(data_dir)
        texts = read_rows(data_dir, "abstracts", "paper_id", "text")
        eligible = {
            paper for paper, text in texts if text is not None and paper in fields
        }
        train_papers = {
            paper for paper in eligible if fields[paper] is not None and paper % 5
        }
        assert_rows(
            [row[:2] for row in rows],
            [(paper, fields[paper]) for paper in eligible - train_papers],
        )
        assert {predicted for _, _, predicted in rows} <= {
            fields[paper] for paper in train_papers
        }

    @staticmethod
    def abstract_topics(rows, data_dir):
        assert [paper for paper, _ in rows] == sorted(
            {paper for paper, terms in _read_abstract_terms(data_dir) if terms}
        )
        assert all(0 <= topic < 16 for _, topic in rows)

    @staticmethod
    def citation_prediction(rows, data_dir):
        train_edges, _ = _split_citations(data_dir)
        references = group_by_key(train_edges)
        papers = brute_force.ends(train_edges)
        for src, suggestions in _validate_and_group_rankings(rows, 10).items():
            assert (
                references[src]
                and papers.issuperset(suggestions)
                and suggestions.keys().isdisjoint(references[src])
            )
            assert src not in suggestions

    @staticmethod
    def relevance_reranker(rows, data_dir):
        entries = set(
            read_rows(data_dir, "shown_lists", "list_id", "rk", "paper_id", "relevant")
        )
        assert_rows(
            [row[:4] for row in rows], [entry for entry in entries if entry[0] % 5 == 0]
        )
        reranked = [
            (list_id, new_rk, rk, probability)
            for list_id, rk, _, _, probability, new_rk in rows
        ]
        for scores in _validate_and_group_rankings(reranked, math.inf).values():
            assert list(scores) == sorted(scores, key=lambda rk: (-scores[rk], rk))
            assert all(0 <= probability <= 1 for probability in scores.values())

    @staticmethod
    def reader_taste_model(rows, data_dir):
        train_reads, _ = _split_reads_by_time(data_dir)
        rankings = _validate_and_group_rankings(rows, 5)
        histories = group_by_key(train_reads)
        papers = {paper for _, paper in train_reads}
        assert rankings.keys() <= histories.keys()
        for reader, history in histories.items():
            assert rankings[reader].keys() <= papers - history and len(
                rankings[reader]
            ) == min(5, len(papers - history))

    @staticmethod
    def related_keywords(rows, data_dir):
        posting_counts = Counter(term for _, term, _ in _query_keywords(data_dir))
        _validate_and_group_rankings(
            [((keywords, word), *entry) for keywords, _, word, *entry, _ in rows], 5
        )
        for keywords, n_matches, word, _, related, _, n_papers in rows:
            assert (
                word in brute_force.terms(keywords.replace(",", " ")) and n_matches < 8
            )
            assert related != word and n_papers == posting_counts[related] > 1


OPEN_QUERIES = [name for name in QUERIES if name not in STATEMENTS]


def _query_runner(spark, data_dir: str, output_dir: Path):
    def run_query(name: str):
        query = QUERIES[name]
        report_path = output_dir / name / "report.json"
        options = (
            {"output": str(report_path.parent)}
            if "output" in inspect.signature(query).parameters
            else {}
        )
        return collect_sorted_rows(query(spark, data_dir, **options)), (
            json.loads(report_path.read_text()) if report_path.exists() else None
        )

    return run_query


class TestOddTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, odd_dir, run_ahead, tmp_path_factory):
        return run_ahead(
            _query_runner(spark, odd_dir, tmp_path_factory.mktemp("reports"))
        )

    @pytest.mark.parametrize("name", OPEN_QUERIES)
    def test_satisfies_invariants(self, results, odd_dir, name):
        getattr(QueryInvariants, name)(results[name].result()[0], odd_dir)
