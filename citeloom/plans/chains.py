"""End-to-end pipelines for the keyword and history recommenders, from a raw dump to recommended paper keys.

Each stage writes to its own directory under ``output``. A rerun on the same dump skips completed
stages, so an interrupted run resumes and a new query recomputes only the query-specific stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.operators import by_history, by_keywords, graph, ids, keyword_index
from citeloom.operators.keyword_index import sort_by_term
from citeloom.plans import defaults
from citeloom.sources import files, sinks
from citeloom.sources.inputs import read_dump
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.stages import StageRunner
from citeloom.sources.tables import table_path


class _PreparedDump:
    """Stages that depend only on the dump. Each runs on first access and is skipped if already complete."""

    def __init__(self, spark: SparkSession, dump: str, output: str):
        self._spark, self._dump = spark, dump
        self.stages = StageRunner(spark, output, files.fingerprint(spark, dump))

    @cached_property
    def lines(self) -> DataFrame:
        return read_dump(self._spark, self._dump)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.stages.table(
            "dictionary",
            lambda: ids.assign_ids(self.lines).select("paper_key", "paper_id"),
        )

    @cached_property
    def edges(self) -> DataFrame:
        def build_citations() -> DataFrame:
            return ids.numbered_references(self.lines, self.dictionary).select(
                "src", "dst"
            )

        return graph.citations_to_edges(self.stages.table("edges", build_citations))

    @cached_property
    def abstracts(self) -> DataFrame:
        return self.stages.table(
            "abstracts", lambda: ids.numbered_abstracts(self.lines, self.dictionary)
        )

    @cached_property
    def postings(self) -> DataFrame:
        return self.stages.table(
            "postings",
            lambda: sort_by_term(keyword_index.build_postings(self.abstracts)),
        )


def run_keyword_chain(
    spark: SparkSession, dump: str, keywords: str, output: str
) -> DataFrame:
    """Index a dump, rank the papers matching ``keywords`` and write ``(key,rank)`` lines to ``ranking/``."""
    prepared = _PreparedDump(spark, dump, output)

    def build_ranks() -> DataFrame:
        ranks = by_keywords.rank_matches(prepared.edges, prepared.postings, keywords)
        return ranks.join(prepared.dictionary, "paper_id").select(
            "paper_id", "paper_key", "rank"
        )

    stages = prepared.stages.given(keywords)
    ranked = stages.table("ranks", build_ranks)
    stages.run("ranking", lambda path: sinks.write_ranking(ranked, path, "paper_key"))
    return ranked


def run_history_chain(
    spark: SparkSession, dump: str, history: Sequence[str], output: str
) -> DataFrame:
    """Recommend papers for the keys in ``history``, writing ``(key,(referred,support))`` to ``recommendations/``."""
    prepared = _PreparedDump(spark, dump, output)

    def build_recommendations() -> DataFrame:
        read_papers = materialize(
            prepared.dictionary.filter(col("paper_key").isin(list(history)))
        )
        recommended_papers = materialize(
            by_history.recommend(prepared.edges, read_papers)
        )
        return recommended_papers.join(prepared.dictionary, "paper_id").select(
            "paper_key", "referred", "support"
        )

    stages = prepared.stages.given(sorted(set(history)))
    recommendations = stages.table("supported", build_recommendations)
    stages.run(
        "recommendations",
        lambda path: sinks.write_supported(recommendations, path, "paper_key"),
    )
    return recommendations


def dump_to_keyword_recommendation(
    spark: SparkSession, data_dir: str, keywords: str = defaults.KEYWORDS
) -> DataFrame:
    """Rank the dump's papers that match all keywords and return them with their original keys."""
    return run_keyword_chain(
        spark, table_path(data_dir, "dump_lines"), keywords, scratch_path(spark)
    )


def dump_to_history_recommendation(
    spark: SparkSession, data_dir: str, history: Sequence[str] = defaults.HISTORY_KEYS
) -> DataFrame:
    """Return recommended paper keys from the dump, given a reading history of paper keys."""
    return run_history_chain(
        spark, table_path(data_dir, "dump_lines"), history, scratch_path(spark)
    )
