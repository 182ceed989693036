"""Plans that evaluate recommendations against crawled citation counts, manual relevance labels and held-out reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    struct,
    try_divide,
)

from citeloom.functions.times import parse_iso_timestamp
from citeloom.operators import by_history, by_keywords, evaluation, graph, sampling
from citeloom.operators.crawls import with_citations
from citeloom.operators.ordering import top_papers
from citeloom.plans import defaults
from citeloom.plans.history import reader_recommendations
from citeloom.plans.keywords import request_recommendations
from citeloom.plans.loaders import (
    load_citations,
    load_counted_edges,
    load_counts,
    load_edges,
    load_histories,
    load_reads,
    load_texts,
)
from citeloom.sources import sinks
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import load_table


def keyword_experiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each logged request's recommendations against crawled citation counts, and report the mean metrics."""
    recommendations = request_recommendations(spark, data_dir)
    titles = load_table(spark, data_dir, "papers", "paper_id", "title").toDF(
        "top_paper_id", "top_title"
    )
    request_scores = evaluation.score_top_lists(
        recommendations, load_counts(spark, data_dir), "request_id"
    )
    scores = materialize(request_scores.join(titles, "top_paper_id", "left"))
    summary = scores.selectExpr(
        "count(*) AS n_requests",
        "avg(inversions) AS mean_inversions",
        "avg(rank_distance) AS mean_rank_distance",
    )
    sinks.write_supported_papers(spark, output, summary.first().asDict())
    return scores.select(
        "request_id",
        "n_papers",
        "inversions",
        "rank_distance",
        "top_title",
        "top_citations",
    )


def history_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reader's recommendations against crawled citation counts, and add their history's mean count."""
    citation_counts = load_counts(spark, data_dir)
    scores = evaluation.score_top_lists(
        reader_recommendations(spark, data_dir), citation_counts, "reader_id"
    )
    histories = with_citations(load_histories(spark, data_dir), citation_counts)
    history_stats = histories.groupBy("reader_id").agg(
        avg("citations").alias("mean_history_citations")
    )
    return scores.drop("top_paper_id").join(history_stats, "reader_id")


def _load_shown_lists(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(
        spark, data_dir, "shown_lists", "list_id", "rk", "paper_id", *columns
    )


def list_citation_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shown list entry with its original position and its position by crawled citation count."""
    return evaluation.rerank_lists(
        _load_shown_lists(spark, data_dir), load_counts(spark, data_dir)
    ).select(
        "list_id",
        col("list_position").cast("int"),
        "paper_id",
        "citations",
        col("citation_position").cast("int"),
    )


def list_rank_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inversion count and rank distance of each shown list, regardless of its length."""
    scores = evaluation.score_lists(
        _load_shown_lists(spark, data_dir), load_counts(spark, data_dir)
    )
    return scores.select(
        "list_id",
        col("n_papers").cast("int"),
        "inversions",
        "rank_distance",
        "top_citations",
    )


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare keyword and history recommendations by mean ranking metrics and manual relevance labels."""
    shown_lists = _load_shown_lists(spark, data_dir, "keywords", "relevant")
    scores = evaluation.score_lists(
        shown_lists.withColumn("has_keywords", col("keywords").isNotNull()).drop(
            "keywords"
        ),
        load_counts(spark, data_dir),
        expr(
            "IF(bool_or(list_position = 1 AND has_keywords), 'keyword', 'history') AS list_kind"
        ),
        count_if("relevant").alias("n_relevant"),
        count("relevant").alias("n_judged"),
    )
    return scores.groupBy("list_kind").agg(
        count("*").alias("n_lists"),
        *(
            avg(metric).alias(f"mean_{metric}")
            for metric in ("inversions", "rank_distance", "top_citations")
        ),
        try_divide(F.sum("n_relevant"), F.sum("n_judged")).alias("relevant_share"),
    )


def whole_ranking_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rank agreement between citation graph in-degree and crawled citation counts across all papers."""
    in_degrees = graph.citer_counts(graph.simple_edges(load_citations(spark, data_dir)))
    papers = (
        load_table(spark, data_dir, "papers", "paper_id")
        .join(in_degrees, "paper_id", "left")
        .fillna(0, ["n_citers"])
    )
    papers_with_citations = with_citations(papers, load_counts(spark, data_dir))
    return evaluation.score_ranking(
        papers_with_citations, [desc("n_citers"), "paper_id"]
    )


def history_holdout_accuracy(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.CUTOFF
) -> DataFrame:
    """Compute per-reader precision, recall and F-measure for recommendations based on reads before ``cutoff``."""
    edges = load_counted_edges(spark, data_dir)
    return evaluation.holdout_accuracy(
        edges, load_reads(spark, data_dir), parse_iso_timestamp(cutoff)
    )


def recommendation_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recommendations and missing abstracts by publication year, to check for bias toward older papers."""
    papers = load_table(spark, data_dir, "papers", "paper_id", "pub_year")
    return evaluation.summarize_by_publication_year(
        papers, load_texts(spark, data_dir), reader_recommendations(spark, data_dir)
    )


def sample_keywords(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = defaults.SEED
) -> DataFrame:
    """Return a reproducible random sample of index terms as test queries for the keyword recommender."""
    return sampling.sample_terms(
        load_table(spark, data_dir, "term_postings"), size, seed
    )


def sample_histories(
    spark: SparkSession,
    data_dir: str,
    per_field: int = 5,
    length: int = 8,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Generate reproducible random reading histories per field as test inputs for the history recommender."""
    return sampling.sample_field_histories(
        load_table(spark, data_dir, "papers", "paper_id", "field"),
        per_field,
        length,
        seed,
    )


def sampled_keyword_experiment(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = defaults.SEED
) -> DataFrame:
    """Evaluate the keyword recommender on randomly sampled terms, without requiring a search log."""
    postings = load_table(spark, data_dir, "term_postings")
    sampled_postings = postings.join(
        materialize(sampling.sample_terms(postings, size, seed)), "term", "left_semi"
    ).distinct()
    ranks = by_keywords.rank_groups(
        load_edges(spark, data_dir), sampled_postings, "term"
    )
    recommendations = top_papers(ranks, "rank", by_keywords.LIST_LENGTH, ["term"])
    return evaluation.score_top_lists(
        recommendations, load_counts(spark, data_dir), "term"
    )


def sampled_history_experiment(
    spark: SparkSession,
    data_dir: str,
    per_field: int = 5,
    length: int = 8,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Evaluate the history recommender on randomly sampled histories per field, without requiring a reading log."""
    samples = sample_histories(spark, data_dir, per_field, length, seed)
    histories = materialize(
        samples.select(struct("field", "history_no").alias("reader_id"), "paper_id")
    )
    recommendations = by_history.recommend_to_readers(
        load_counted_edges(spark, data_dir), histories, by_history.LIST_LENGTH
    )
    scores = evaluation.score_top_lists(
        recommendations, load_counts(spark, data_dir), "reader_id"
    )
    return scores.select("reader_id.*", *scores.columns[1:])
