"""Train models and evaluate them on held-out data. Reports are written to ``output`` when it is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from citeloom.functions.times import parse_iso_timestamp
from citeloom.models import (
    fields,
    links,
    logistic,
    related_terms,
    relevance,
    taste,
    topics,
)
from citeloom.operators.by_history import reader_histories
from citeloom.operators.by_keywords import LIST_LENGTH
from citeloom.plans import defaults
from citeloom.plans.corpus import paper_keywords
from citeloom.plans.loaders import (
    load_counts,
    load_histories,
    load_pairs,
    load_reads,
    load_texts,
)
from citeloom.sources import sinks
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.tables import load_table


def _is_holdout(n: int, *ids: str) -> Column:
    """Return the holdout split predicate, which is true when the sum of the ids is divisible by ``n``."""
    return sum(pmod(column, lit(n)) for column in ids) % n == 0


def field_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a research field classifier on abstracts, and classify unlabelled papers and a 20% holdout set."""
    abstracts = load_texts(spark, data_dir).filter("text IS NOT NULL")
    paper_fields = load_table(spark, data_dir, "papers", "paper_id", "field")
    papers = materialize(
        paper_fields.join(abstracts.select("paper_id").distinct(), "paper_id")
    )
    is_training = col("field").isNotNull() & ~_is_holdout(5, "paper_id")
    predictions = materialize(
        fields.classify(
            abstracts, papers.filter(is_training), papers.filter(~is_training)
        )
    )
    metrics = predictions.selectExpr(
        "count(field) AS n_held_out", "avg(int(field = predicted_field)) AS accuracy"
    )
    sinks.write_supported_papers(spark, output, metrics.first().asDict())
    return predictions


def abstract_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = 16,
    seed: int = defaults.SEED,
    min_rows: int = 3,
    max_row_share: float = 0.25,
    output: str | None = None,
) -> DataFrame:
    """Assign each paper a topic learned from abstracts alone, and write each topic's top terms to ``leading_terms/``.

    Terms that occur in fewer than ``min_rows`` rows, or in more than ``max_row_share`` of all rows,
    are used only for papers with no other terms.
    """
    topic_result = topics.discover_topics(
        load_texts(spark, data_dir), n_topics, seed, min_rows, max_row_share
    )
    sinks.write_table(
        topic_result.leading_terms, f"{output or scratch_path(spark)}/leading_terms"
    )
    return topic_result.assignments


def citation_prediction(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seed: int = defaults.SEED,
    leaders: Sequence[int] = links.DEFAULT_LEADERS,
    output: str | None = None,
) -> DataFrame:
    """Predict missing references with 10% of the edges held out, and report recall on those edges.

    Candidates include all two-hop references and the most cited papers. The first two values of ``leaders``
    limit the most cited papers overall and in the paper's own field. The third limits the candidates that
    a paper with thousands of references contributes during training.
    """
    pairs = load_pairs(spark, data_dir)
    is_holdout = _is_holdout(10, "src", "dst")
    papers = load_table(spark, data_dir, "papers", "paper_id", "field", "pub_year")
    keywords = paper_keywords(spark, data_dir)
    train_edges = pairs.filter(~is_holdout)
    predictions = links.suggest_references(
        train_edges, papers, keywords, k, seed, links.CandidateLimits(*leaders)
    )
    holdout_edges = pairs.filter(is_holdout).join(predictions, ["src", "dst"], "left")
    metrics = holdout_edges.selectExpr(
        "count(*) AS n_hidden", "try_divide(count(rk), count(*)) AS share_recovered"
    )
    sinks.write_supported_papers(spark, output, metrics.first().asDict())
    return predictions


def relevance_reranker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rerank a 20% holdout of the shown lists with a model trained on the other lists' relevance judgements."""
    features = relevance.featurize_entries(
        load_table(spark, data_dir, "shown_lists"),
        load_table(spark, data_dir, "papers", "paper_id", "field", "pub_year"),
        load_table(spark, data_dir, "term_postings"),
        load_histories(spark, data_dir),
        load_counts(spark, data_dir),
    )
    reranked = relevance.rerank(features, _is_holdout(5, "list_id"))
    sinks.write_supported_papers(
        spark,
        output,
        {"concordance": logistic.concordance(reranked, "probability", "relevant")},
    )
    return reranked


def reader_taste_model(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    cutoff: str = defaults.CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Recommend papers from all reading histories before ``cutoff``, and report hits against later reads."""
    reads = load_reads(spark, data_dir)
    before_cutoff = col("read_at") < parse_iso_timestamp(cutoff)
    recommendations = materialize(
        taste.recommend(materialize(reader_histories(reads.filter(before_cutoff))), k)
    )
    hits = recommendations.join(
        reader_histories(reads.filter(~before_cutoff)), ["reader_id", "paper_id"]
    )
    sinks.write_supported_papers(
        spark, output, {"n_recommended": recommendations.count(), "hits": hits.count()}
    )
    return recommendations


def related_keywords(
    spark: SparkSession, data_dir: str, k: int = 5, enough: int = LIST_LENGTH
) -> DataFrame:
    """Suggest similar terms for each keyword of the requests that match fewer than ``enough`` papers."""
    requests = load_table(spark, data_dir, "keyword_requests", "keywords")
    return related_terms.widen_requests(
        load_texts(spark, data_dir), requests, k, enough
    )
