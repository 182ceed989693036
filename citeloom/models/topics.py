"""Unsupervised topic discovery using k-means with cosine distance on IDF-weighted term vectors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    unwrap_udt,
    when,
)

from citeloom.operators import tfidf
from citeloom.operators.ordering import top_k
from citeloom.sources.scratch import advance_state, materialize

N_TOP_TERMS = 10


class Topics(NamedTuple):
    """Topic assignments and the top terms of each topic.

    ``assignments`` holds ``(paper_id, topic)`` for every paper with at least one term, and
    ``leading_terms`` holds ``(topic, rk, term, n_papers)`` for labelling the topics.
    """

    assignments: DataFrame
    leading_terms: DataFrame


def discover_topics(
    abstracts: DataFrame,
    n_topics: int,
    seed: int,
    min_rows: int = 3,
    max_row_share: float = 0.25,
    n_features: int = 1 << 15,
    max_iter: int = 15,
) -> Topics:
    """Cluster the papers into at most ``n_topics`` topics, combining all rows of each paper.

    A paper is represented by its informative terms: those in at least ``min_rows`` rows and at most
    ``max_row_share`` of all rows. If it has none, all its terms are used. Terms are hashed into
    ``n_features`` dimensions, which bounds the model size without truncating the vocabulary.
    """
    size = tfidf.corpus_size(abstracts)
    vocabulary = materialize(tfidf.document_frequencies(abstracts))
    is_informative = col("df").between(
        min_rows, max(min_rows, max_row_share * size.n_rows)
    )
    informative_terms = collect_list(when(is_informative, col("term")))
    terms = (
        when(F.size(informative_terms) > 0, informative_terms)
        .otherwise(collect_list("term"))
        .alias("terms")
    )
    paper_terms = tfidf.join_vocabulary(
        tfidf.term_frequencies(abstracts, size=size), vocabulary
    )
    papers = materialize(paper_terms.groupBy("paper_id").agg(terms))
    k_means = KMeans(
        k=n_topics,
        predictionCol="topic",
        distanceMeasure="cosine",
        maxIter=max_iter,
        seed=seed,
    )
    assigned = advance_state(papers, _cluster(papers, k_means, n_features))

    by_topic_term = assigned.select("topic", explode("terms").alias("term")).groupBy(
        "topic", "term"
    )
    term_counts = by_topic_term.agg(count("*").alias("n_papers")).join(
        vocabulary, "term"
    )
    term_score = expr("n_papers / df * n_papers")
    top_terms = top_k(term_counts, [term_score.desc(), "term"], N_TOP_TERMS, ["topic"])
    return Topics(
        assigned.select("paper_id", "topic"),
        top_terms.select("topic", "rk", "term", "n_papers"),
    )


def _cluster(papers: DataFrame, k_means: KMeans, n_features: int) -> DataFrame:
    """Assign a ``topic`` to each paper.

    A paper whose terms all occur in every paper has a zero vector. Cosine distance is undefined
    for it, so it gets topic 0.
    """
    if papers.isEmpty():
        return papers.withColumn("topic", lit(0))
    stages = [
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features),
        IDF(inputCol="counts", outputCol="features"),
    ]
    vectors = Pipeline(stages=stages).fit(papers).transform(papers)
    is_nonzero = coalesce(array_max(unwrap_udt("features")["values"]) > 0, lit(False))
    nonzero_vectors = vectors.filter(is_nonzero)
    assigned = vectors.filter(~is_nonzero).withColumn("topic", lit(0))
    if not nonzero_vectors.isEmpty():
        assigned = assigned.unionByName(
            k_means.fit(nonzero_vectors).transform(nonzero_vectors)
        )
    return assigned.select(*papers.columns, "topic")
