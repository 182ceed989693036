"""Classify abstracts by research field using multinomial naive Bayes.

The model is a distributed table with one row per co-occurring term and field, so it scales with the
vocabulary and never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log1p, rint

from citeloom.operators import tfidf
from citeloom.operators.ordering import top_k
from citeloom.sources.scratch import materialize, tidy

# Weight of the corpus distribution in each field's smoothed term distribution. With heavy smoothing, a term
# favours a field only if it is clearly more common there, which also makes the model robust to label noise.
BACKGROUND_WEIGHT = 0.8

# Term-field pairs whose lift (in-field over corpus relative frequency) is at most this are dropped as uninformative.
_MIN_LIFT = 1.25


def train(paper_terms: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a ``(term, field, weight)`` model from distinct ``(paper_id, term)`` rows and ``(paper_id, field)`` labels.

    ``weight`` is the term's contribution to the field's log-likelihood, relative to a field in which it is unseen.
    """
    counts = materialize(
        paper_terms.join(labels, "paper_id").groupBy("term", "field").count()
    )
    field_totals = materialize(
        counts.groupBy("field").agg(F.sum("count").alias("in_field"))
    )
    total = field_totals.agg(F.sum("in_field")).first()[0] or 0
    term_totals = (
        counts.groupBy("term")
        .agg(F.sum("count").alias("in_corpus"))
        .filter("in_corpus > 1")
    )
    lift = col("count") / col("in_field") * total / col("in_corpus")
    informative = (
        counts.join(term_totals, "term")
        .join(field_totals, "field")
        .filter(lift > _MIN_LIFT)
    )
    return materialize(
        informative.select(
            "term",
            "field",
            log1p(lift * (1 - BACKGROUND_WEIGHT) / BACKGROUND_WEIGHT).alias("weight"),
        )
    )


def predict(model: DataFrame, paper_terms: DataFrame) -> DataFrame:
    """Return ``(paper_id, predicted_field)`` for papers with at least one term in the model's vocabulary."""
    scores = (
        paper_terms.join(model, "term")
        .groupBy("paper_id", "field")
        .agg(F.sum("weight").alias("score"))
    )
    rounded = scores.withColumn("score", rint(col("score") * 1e6))
    top_fields = top_k(rounded, [desc("score"), "field"], 1, ["paper_id"])
    return top_fields.selectExpr("paper_id", "field AS predicted_field")


@tidy
def classify(
    abstracts: DataFrame, labels: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    """Train on ``labels`` and add ``predicted_field`` to ``unlabelled``, falling back to the most common field."""

    def get_paper_terms(papers: DataFrame) -> DataFrame:
        return tfidf.term_frequencies(
            abstracts.join(papers, "paper_id", "left_semi")
        ).drop("tf")

    majority_class = (
        labels.groupBy("field").count().orderBy(desc("count"), "field").first()
    )
    predictions = unlabelled.join(
        predict(train(get_paper_terms(labels), labels), get_paper_terms(unlabelled)),
        "paper_id",
        "left",
    )
    return (
        predictions.fillna(majority_class.field, ["predicted_field"])
        if majority_class
        else predictions
    )
