"""Logistic regression over named feature columns, returned as a plain Spark expression."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit, rint

from citeloom.sources.scratch import materialize


def fit_probability(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit on non-null numeric ``feature_cols`` and return the probability that the boolean ``label_col`` is true.

    Features are rounded to one decimal and identical examples are aggregated first, so the optimiser
    iterates over a weighted table that barely grows with the data. With fewer than two classes,
    no model can be fitted and the result is a constant.
    """
    rounded_features = (
        (rint(col(feature) * 10) / 10).alias(feature) for feature in feature_cols
    )
    weighted_examples = materialize(
        examples.groupBy(*rounded_features, label_col).count()
    )
    class_counts = Counter(
        dict(weighted_examples.groupBy(label_col).sum("count").collect())
    )
    if len(class_counts) < 2:
        return lit((class_counts[True] + 1) / (class_counts.total() + 2))
    vector = array_to_vector(array(*feature_cols))
    training = weighted_examples.select(
        vector.alias("features"), col(label_col).cast("double").alias("label"), "count"
    )
    model = LogisticRegression(
        maxIter=25, regParam=1e-4, tol=1e-4, weightCol="count"
    ).fit(training)
    terms = (
        col(feature) * float(weight)
        for feature, weight in zip(feature_cols, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def concordance(
    scored: DataFrame, probability_col: str, label_col: str
) -> float | None:
    """Compute ROC AUC: the fraction of (positive, negative) pairs where the positive scores higher, counting ties as half.

    Probabilities are rounded to four decimals, which bounds the size of the underlying histogram.
    """
    histogram = scored.groupBy(rint(col(probability_col) * 1e4)).agg(
        count_if(label_col), count_if(~col(label_col))
    )
    concordant_pairs = positives = negatives = 0
    for _, n_true, n_false in sorted(histogram.collect()):
        concordant_pairs += n_true * (negatives + n_false / 2)
        positives = positives + n_true
        negatives = negatives + n_false
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
