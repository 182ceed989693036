"""Learn the relevance of displayed list entries from manual relevance labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    lower,
    split,
    trim,
)

from citeloom.models.logistic import fit_probability
from citeloom.operators.crawls import with_citations
from citeloom.operators.ordering import max_group_size, number_within
from citeloom.sources.scratch import materialize

_ENTRY_KEYS = ["list_id", "rk"]

_FEATURES = {
    "place": "ln(greatest(rk, 1))",
    "cited": "ln(1D + greatest(citations, 0))",
    "recency": "IF(pub_year BETWEEN 1900 AND 2100, (pub_year - 2000) / 10, 0)",
    "is_keyword_list": "IF(keywords IS NULL, 0, 1)",
    "words_matched": "coalesce(n_matched / array_size(words), 0)",
    "field_named": "IF(arrays_overlap(words, split(lower(field), ' ')), 1, 0)",
    "field_affinity": "coalesce(affinity, 0)",
    "field_unknown": "IF(field IS NULL, 1, 0)",
}


def featurize_entries(
    impressions: DataFrame,
    papers: DataFrame,
    postings: DataFrame,
    histories: DataFrame,
    citation_counts: DataFrame,
) -> DataFrame:
    """Return the distinct entries with features for position, citations, recency, and query or reader match."""
    words = array_distinct(split(lower(trim("keywords")), r"\s*,\s*"))
    entries = impressions.distinct().withColumn("words", words)
    paper_terms = materialize(
        postings.select(lower("term").alias("term"), "paper_id").distinct()
    )
    query_terms = entries.select(
        *_ENTRY_KEYS, "paper_id", explode("words").alias("term")
    )
    matched_terms = query_terms.join(paper_terms, ["term", "paper_id"], "left_semi")
    match_counts = matched_terms.groupBy(*_ENTRY_KEYS).agg(
        count("*").alias("n_matched")
    )

    field_counts = (
        histories.join(papers, "paper_id")
        .filter("field IS NOT NULL")
        .groupBy("reader_id", "field")
        .count()
    )
    reader_totals = field_counts.groupBy("reader_id").agg(F.sum("count").alias("total"))
    affinity = F.expr("count / total AS affinity")
    affinities = field_counts.join(reader_totals, "reader_id").select(
        "reader_id", "field", affinity
    )
    return materialize(
        with_citations(entries.join(papers, "paper_id", "left"), citation_counts)
        .join(materialize(affinities), ["reader_id", "field"], "left")
        .join(match_counts, _ENTRY_KEYS, "left")
        .selectExpr(
            *_ENTRY_KEYS,
            "paper_id",
            "relevant",
            *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
        )
    )


def rerank(entries: DataFrame, is_held_out: Column) -> DataFrame:
    """Return the held-out ``entries`` with ``probability`` and ``new_rk``, training on the other labelled entries."""
    train_df = entries.filter(~is_held_out & col("relevant").isNotNull())
    probability = fit_probability(train_df, list(_FEATURES), "relevant")
    scored = entries.filter(is_held_out).select(
        *_ENTRY_KEYS, "paper_id", "relevant", probability.alias("probability")
    )
    max_list_length = max_group_size(scored, ["list_id"])
    reranked = number_within(
        scored, ["list_id"], [desc("probability"), "rk"], "new_rk", max_list_length
    )
    return reranked.select(*scored.columns, col("new_rk").cast("int"))
