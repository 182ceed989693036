"""Approximate aggregations using fixed-size, mergeable sketches, where exact results need a much larger shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
)

from citeloom.functions.text import terms
from citeloom.operators import graph
from citeloom.sources.scratch import advance_state
from citeloom.sources.tables import repartition_small_input

UNKNOWN_FIELD = "(unknown)"

# log2 of the HyperLogLog register counts, for standard errors of 0.8% and 4.6%.
_VOCABULARY_PRECISION = 14
_REACH_PRECISION = 9

_PERCENTILE_ACCURACY = 10_000


def field_vocabulary(abstracts: DataFrame, papers: DataFrame) -> DataFrame:
    """Return each field's exact abstract count (``n_rows``) and approximate distinct term count (``vocabulary``)."""
    labelled = repartition_small_input(abstracts).join(
        papers.select("paper_id", "field"), "paper_id", "left"
    )
    field_terms = labelled.select(
        coalesce("field", lit(UNKNOWN_FIELD)).alias("field"),
        posexplode_outer(terms("text")).alias("place", "term"),
    )
    return field_terms.groupBy("field").agg(
        expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
        hll_sketch_estimate(hll_sketch_agg("term", _VOCABULARY_PRECISION)).alias(
            "vocabulary"
        ),
    )


def frequent_terms(abstracts: DataFrame, min_support: float) -> DataFrame:
    """Return ``(term, occurrences)`` for all terms with a relative frequency of at least ``min_support``.

    No term below half of ``min_support`` is returned. The frequent-items sketch is sized for an error
    below a quarter of ``min_support``, so a threshold at three quarters gives both guarantees.
    """
    threshold = 0.75 * min_support
    occurrences = repartition_small_input(abstracts).select(
        explode(terms("text")).alias("term")
    )
    sketch = occurrences.selectExpr(
        f"approx_top_k(term, {math.ceil(2 / min_support)}, {math.ceil(16 / min_support)}) AS leaders",
        "count(*) AS total",
    )
    top_terms = sketch.selectExpr("total", "inline(leaders) AS (term, occurrences)")
    return top_terms.filter(col("occurrences") >= threshold * col("total")).drop(
        "total"
    )


def citation_percentiles(papers: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate ``percentiles`` of ``citations``, with one row per non-null field and percentile."""
    values = percentile_approx(
        "citations", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    by_field = papers.filter("field IS NOT NULL").groupBy("field")
    field_stats = by_field.agg(count("*").alias("n_papers"), values.alias("values"))
    percentile_cols = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "pct", "citations"
    )
    return field_stats.select("field", "n_papers", percentile_cols).select(
        "field", "pct", "n_papers", "citations"
    )


def citation_reach(pairs: DataFrame, max_hops: int) -> DataFrame:
    """Return each cited paper's exact ``n_citers`` and estimate how many others reach it within ``max_hops``.

    ``pairs`` must form a simple graph. Each paper keeps a HyperLogLog sketch of itself and the papers
    that reach it, and merges its citers' sketches once per hop (Boldi, Rosa and Vigna, 2011).
    Exact sets would need quadratic space.
    """
    edges = repartition_small_input(pairs).union(graph.self_loops(pairs))
    cited_id = col("dst").alias("paper_id")
    n_citers = (count("*") - 1).alias("n_citers")
    sketches = edges.groupBy(cited_id).agg(
        hll_sketch_agg("src", _REACH_PRECISION).alias("ball"), n_citers
    )
    state = None
    for _ in range(max_hops - 1):
        state = advance_state(state, graph.as_endpoint(sketches, "src", ball="ball"))
        sketches = (
            edges.join(state, "src")
            .groupBy(cited_id)
            .agg(hll_union_agg("ball").alias("ball"), n_citers)
        )
    reach = greatest(hll_sketch_estimate("ball") - 1, "n_citers")
    return sketches.filter("n_citers > 0").select(
        "paper_id", "n_citers", reach.alias("reach")
    )
