"""Find the papers that match all keywords of a query, for a single query or a whole search log in batch.

Keywords are split on commas and compared exactly, without trimming or case folding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
)

from citeloom.sources.scratch import materialize

# Bits set per term in the 64-bit Bloom filter signature of a paper or query.
_BITS_PER_TERM = 3


def find_matching_papers(
    postings: DataFrame, keywords: str, strict: bool = False
) -> DataFrame:
    """Return the ``paper_id`` of every paper indexed under all the keywords.

    Terms missing from the index are ignored, or give an empty result if ``strict`` is set. The result
    is also empty if no term is indexed. The term filter is pushed down to the index scan.
    """
    terms = sorted(set(keywords.split(",")))
    term_postings = (
        postings.filter(col("term").isin(terms)).select("term", "paper_id").distinct()
    )
    n_required = (
        lit(len(terms))
        if strict
        else term_postings.agg(count_distinct("term")).scalar()
    )
    return (
        term_postings.groupBy("paper_id")
        .count()
        .filter(col("count") == n_required)
        .select("paper_id")
    )


def count_postings_per_term(postings: DataFrame) -> DataFrame:
    """Return materialized ``(term, n_postings)`` counts."""
    return materialize(postings.groupBy("term").agg(count("*").alias("n_postings")))


def resolve_queries(requests: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Map each distinct non-empty ``keywords`` string with an indexed term to a canonical ``query``, materialized.

    The query is the string's distinct indexed terms, rarest first, joined by commas. Strings that differ
    only in order, duplicates or unknown terms share a query and are evaluated once.
    """
    distinct_keywords = requests.select("keywords").filter("keywords != ''").distinct()
    terms = distinct_keywords.select(
        "keywords", explode(array_distinct(split("keywords", ","))).alias("term")
    )
    rarest_first = sort_array(collect_list(struct("n_postings", "term")))["term"]
    return materialize(
        terms.join(term_counts, "term")
        .groupBy("keywords")
        .agg(
            array_join(rarest_first, ",").alias("query"),
            count("*").cast("int").alias("n_known"),
        )
    )


def _signature(term: Column) -> Column:
    positions = (
        pmod(F.hash(lit(seed), term), lit(64)) for seed in range(_BITS_PER_TERM)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _find_candidates(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Join queries to postings on ``term`` and prefilter by the signature of all ``words``, with no false negatives."""
    query_signature = aggregate(
        "words",
        lit(0).cast("bigint"),
        lambda acc, term: acc.bitwiseOR(_signature(term)),
    )
    paper_signatures = postings.groupBy("paper_id").agg(
        bit_or(_signature(col("term"))).alias("carried")
    )
    candidates = queries.withColumn("wanted", query_signature).join(
        postings.join(paper_signatures, "paper_id"), "term"
    )
    return candidates.filter("(carried & wanted) = wanted")


def match_queries(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``(query, paper_id)`` for every paper that matches all terms of a resolved query.

    Only the rarest term's postings are expanded; the other terms are looked up by ``(term, paper_id)``.
    A common term therefore adds no fan-out, however many queries contain it. Candidates are
    prefiltered by signature, so few non-matching rows are shuffled.
    """
    distinct_postings = postings.select("term", "paper_id").distinct()
    query_terms = (
        queries.select("query").distinct().withColumn("words", split("query", ","))
    )
    with_rarest_term = query_terms.withColumn("term", col("words")[0])
    lookups = _find_candidates(
        with_rarest_term.filter("size(words) > 1"), distinct_postings
    ).selectExpr(
        "query",
        "paper_id",
        "size(words) - 1 AS n_others",
        "explode(slice(words, 2, size(words))) AS term",
    )
    hit_counts = (
        lookups.join(distinct_postings, ["term", "paper_id"])
        .groupBy("query", "paper_id", "n_others")
        .count()
    )
    single_term_matches = (
        with_rarest_term.filter("size(words) = 1")
        .join(distinct_postings, "term")
        .select("query", "paper_id")
    )
    return single_term_matches.unionByName(
        hit_counts.filter("count = n_others").select("query", "paper_id")
    )


def count_matches(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the non-empty terms, indexed terms, lenient matches and strict matches of each request."""
    terms = array_remove(array_distinct(split(coalesce("keywords", lit("")), ",")), "")
    normalized_requests = requests.select(
        "request_id",
        array_join(terms, ",").alias("keywords"),
        size(terms).alias("n_words"),
    )
    queries = resolve_queries(normalized_requests, count_postings_per_term(postings))
    match_counts = (
        match_queries(queries, postings)
        .groupBy("query")
        .agg(count("*").alias("n_matches"))
    )
    query_stats = queries.join(materialize(match_counts), "query", "left")
    return (
        normalized_requests.distinct()
        .join(query_stats, "keywords", "left")
        .fillna(0, ["n_known", "n_matches"])
        .withColumn("n_strict_matches", expr("IF(n_known = n_words, n_matches, 0)"))
        .select("request_id", "n_words", "n_known", "n_matches", "n_strict_matches")
    )
