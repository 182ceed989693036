"""Query expansion: suggest related terms for keyword requests that match few papers.

Each term is represented by a context vector over the keywords of the papers it occurs in, weighted
by how much more often they co-occur than expected by chance. Terms with similar vectors are
considered related, even if they never appear in the same abstract.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log,
    pmod,
    size,
    split,
    sqrt,
    translate,
    xxhash64,
)

from citeloom.functions.text import terms
from citeloom.operators import matching, tfidf
from citeloom.operators.similarity import find_nearest_neighbours
from citeloom.session import run_concurrently, session_for_row_count
from citeloom.sources.scratch import materialize, rebind_to_session, tidy

# Co-occurrences of the same term pair aggregate into one row, so a task takes this many per row of its budget.
_MEETINGS_PER_ROW = 3

# A context with more co-occurrences than this is split across tasks, each counting a slice of the terms.
_SLICE_MEETINGS = 20_000_000


def _build_context_vectors(
    paper_terms: DataFrame, keywords: DataFrame, width: int
) -> DataFrame:
    """Hash all contexts of each term into ``width`` features and return ``(id, feature, weight)``.

    A context's weight is the square root of its count times its positive pointwise mutual information. A paper's
    terms are shuffled to each of its contexts as one string, then counted and aggregated within the partition.
    """
    spark = paper_terms.sparkSession
    term_lists = paper_terms.groupBy("paper_id").agg(
        collect_list("term").alias("terms")
    )
    contexts = keywords.groupBy("paper_id").agg(collect_list("term").alias("contexts"))
    papers = materialize(term_lists.join(contexts, "paper_id"))

    def count_cooccurrences(term_col: str, other_col: str) -> DataFrame:
        exploded = papers.select(term_col, size(other_col).alias("n")).select(
            explode(term_col).alias("term"), "n"
        )
        return materialize(exploded.groupBy("term").agg(F.sum("n").alias("df")))

    term_totals, context_totals = run_concurrently(
        spark,
        lambda: count_cooccurrences("terms", "contexts"),
        lambda: count_cooccurrences("contexts", "terms"),
    )
    total, max_per_context = (
        value or 1 for value in context_totals.agg(F.sum("df"), F.max("df")).first()
    )
    n_slices = math.ceil(max_per_context / _SLICE_MEETINGS)
    slice_text_expr = f"array_join(filter(terms, term -> pmod(xxhash64(term), {n_slices}) = slice), ' ') AS text"
    context_texts = (
        rebind_to_session(
            papers, session_for_row_count(spark, total / _MEETINGS_PER_ROW)
        )
        .withColumn("slice", expr(f"explode(sequence(0, {n_slices - 1}))"))
        .selectExpr("contexts", "slice", slice_text_expr)
        .select("slice", "text", explode("contexts").alias("context"))
        .withColumn("feature", pmod(xxhash64("context"), lit(width)))
    )
    pair_counts = (
        tfidf.join_vocabulary(
            context_texts.withColumnRenamed("context", "term"), context_totals
        )
        .repartition("feature", "slice")
        .selectExpr("feature", "slice", "term AS context", "df AS of_context", "text")
        .withColumn("term", explode(split("text", " ")))
        .filter("term != '' AND term != context")
        .groupBy("feature", "slice", "context", "of_context", "term")
        .count()
    )
    weight = sqrt("count") * log(col("count") / col("df") * total / col("of_context"))
    grouped = (
        tfidf.join_vocabulary(pair_counts, term_totals)
        .filter(weight > 0)
        .groupBy("feature", "slice", "term")
    )
    return grouped.agg(F.sum(weight).alias("weight")).selectExpr(
        "term AS id", "feature", "weight"
    )


@tidy
def widen_requests(
    abstracts: DataFrame,
    requests: DataFrame,
    k: int,
    enough: int,
    width: int = 4096,
    quality: float = 0.7,
) -> DataFrame:
    """Suggest related terms for each distinct ``keywords`` query that matches fewer than ``enough`` papers' keywords.

    Returns one row per query ``word`` and related term, up to ``k`` per word. Only terms that are a
    keyword of at least two papers are suggested; ``n_papers`` is the number of papers each one matches.
    Query and candidate terms share one vector space of ``width`` features, and the search achieves
    at least a ``quality`` fraction of the similarity of the exact nearest neighbours.
    """
    all_keywords = materialize(tfidf.keywords(abstracts).select("paper_id", "term"))
    posting_counts = matching.count_postings_per_term(all_keywords).filter(
        "n_postings > 1"
    )
    keywords = all_keywords.join(posting_counts, "term", "left_semi").select(
        "paper_id", "term"
    )

    queries = requests.select("keywords").filter("keywords != ''").distinct()
    tokenized = queries.withColumn(
        "words", array_distinct(terms(translate("keywords", ",", " ")))
    )
    normalized_requests = tokenized.selectExpr(
        "keywords AS request_id", "array_join(words, ',') AS keywords"
    )
    match_counts = matching.count_matches(normalized_requests, keywords)
    strict_counts = match_counts.selectExpr(
        "request_id AS keywords", "n_strict_matches AS n_matches"
    )
    low_match_queries = tokenized.join(
        strict_counts.filter(col("n_matches") < enough), "keywords"
    )
    words = materialize(
        low_match_queries.select(
            "keywords", "n_matches", explode("words").alias("word")
        )
    )

    query_terms = materialize(words.selectExpr("word AS term").distinct())
    paper_terms = tfidf.term_frequencies(abstracts).join(
        query_terms.union(posting_counts.select("term")), "term", "left_semi"
    )
    vectors = _build_context_vectors(paper_terms, keywords, width)
    neighbours = find_nearest_neighbours(
        vectors,
        k,
        quality,
        of=query_terms.toDF("id"),
        among=posting_counts.selectExpr("term AS id"),
    )
    related = neighbours.toDF("word", "rk", "term", "similarity").join(
        posting_counts, "term"
    )
    return words.join(related, "word").selectExpr(
        "keywords",
        "n_matches",
        "word",
        "rk",
        "term AS related_term",
        "similarity",
        "n_postings AS n_papers",
    )
