"""Inverted index from keywords to papers, represented as one ``(term, paper_id)`` row per posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_and,
    bool_or,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

from citeloom.functions.text import terms
from citeloom.operators import tfidf
from citeloom.operators.ordering import top_k
from citeloom.session import with_scaled_partitions
from citeloom.sources.scratch import materialize

# One task sorts at most 2 ** 20 ids of a term.
ID_RANGE_BITS = 20


def drop_singleton_terms(postings: DataFrame) -> DataFrame:
    """Drop terms with a single posting, since they do not link any papers."""
    postings = materialize(postings)
    shared_terms = materialize(
        postings.groupBy("term").count().filter("count > 1").select("term")
    )
    return postings.join(shared_terms, "term", "left_semi")


def build_postings(
    abstracts: DataFrame, k: int = tfidf.KEYWORDS_PER_PAPER
) -> DataFrame:
    """Build postings from each paper's top ``k`` keywords, keeping only those shared with another paper."""
    return drop_singleton_terms(tfidf.keywords(abstracts, k).select("term", "paper_id"))


def sort_by_term(postings: DataFrame) -> DataFrame:
    """Sort postings for storage, so that a keyword filter can skip most of the table."""
    return postings.orderBy("term", "paper_id")


def build_posting_lists(postings: DataFrame) -> DataFrame:
    """Aggregate distinct postings into one row per term, with ``n_papers`` and ascending ``paper_ids``.

    Each list is bucketed by id range and sorted in parallel. The final aggregation only concatenates the buckets in order.
    """
    id_range = shiftright("paper_id", ID_RANGE_BITS)
    buckets = (
        with_scaled_partitions(postings)
        .groupBy("term", id_range)
        .agg(sort_array(collect_list("paper_id")).alias("ids"))
    )
    posting_lists = buckets.groupBy("term").agg(
        flatten(sort_array(collect_list("ids"))).alias("paper_ids")
    )
    return posting_lists.select(
        "term", size("paper_ids").cast("bigint").alias("n_papers"), "paper_ids"
    )


def popular_keywords(keywords: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` keywords by paper count. A high ``mean_tf`` suggests the term reflects writing style."""
    term_stats = keywords.groupBy("term").agg(
        count("*").alias("n_papers"),
        F.max("df").alias("df"),
        avg("tf").alias("mean_tf"),
    )
    return top_k(term_stats, [desc("n_papers"), "term"], k).select(
        "rk", "term", "n_papers", "df", "mean_tf"
    )


def with_author_terms(keywords: DataFrame, papers: DataFrame) -> DataFrame:
    """Merge extracted keywords and ``author_keywords`` into postings, recording the ``origin`` of each."""
    extracted_postings = keywords.select(
        "term", "paper_id", lit(False).alias("by_author")
    )
    author_postings = papers.select(
        explode(terms(array_join("author_keywords", " "))).alias("term"),
        "paper_id",
        lit(True).alias("by_author"),
    )
    origin = (
        when(bool_and("by_author"), "author")
        .when(bool_or("by_author"), "both")
        .otherwise("abstract")
    )
    return drop_singleton_terms(
        extracted_postings.unionByName(author_postings)
        .groupBy("term", "paper_id")
        .agg(origin.alias("origin"))
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the postings present in only one of two indexes, with ``change`` set to 'added' or 'removed'."""
    signed = new.withColumn("sign", lit(1)).unionByName(old.withColumn("sign", lit(-1)))
    net_changes = (
        signed.groupBy("term", "paper_id")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
    return net_changes.selectExpr(
        "term", "paper_id", "IF(sign > 0, 'added', 'removed') AS change"
    )
