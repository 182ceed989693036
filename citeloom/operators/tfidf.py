"""Term statistics, TF-IDF scores and per-paper keywords, computed from ``(paper_id, text)`` rows.

A paper may have several rows. Term frequencies are summed across them, while the corpus size and
document frequencies count each row as a document.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    length,
    lit,
    log10,
    octet_length,
    rint,
    stack,
    when,
)

from citeloom.functions.text import terms, tokens
from citeloom.operators.ordering import top_k
from citeloom.session import deal, shuffle_partitions, run_concurrently
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import repartition_small_input

Tokeniser = Callable[[str], Column]

KEYWORDS_PER_PAPER = 10

# Sentinel term used to count rows in the same aggregation as terms. Real terms are never empty.
EVERY_ROW = ""

# Vocabulary broadcast limits: maximum number of terms and maximum bytes per term.
COMMON_TERMS = 500_000
_COMMON_TERM_BYTES = 40

# Maximum number of rows of one paper to shuffle to a single task.
MAX_GATHERED_ROWS = 1_000

# Approximate bytes of input text per exploded term row.
_TEXT_BYTES_PER_TERM = 8


class CorpusSize(NamedTuple):
    """Total row count, maximum rows per paper and total text size in bytes."""

    n_rows: int
    most_rows: int
    n_bytes: int


def corpus_size(abstracts: DataFrame) -> CorpusSize:
    """Compute corpus size statistics in a single pass, without tokenising the text."""
    paper_stats = abstracts.groupBy("paper_id").agg(
        count("*").alias("n"), F.sum(octet_length("text")).alias("bytes")
    )
    return CorpusSize(
        *paper_stats.selectExpr(
            "zeroifnull(sum(n))", "zeroifnull(max(n))", "zeroifnull(sum(bytes))"
        ).first()
    )


def term_frequencies(
    abstracts: DataFrame, tokenise: Tokeniser = terms, size: CorpusSize | None = None
) -> DataFrame:
    """Count term occurrences per paper, as ``(paper_id, term, tf)``.

    Texts are partitioned by paper before tokenising, so counting terms and selecting keywords do not
    shuffle the far more numerous term rows. If any paper has too many rows for that, terms are
    pre-aggregated per partition and then shuffled by paper and term. Either way, each task gets a
    fixed amount of text. Pass ``size`` to avoid recomputing a known ``corpus_size``.
    """
    size = size or corpus_size(abstracts)
    partition_keys = ["paper_id"] if size.most_rows <= MAX_GATHERED_ROWS else []
    texts = deal(abstracts, size.n_bytes / _TEXT_BYTES_PER_TERM, *partition_keys)
    occurrences = texts.select("paper_id", explode(tokenise("text")).alias("term"))
    return occurrences.groupBy("paper_id", "term").agg(count("*").alias("tf"))


def document_frequencies(
    abstracts: DataFrame, tokenise: Tokeniser = terms
) -> DataFrame:
    """Return ``(term, df)``. Terms are deduplicated within each row, so only per-term counts are shuffled."""
    row_terms = repartition_small_input(abstracts).select(
        explode(array_distinct(tokenise("text"))).alias("term")
    )
    return row_terms.groupBy("term").agg(count("*").alias("df"))


def join_vocabulary(
    frequencies: DataFrame, vocabulary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join term rows with a materialized vocabulary that has a ``df`` column. A "left" join keeps unknown terms.

    For a large vocabulary, only the most frequent terms are broadcast. These hot join keys account
    for most rows, so only the small, evenly distributed long tail is shuffled.
    """
    n_terms, n_bytes = vocabulary.selectExpr(
        "count(*)", "zeroifnull(sum(octet_length(term)))"
    ).first()
    if n_terms <= COMMON_TERMS and n_bytes <= COMMON_TERMS * _COMMON_TERM_BYTES:
        return frequencies.join(broadcast(vocabulary), "term", how)
    short_terms = vocabulary.filter(octet_length("term") <= _COMMON_TERM_BYTES)
    common_terms = broadcast(
        short_terms.filter(
            col("df") > _df_threshold_for_rank(short_terms, COMMON_TERMS + 1)
        )
    )
    long_tail = frequencies.join(common_terms, "term", "left_anti").join(
        vocabulary.hint("merge"), "term", how
    )
    if "paper_id" in frequencies.columns:
        # Co-partition the long tail with the texts, so the common-term rows need no further shuffle.
        long_tail = long_tail.repartition(
            shuffle_partitions(long_tail.sparkSession), "paper_id"
        )
    return frequencies.join(common_terms, "term").unionByName(long_tail)


def _df_threshold_for_rank(vocabulary: DataFrame, place: int) -> int:
    """Return a document frequency that fewer than ``place`` terms exceed, using at most 64 power-of-two buckets."""
    histogram = vocabulary.groupBy(length(F.bin("df"))).agg(
        F.max("df").alias("df"), count("*").alias("n_terms")
    )
    cumulative_count = 0
    for bucket in sorted(histogram.collect(), key=lambda row: -row.df):
        cumulative_count += bucket.n_terms
        if cumulative_count >= place:
            return bucket.df
    return 0


def score_terms(
    frequencies: DataFrame, vocabulary: DataFrame, n_documents: int
) -> DataFrame:
    """Add ``df`` and ``score = tf * log10(N / df)`` to term frequencies."""
    idf = log10(lit(float(n_documents)) / col("df"))
    return join_vocabulary(frequencies, vocabulary).withColumn("score", col("tf") * idf)


def tf_idf(abstracts: DataFrame, tokenise: Tokeniser = terms) -> DataFrame:
    """Return ``(term, paper_id, tf, df, score)`` for every term of every paper."""
    size, vocabulary = run_concurrently(
        abstracts.sparkSession,
        lambda: corpus_size(abstracts),
        lambda: materialize(document_frequencies(abstracts, tokenise)),
    )
    return score_terms(
        term_frequencies(abstracts, tokenise, size), vocabulary, size.n_rows
    )


def smoothed_idf(n_documents: int) -> Column:
    """Return the smoothed inverse document frequency, ``log10((N + 1) / (df + 1))``."""
    return log10(lit(n_documents + 1.0) / (col("df") + 1))


def smoothed_tf_idf(abstracts: DataFrame) -> DataFrame:
    """Score tokens using ``smoothed_idf``, where ``df`` counts papers rather than rows."""
    size = corpus_size(abstracts)
    frequencies = materialize(term_frequencies(abstracts, tokens, size))
    vocabulary = materialize(frequencies.groupBy("term").agg(count("*").alias("df")))
    idf = smoothed_idf(size.n_rows)
    return join_vocabulary(frequencies, vocabulary).select(
        "paper_id",
        col("term").alias("token"),
        "tf",
        "df",
        idf.alias("idf"),
        (col("tf") * idf).alias("tf_idf"),
    )


def external_tf_idf(
    abstracts: DataFrame, outside_terms: DataFrame, n_external_documents: int
) -> DataFrame:
    """Score terms using the ``doc_count`` of an external corpus; unknown terms get a document frequency of 1."""
    doc_freq = greatest("doc_count", lit(1))
    term_stats = join_vocabulary(
        term_frequencies(abstracts), outside_terms.withColumn("df", doc_freq), "left"
    ).drop("df")
    return term_stats.withColumn(
        "score", col("tf") * log10(lit(float(n_external_documents)) / doc_freq)
    )


def best_terms(scores: DataFrame, k: int = KEYWORDS_PER_PAPER) -> DataFrame:
    """Return each paper's top ``k`` terms, ranked in ``rk`` by score rounded to nine decimals, then by ascending term."""
    rounded = scores.withColumn("_nanos", rint(col("score") * 1e9))
    return top_k(rounded, [desc("_nanos"), "term"], k, ["paper_id"]).drop("_nanos")


def keywords(
    abstracts: DataFrame, k: int = KEYWORDS_PER_PAPER, tokenise: Tokeniser = terms
) -> DataFrame:
    """Return ``(paper_id, rk, term, tf, df, score)`` for each paper's top ``k`` terms by TF-IDF."""
    return best_terms(tf_idf(abstracts, tokenise), k).select(
        "paper_id", "rk", "term", "tf", "df", "score"
    )


def term_counts(abstracts: DataFrame) -> DataFrame:
    """Compute ``(term, df, total_tf)`` in one pass with a single aggregation, so it also supports streaming input.

    The sentinel term ``EVERY_ROW`` holds the row count in its ``df``, and the null term holds the
    number of rows without terms in its ``total_tf``.
    """
    tokenised = abstracts.select(terms("text").alias("terms"))
    distinct_terms = array_append(array_distinct("terms"), EVERY_ROW)
    stacked = stack(lit(2), lit(True), col("terms"), lit(False), distinct_terms).alias(
        "is_occurrence", "words"
    )
    exploded = tokenised.select(stacked).select(
        "is_occurrence", explode_outer("words").alias("term")
    )
    return exploded.groupBy("term").agg(
        count_if(~col("is_occurrence")).alias("df"),
        count_if("is_occurrence").alias("total_tf"),
    )


def summarise_corpus(abstracts: DataFrame) -> DataFrame:
    """Return a single row of corpus size and vocabulary statistics."""
    is_term = col("term") != EVERY_ROW
    term_stats = term_counts(repartition_small_input(abstracts)).agg(
        F.sum(when(col("term").isNull(), col("total_tf"))).alias(
            "n_rows_without_terms"
        ),
        F.sum(when(is_term, col("total_tf"))).alias("n_occurrences"),
        count_if(is_term).alias("vocabulary"),
        count_if(is_term & (col("df") == 1)).alias("n_single_row_terms"),
    )
    row_stats = (
        abstracts.groupBy("paper_id")
        .count()
        .selectExpr("sum(count) AS n_rows", "count(*) AS n_papers")
    )
    stats = row_stats.unionByName(term_stats, allowMissingColumns=True)
    return stats.agg(
        *(coalesce(F.max(name), lit(0)).alias(name) for name in stats.columns)
    )
