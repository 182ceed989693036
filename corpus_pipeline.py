"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage consumes the previous stage's output, and all but the last return the columns of
``documents``. Other columns are dropped. From the second stage on, rows with a null id are dropped
and the rest are deduplicated by id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from citeloom.llm import decontamination, jaccard, language, lines, mixing
from citeloom.llm.documents import load
from citeloom.llm.queries import MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE
from citeloom.llm.words import WORD_PATTERN
from citeloom.sources.scratch import advance_state, scratch_scope
from citeloom.sources.tables import repartition_small_input

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Line dedup may remove lines from a leaked benchmark item, and each removal also breaks the adjacent shingles.
LEAK_CONTAINMENT = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or is not at least 50% in a single language.

    The model is trained on the input's ``lang`` labels. If all are null, every document containing a letter is kept.
    """
    return language.filter_by_language(
        repartition_small_input(docs.select(*COLUMNS)),
        language.fit_language_model(docs),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, and drop documents left with no words as a result."""
    deduped = lines.remove_similar_lines(docs.select(*COLUMNS))
    is_unchanged = col("n_lines_removed") == 0
    with_lengths = deduped.withColumn(
        "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
    )
    return with_lengths.filter(is_unchanged | col("text").rlike(WORD_PATTERN)).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item in ``data_dir``, or any of its 13-grams."""
    benchmark = load(spark, data_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*COLUMNS), benchmark, LEAK_CONTAINMENT
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample the training mixture, adding ``n_tokens``, ``topic`` and ``probability`` to each document."""
    annotated = mixing.with_tokens_and_topic(docs.select(*COLUMNS))
    return (
        mixing.sample_mixture(annotated, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            docs = retain(advance_state(docs, stage(spark, docs, sf_dir)))
    return docs
