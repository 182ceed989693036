"""Queries that run the corpus operators on the full tables in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from citeloom.llm import (
    chat,
    decontamination,
    embeddings,
    jaccard,
    language,
    lines,
    mixing,
    quality,
    substrings,
)
from citeloom.llm.documents import load
from citeloom.llm.training import in_fold
from citeloom.llm.words import word_array
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import repartition_small_input

# Exponents for the observed token shares. They flatten the source distribution most and the topic distribution least.
MIXTURE_TARGETS = {"topic": 0.8, "lang": 0.7, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.6

GOOD_FROM_SCORE = 0.3


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a mixture of sources, languages and topics."""
    docs = mixing.with_tokens_and_topic(
        repartition_small_input(
            load(spark, data_dir, "documents", "doc_id", "text", "source", "lang")
        )
    )
    return mixing.sample_mixture(
        materialize(docs.drop("text")), MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, and return word counts and a hash of the remaining words."""
    cleaned = substrings.remove_repeated_windows(
        load(spark, data_dir, "documents", "doc_id", "text")
    )
    remaining_text = concat_ws(" ", word_array("text"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return jaccard.find_near_duplicate_groups(
        load(spark, data_dir, "documents", "doc_id", "text")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, group and keep flag, using a cosine similarity threshold of 0.93 within its label."""
    return embeddings.find_near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the count, ids and maximum containment of matched benchmark items."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    matches_by_doc = decontamination.find_contamination(
        repartition_small_input(docs), load(spark, data_dir, "benchmark")
    ).groupBy("doc_id")
    summaries = matches_by_doc.agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        array_join(sort_array(collect_list("item_id")), ",").alias("items"),
    )
    defaults = {"n_items": 0, "containment": 0, "items": ""}
    report = docs.select("doc_id").join(summaries, "doc_id", "left").fillna(defaults)
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment", "items"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near duplicates of earlier lines removed, and the number of lines removed."""
    return lines.remove_similar_lines(
        load(spark, data_dir, "documents", "doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = load(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(repartition_small_input(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A fifth of the labels are held out from training."""
    docs = load(spark, data_dir, "documents", "doc_id", "text")
    held_out = in_fold(5, 0)
    model = quality.fit_quality_model(
        docs, load(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return quality.score_quality(repartition_small_input(docs), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations into windows, then hash the turns and loss text parsed back from those windows.

    Unsplit conversations are hashed in the partition that formatted them. Only conversations split
    into sections have their text shuffled again.
    """
    text_cols = ("listed", "loss")
    count_cols = ("n_turns", "loss_chars", "formatted_chars", "n_windows")

    def merge_segments(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
        texts = sort_array(collect_list(struct(order_col, *text_cols)))
        return df.groupBy(*keys).agg(
            *(array_join(texts[name], "").alias(name) for name in text_cols),
            *(F.sum(name).alias(name) for name in count_cols),
        )

    def hash_text_columns(df: DataFrame, condition: Column) -> DataFrame:
        return df.withColumns(
            {
                name: when(condition, sha2(name, 256)).otherwise(col(name))
                for name in text_cols
            }
        )

    windows = chat.format_windows(turns).withColumns(
        {"turns": chat.parse_new_turns(), "loss": chat.extract_loss_text()}
    )
    derived_columns = {
        "listed": expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
        ),
        "n_turns": size("turns"),
        "loss_chars": length("loss"),
        "formatted_chars": length("text"),
        "n_windows": lit(1),
        "is_whole": col("section").isNull(),
    }
    sections = merge_segments(
        windows.withColumns(derived_columns),
        ["conv_id", "is_whole", "section"],
        "first_token",
    )
    conversations = merge_segments(
        hash_text_columns(sections, col("is_whole")), ["conv_id", "is_whole"], "section"
    )
    hashed = hash_text_columns(conversations, ~col("is_whole")).withColumnsRenamed(
        {"listed": "turns_sha256", "loss": "loss_sha256"}
    )
    return hashed.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
        "n_windows",
    )
