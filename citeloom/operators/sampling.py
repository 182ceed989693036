"""Reproducible sampling of test inputs. Rows are selected by a seeded hash of their key, regardless of row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_distinct, explode, lit, md5, sequence

from citeloom.operators.ordering import top_k


def _sampling_hash(seed: int, *key_cols: str) -> Column:
    return md5(concat_ws(":", lit(seed), *key_cols))


def sample_terms(postings: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` distinct terms uniformly and return each with its ``n_papers``."""
    sampled = (
        postings.select("term")
        .distinct()
        .withColumn("lot", _sampling_hash(seed, "term"))
        .orderBy("lot", "term")
        .limit(size)
    )
    sampled_postings = postings.join(sampled, "term", "left_semi")
    return sampled_postings.groupBy("term").agg(
        count_distinct("paper_id").alias("n_papers")
    )


def sample_field_histories(
    papers: DataFrame, histories_per_field: int, history_length: int, seed: int
) -> DataFrame:
    """Sample independent histories of distinct papers within each field, as ``(field, history_no, paper_id)``."""
    history_no = explode(sequence(lit(1), lit(histories_per_field))).alias("history_no")
    candidates = papers.filter("field IS NOT NULL").select(
        "field", history_no, "paper_id"
    )
    hashed = candidates.withColumn(
        "lot", _sampling_hash(seed, "history_no", "paper_id")
    )
    return top_k(
        hashed, ["lot", "paper_id"], history_length, ["field", "history_no"]
    ).select(*candidates.columns)
