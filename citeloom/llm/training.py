"""Deterministic folds and size-limited samples of labelled rows, for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    crc32,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from citeloom.operators.ordering import top_k

# Higher label cardinality is treated as an input error, such as an id in the label column.
MAX_LABELS = 500


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def deterministic_uniform(*cols: Column | str, seed: int) -> Column:
    """Hash ``cols`` and ``seed`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53


def sample_per_label(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows per non-null ``label``, taking those with the smallest uniform ``sample_key``.

    Rows are deduplicated by label and sample key. ``rk`` is the 1-based rank within the label, and
    ``n_rows`` is the label's row count before sampling.
    """
    labelled = df.filter("label IS NOT NULL").withColumn("draw", sample_key)
    label_counts = (
        labelled.groupBy("label")
        .agg(count("*"), approx_count_distinct("draw"))
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    n_rows, n_distinct = (
        coalesce(
            *(when(col("label") == row.label, row[i]) for row in label_counts), lit(0)
        )
        for i in (1, 2)
    )
    # Prefilter to keep nearly all rows out of the shuffle, with a negligible chance of dropping one the sample needs.
    candidates = labelled.filter(
        col("draw") * n_distinct < 2 * limit + 100
    ).dropDuplicates(["label", "draw"])
    return (
        top_k(candidates, ["draw"], limit, ["label"])
        .drop("draw")
        .withColumn("n_rows", n_rows)
    )
