"""Corpus sampling to target mixture weights by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated into cells, one per combination of the target columns (such as source,
language and topic). Raking rescales the cells one dimension at a time until every marginal's expected
token count meets its target. A cell's weight, capped at 1, is its documents' sampling probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.llm.arrays import parent_indices, reduce_lists, run_offsets, sort_lists
from citeloom.llm.documents import quoted_col, unique_column_name, with_struct_fields
from citeloom.llm.training import deterministic_uniform
from citeloom.llm.words import split_words, word_hashes
from citeloom.sources.scratch import advance_state, materialize

# Relative weights by value, or an exponent for the observed shares: 1 preserves them and 0 makes them uniform.
Target = Mapping[object, float] | float

# Up to this many cells are raked on the driver and broadcast. Above it, raking uses joins, with the same result.
MAX_LOCAL_CELLS = 200_000

# Keeps cell weights finite when a marginal target exceeds the available tokens.
_MAX_WEIGHT = 1e100

# Minimum keyword length. Shorter words are mostly function words and carry little topic information.
_KEYWORD_BYTES = 7


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a synthetic ``topic`` for a corpus without topic labels.

    The topic is the hash bucket of the text's most frequent long word, with ties going to the larger hash.
    It is null if there is no such word. A null text has 0 tokens. Existing columns with these names are replaced.
    """

    @arrow_udf("n_tokens bigint, topic int")
    def compute_tokens_and_topic(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        keyword_idx = np.flatnonzero(words.ends - words.starts >= _KEYWORD_BYTES)
        offsets = np.searchsorted(keyword_idx, words.bounds)
        hashes = sort_lists(
            word_hashes(
                words._replace(
                    starts=words.starts[keyword_idx], ends=words.ends[keyword_idx]
                )
            ),
            offsets,
        )
        runs = run_offsets(parent_indices(offsets), hashes)
        count_hash_keys = np.diff(runs) << 32 | (
            hashes[runs[:-1]] >> np.uint64(32)
        ).view(np.int64)
        max_keys = reduce_lists(
            np.maximum, count_hash_keys, np.searchsorted(runs, offsets)
        )
        topics = pa.array(
            (max_keys & 0xFFFFFFFF) % n_topics, pa.int32(), mask=max_keys == 0
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), topics], ["n_tokens", "topic"]
        )

    return with_struct_fields(
        docs, compute_tokens_and_topic(col("text").cast("string")), "n_tokens", "topic"
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag. Requires ``doc_id`` and ``n_tokens``.

    In expectation, the sample contains ``token_share`` of the tokens, distributed over each column as
    specified in ``targets``. Values missing from explicit weights are never sampled and are excluded
    from the total. Sampling is without replacement: a value with too few tokens is selected in full,
    and its shortfall is redistributed to the others. Raking converges when a sweep changes no probability
    by more than ``tolerance``. If targets conflict, the last column is matched most closely.

    Null is treated as its own category. Null or negative token counts are treated as 0, and a document
    with no tokens gets its cell's probability. The random draw depends only on ``doc_id`` and ``seed``,
    so duplicate rows get the same result. Existing ``probability`` and ``selected`` columns are
    replaced, and empty input gives empty output.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs targets and a share of the tokens above 0 and at most 1"
        )
    keys = {
        f"key_{i}": xxhash64(quoted_col(name).isNull(), quoted_col(name))
        for i, name in enumerate(targets)
    }
    weights = {
        f"{key}_weight": _target_weight(name, target)
        for key, (name, target) in zip(keys, targets.items())
    }
    tokens = greatest(col("n_tokens"), lit(0)).alias("tokens")
    rows = docs.select(
        tokens, *(value.alias(name) for name, value in {**keys, **weights}.items())
    )
    eligible_rows = rows.where(" AND ".join(f"{weight} > 0" for weight in weights))
    cells = materialize(
        eligible_rows.groupBy(*keys, *weights).agg(
            F.sum("tokens").cast("double").alias("tokens")
        )
    )
    n_cells, n_tokens = cells.agg(count("*"), zeroifnull(F.sum("tokens"))).first()
    cells_with_targets = cells.withColumn("weight", lit(float(token_share)))
    for key, target in zip(keys, targets.values()):
        exponent = 0.0 if isinstance(target, Mapping) else target
        cells_with_targets = cells_with_targets.join(
            _allocate_token_budget(cells, key, exponent, token_share * n_tokens), key
        )

    fits_in_memory = n_cells <= MAX_LOCAL_CELLS
    raked = (_rake_in_memory if fits_in_memory else _rake_by_joins)(
        cells_with_targets, list(keys), tolerance, max_sweeps
    )
    cell_col = unique_column_name(docs, "cell")
    probability_col = unique_column_name(docs, "chance")
    probabilities = raked.select(
        xxhash64(*keys).alias(cell_col),
        least("weight", lit(1.0)).alias(probability_col),
    )
    return (
        docs.withColumn(cell_col, xxhash64(*keys.values()))
        .join(
            broadcast(probabilities) if fits_in_memory else probabilities,
            cell_col,
            "left",
        )
        .withColumn("probability", zeroifnull(probability_col))
        .withColumn(
            "selected", deterministic_uniform("doc_id", seed=seed) < col("probability")
        )
        .drop(cell_col, probability_col)
    )


def _target_weight(column_name: str, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return lit(1.0)
    cases = (
        when(quoted_col(column_name).eqNullSafe(value), float(weight))
        for value, weight in target.items()
    )
    return coalesce(*cases, lit(0.0))


def _allocate_token_budget(
    cells: DataFrame, key: str, exponent: float, budget: float
) -> DataFrame:
    """Split ``budget`` across the values of ``key`` by target weight, capping each at its available tokens."""
    totals = cells.groupBy(key).agg(
        F.sum("tokens").alias("supply"), F.max(f"{key}_weight").alias("wish")
    )
    marginals = materialize(
        totals.withColumn(
            "wish", col("wish") * F.pow(greatest("supply", lit(1)), exponent)
        )
    )
    scale = 0.0
    while True:
        is_capped = col("supply") <= scale * col("wish")
        sums = F.sum(when(is_capped, col("supply"))), F.sum(
            when(~is_capped, col("wish"))
        )
        capped_tokens, uncapped_weight = marginals.agg(*sums).first()
        next_scale = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return marginals.select(
                key, least("supply", scale * col("wish")).alias(f"{key}_goal")
            )
        scale = next_scale


def _rake_in_memory(
    cells: DataFrame, keys: Sequence[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    cells_pdf = cells.toArrow().to_pandas().sort_values(list(keys))
    for _ in range(max_sweeps):
        prev_probabilities = cells_pdf.weight.clip(upper=1)
        for key in keys:
            expected = (
                (cells_pdf.tokens * cells_pdf.weight.clip(upper=1))
                .groupby(cells_pdf[key])
                .transform("sum")
            )
            factor = (cells_pdf[f"{key}_goal"] / expected).where(expected > 0, 1)
            cells_pdf["weight"] = (cells_pdf.weight * factor).clip(upper=_MAX_WEIGHT)
        if not (
            (cells_pdf.weight.clip(upper=1) - prev_probabilities).abs() > tolerance
        ).any():
            break
    return cells.sparkSession.createDataFrame(
        pa.Table.from_pandas(cells_pdf[[*keys, "weight"]], preserve_index=False)
    )


def _rake_by_joins(
    cells: DataFrame, keys: Sequence[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    probability = least("weight", lit(1.0))
    for _ in range(max_sweeps):
        for key in keys:
            marginals = cells.groupBy(key).agg(
                F.sum(col("tokens") * probability).alias("expected")
            )
            factor = coalesce(try_divide(f"{key}_goal", "expected"), lit(1.0))
            updates = {
                "before": probability if key == keys[0] else col("before"),
                "weight": least(col("weight") * factor, lit(_MAX_WEIGHT)),
            }
            cells = advance_state(
                cells, cells.join(marginals, key).withColumns(updates).drop("expected")
            )
        if cells.where(F.abs(probability - col("before")) > tolerance).isEmpty():
            break
    return cells
