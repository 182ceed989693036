"""Cosine similarity between sparse vectors, using shared features to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    log10,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from citeloom.functions.text import terms
from citeloom.operators import tfidf
from citeloom.operators.ordering import top_k, top_papers
from citeloom.session import run_concurrently, session_for_row_count
from citeloom.sources.scratch import materialize, release, rebind_to_session
from citeloom.sources.tables import repartition_small_input

# A "line" is one MinHash sort order of all vectors. The neighbour search compares vectors within blocks of each order.
FIRST_LINES = 4
FURTHER_LINES = 8
BLOCK_VECTORS = 128
_WINNERS = 4

# Number of vector entries that use about as much memory as one narrow row.
_ENTRIES_PER_ROW = 4

# Validation sample size, and the margin (three standard errors) by which its quality must exceed the target.
PANEL_SIZE = 225
_PANEL_MARGIN = 0.1


def recommend_similar_to_history(
    abstracts: DataFrame, history: Sequence[int], k: int
) -> DataFrame:
    """Return ``(rk, paper_id, similarity)`` for the unread papers closest to the history's summed TF-IDF vectors.

    Profile weights are stored as a vocabulary column, so one pass computes both dot products and norms.
    """
    is_read = col("paper_id").isin(list(history))
    read_terms = (
        abstracts.filter(is_read)
        .select(explode(terms("text")).alias("term"))
        .groupBy("term")
        .count()
    )
    n_documents = abstracts.count()
    profile_weight = col("count") * log10(lit(float(n_documents)) / col("df"))
    term_stats = tfidf.document_frequencies(abstracts).join(read_terms, "term", "left")
    vocabulary = materialize(
        term_stats.select("term", "df", profile_weight.alias("profile"))
    )
    profile_norm = (
        vocabulary.selectExpr("sqrt(sum(profile * profile))").first()[0] or 0.0
    )

    weights = tfidf.score_terms(
        tfidf.term_frequencies(abstracts.filter(~is_read)), vocabulary, n_documents
    )
    cosine = try_divide(
        expr("sum(score * profile)"), expr("sqrt(sum(score * score))") * profile_norm
    )
    candidates = (
        weights.groupBy("paper_id")
        .agg(cosine.alias("similarity"))
        .filter("similarity > 0")
    )
    return top_papers(candidates, "similarity", k).select(
        "rk", "paper_id", "similarity"
    )


def _normalize_vectors(
    entries: DataFrame, of: DataFrame | None, among: DataFrame | None
) -> DataFrame:
    """Materialize L2-normalized vectors as ``(id, features, weights, seeks, is_offered)``, keeping positive weights."""
    entry = struct(xxhash64("feature").alias("feature"), "weight")
    vectors = (
        entries.filter("weight > 0")
        .groupBy("id")
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            expr("sqrt(sum(weight * weight)) AS length"),
        )
        .selectExpr(
            "id",
            "entries.feature AS features",
            "transform(entries.weight, w -> w / length) AS weights",
        )
    )
    for flag, ids in (("seeks", of), ("is_offered", among)):
        if ids is None:
            vectors = vectors.withColumn(flag, lit(True))
        else:
            vectors = vectors.join(
                ids.withColumn(flag, lit(True)), "id", "left"
            ).fillna(False, [flag])
    return materialize(vectors)


def _exact_total_similarity(sample: DataFrame, vectors: DataFrame, k: int) -> float:
    """Sum the similarities between the sampled vectors and their exact ``k`` nearest neighbours."""
    entries_expr = "inline(arrays_zip(features, weights))"
    queries = sample.selectExpr("id", f"{entries_expr} AS (feature, weight)")
    candidates = vectors.filter("is_offered").selectExpr(
        "id AS other_id", f"{entries_expr} AS (feature, other_weight)"
    )
    pairs = (
        candidates.join(broadcast(queries), "feature")
        .filter("id != other_id")
        .groupBy("id", "other_id")
    )
    cosines = pairs.agg(expr("sum(weight * other_weight) AS similarity"))
    return _total_similarity(top_k(cosines, [desc("similarity")], k, ["id"]))


def _total_similarity(neighbours: DataFrame) -> float:
    return neighbours.agg(F.sum("similarity")).first()[0] or 0.0


def _weighted_minhash(
    features: pa.ListArray, weights: pa.ListArray, seed: int
) -> np.ndarray:
    """Compute each vector's weighted MinHash signature: the hashes of its lowest-scoring features for ``seed``."""
    feature_ids = features.flatten().to_numpy().view(np.uint64)
    lengths = features.value_lengths().to_numpy()
    hashes = feature_ids * (
        np.random.default_rng(seed).integers(2**64, dtype=np.uint64) | np.uint64(1)
    )
    scores = (
        -np.log((hashes + 1.0) / 2**64) if seed else 1.0
    ) / weights.flatten().to_numpy() ** 2
    # Positive floats sort like their bit patterns, so one minimum over packed keys finds the lowest score and its index.
    keys = scores.astype(np.float32).view(np.int32).astype(np.int64) << 32 | np.arange(
        len(feature_ids)
    )
    signatures = []
    for _ in range(_WINNERS):
        min_idx = np.minimum.reduceat(keys, np.cumsum(lengths) - lengths) & 0xFFFFFFFF
        keys[min_idx] |= 0x7FFFFFFF << 32
        signatures.append(hashes[min_idx].view(np.int64))
    return np.column_stack(signatures)


def _sort_by_minhash(vectors: DataFrame, lines: range) -> DataFrame:
    """Replicate each vector once per seed in ``lines`` and sort so that similar vectors tend to be adjacent.

    Each seed defines a random feature hash shared by all vectors, which are sorted by their weighted
    MinHash signatures (Moulton and Jiang, 2018). Seed 0 selects features by weight alone. Range
    partitioning avoids skew even for a very large group of identical vectors.
    """

    @arrow_udf("array<array<bigint>>")
    def minhash_udf(features: pa.Array, weights: pa.Array) -> pa.Array:
        hashes = np.hstack(
            [_weighted_minhash(features, weights, seed) for seed in lines]
        ).ravel()
        signatures = pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, _WINNERS), hashes
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(signatures) + 1, len(lines)), signatures
        )

    hashed = repartition_small_input(vectors).select(
        "*", posexplode(minhash_udf("features", "weights")).alias("line", "winners")
    )
    sort_keys = ["line", "winners", xxhash64(col("line") + lines.start, "id")]
    return (
        hashed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("winners")
    )


def _compare_in_blocks(sorted_vectors: DataFrame, k: int) -> DataFrame:
    """Return ``(id, other_id, similarity)`` for each vector's ``k`` nearest neighbours in its block and sort order."""

    def search_block(block: pa.RecordBatch) -> pa.RecordBatch:
        order_ids, is_query, is_candidate = (
            np.asarray(block[name]) for name in ("line", "seeks", "is_offered")
        )
        features, col_idx = np.unique(block["features"].flatten(), return_inverse=True)
        row_idx = np.arange(len(block))
        matrix = np.zeros((len(block), len(features)))
        matrix[np.repeat(row_idx, block["features"].value_lengths()), col_idx] = block[
            "weights"
        ].flatten()
        cosines = (matrix @ matrix.T) * (
            np.outer(is_query, is_candidate) & np.equal.outer(order_ids, order_ids)
        )
        np.fill_diagonal(cosines, 0.0)
        top_idx = np.argsort(-cosines, axis=1)[:, :k]
        src = np.repeat(row_idx, top_idx.shape[1])
        dst = top_idx.ravel()
        ids = block["id"]
        return pa.record_batch(
            {
                "id": ids.take(src),
                "other_id": ids.take(dst),
                "similarity": cosines[src, dst],
            }
        )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                search_block(batch.slice(start, BLOCK_VECTORS))
                for start in range(0, len(batch), BLOCK_VECTORS)
            )

    id_type = sorted_vectors.schema["id"].dataType.simpleString()
    return sorted_vectors.mapInArrow(
        search_batches, f"id {id_type}, other_id {id_type}, similarity double"
    ).filter("similarity > 0")


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidate pairs and keep the top ``k`` per vector.

    A vector has at most ``k`` rows per sort order, so it is safe to repartition by id before deduplicating.
    """
    pairs = (
        candidates.repartition("id")
        .groupBy("id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_k(pairs, [desc("similarity"), "other_id"], k, ["id"]).select(
        "id", "rk", "other_id", "similarity"
    )


def find_nearest_neighbours(
    entries: DataFrame,
    k: int,
    quality: float,
    of: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return ``(id, rk, other_id, similarity)`` for each vector's approximate ``k`` nearest neighbours.

    ``entries`` holds a bounded number of ``(id, feature, weight)`` rows per id. ``of`` restricts the
    query ids and ``among`` the candidate ids. ``quality`` is the minimum fraction of the exact
    neighbours' total similarity to recover. The returned cosine similarities are exact.

    Each MinHash order costs one sort. Quality is estimated against the exact neighbours of a random
    sample, and orders are added in fixed-size batches until it reaches the target plus a safety margin.
    """
    required_quality = quality + _PANEL_MARGIN
    if not _PANEL_MARGIN < required_quality < 1:
        raise ValueError(f"quality must be above 0 and below {1 - _PANEL_MARGIN}")
    spark = entries.sparkSession
    normalized = _normalize_vectors(entries, of, among)
    n_entries = normalized.agg(F.sum(size("features"))).first()[0] or 0
    vectors = rebind_to_session(
        normalized,
        session_for_row_count(spark, n_entries * FURTHER_LINES / _ENTRIES_PER_ROW),
    )
    sample = materialize(
        vectors.filter("seeks").orderBy(xxhash64("id")).limit(PANEL_SIZE)
    )
    exact_total, neighbours = run_concurrently(
        spark,
        lambda: _exact_total_similarity(sample, vectors, k),
        lambda: materialize(
            _merge_top_k(
                _compare_in_blocks(_sort_by_minhash(vectors, range(FIRST_LINES)), k), k
            ),
            spark,
        ),
    )
    n_orders = FIRST_LINES
    while (
        _total_similarity(neighbours.join(sample, "id", "left_semi"))
        < required_quality * exact_total
    ):
        new_candidates = _compare_in_blocks(
            _sort_by_minhash(vectors, range(n_orders, n_orders + FURTHER_LINES)), k
        )
        previous = neighbours
        n_orders = n_orders + FURTHER_LINES
        neighbours = materialize(
            _merge_top_k(new_candidates.union(previous.drop("rk")), k), spark
        )
        release(previous)
    release(normalized, sample)
    return neighbours
