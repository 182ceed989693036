"""Near-duplicate embedding detection using tiled int8 matrix products with rigorous error bounds.

Each unit vector ``u`` is quantised to ``scale * code`` and stored with its quantisation error norm ``e``.
By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within
``e1 + e2 + e1 * e2`` of their cosine similarity. Only pairs whose upper bound reaches the threshold
are recomputed in double precision, so there are no false negatives.

Each label's vectors are partitioned into tiles of bounded size, and each task multiplies two tiles.
Only the int8 codes are replicated to every tile pair; full vectors are joined in for candidates only.
Tasks emit one row per vector, not per pair, so large near-duplicate clusters do not blow up the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from citeloom.llm.arrays import parent_indices, pack_lists, unpack_lists
from citeloom.operators.connectivity import (
    connected_components,
    local_connected_components,
)
from citeloom.session import apply_defaults
from citeloom.sources.scratch import materialize, release

# A space is the group of vectors with the same label and dimension, identified by its minimum id.
_TILE_PAIR = ["space", "left_tile", "right_tile"]
_TILES = "space bigint, n_tiles bigint, tile bigint, ids binary, codes binary, scales binary, errors binary"
_SCREENED = (
    "space bigint, left_tile bigint, right_tile bigint, tile bigint, first_id bigint"
)

# Tolerance for float32 rounding error when evaluating the upper bound.
_ROUNDING = 1e-5

# Each tile is replicated once per other tile in its space, so large spaces use tiles of up to this size.
MAX_TILE_BYTES = 4 << 20

# Per-vector overhead in a tile, excluding the codes.
_VECTOR_BYTES = 64

# Chunk sizes that keep a matrix product in a core's cache, and vector components per exact verification batch.
_LEFT_ROWS, _RIGHT_ROWS = 256, 2048
_EXACT_COMPONENTS = 1 << 20


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with L2 quantisation errors in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def strips(self, n_rows: int) -> Iterator[tuple[int, QuantisedVectors]]:
        """Yield ``(start index, chunk)`` for consecutive chunks of up to ``n_rows`` vectors."""
        for start in range(0, len(self.codes), n_rows):
            yield start, self._make(field[start : start + n_rows] for field in self)


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - scales * codes, axis=1, keepdims=True)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return upper bounds on the pairwise cosine similarities between ``left`` and ``right``."""
    # NumPy has no fast integer matmul. Floating point is exact as long as the results fit in the mantissa.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    upper_bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    upper_bounds *= left.scales
    upper_bounds *= right.scales.T
    upper_bounds += left.errors * (1 + right.errors.max(initial=0)) + _ROUNDING
    upper_bounds += right.errors.T
    return upper_bounds


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, tile_size: int = 2048
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id, kept)``.

    Vectors with the same label and dimension are linked if their cosine similarity is at least
    ``threshold``. ``n_links`` counts a vector's direct links, ``component_id`` is the minimum id in its
    connected component, and ``kept`` flags the vector with that id. Exact duplicates are always linked
    and are deduplicated before multiplication. Tiles hold ``tile_size`` vectors, or more if there are
    still enough tile pairs to use all cores; this only affects performance.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or
    non-finite component. Rows with a null id are dropped, and duplicate ids resolve to the maximum
    ``(label, embedding)``. Other columns are ignored. Empty input returns an empty result.
    """
    apply_defaults(vectors.sparkSession)
    max_row = F.max(
        struct("label", col("embedding").cast("array<double>").alias("embedding"))
    ).alias("row")
    deduplicated = (
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(max_row)
    )
    is_valid = expr(
        "row.label IS NOT NULL AND exists(row.embedding, x -> x != 0) "
        "AND forall(row.embedding, x -> abs(x) < double('inf'))"
    )
    digest = when(is_valid, xxhash64("row")).otherwise(xxhash64("vec_id"))
    secondary_hash = when(is_valid, xxhash64(lit(1), "row"))
    hashed_vectors = materialize(
        deduplicated.select(
            "vec_id", "row.*", digest.alias("digest"), secondary_hash.alias("check")
        )
    )
    distinct_vectors = materialize(
        hashed_vectors.filter("check IS NOT NULL")
        .groupBy("digest", "check", "label", size("embedding").alias("length"))
        .agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("n_copies"),
            first("embedding").alias("embedding"),
        )
    )
    tiles = materialize(_build_quantised_tiles(distinct_vectors, tile_size))
    linked_vectors = materialize(
        tiles.withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns(
            {
                "left_tile": least("tile", "other"),
                "right_tile": greatest("tile", "other"),
            }
        )
        .groupBy(*_TILE_PAIR)
        .applyInArrow(lambda tile_pair: _screen_tiles(tile_pair, threshold), _SCREENED)
        .join(distinct_vectors.select("first_id", "n_copies", "embedding"), "first_id")
        .groupBy(*_TILE_PAIR)
        .applyInArrow(
            lambda tile_pair: _link_tiles(tile_pair, threshold),
            "first_id bigint, n_links bigint, root bigint",
        )
    )
    components = connected_components(
        linked_vectors.filter("first_id != root").selectExpr(
            "first_id AS src", "root AS dst"
        )
    )
    assignments = materialize(
        distinct_vectors.join(
            linked_vectors.groupBy("first_id").agg(F.sum("n_links").alias("n_links")),
            "first_id",
            "left",
        )
        .join(
            components.selectExpr("paper_id AS first_id", "component_id"),
            "first_id",
            "left",
        )
        .selectExpr(
            "digest",
            "check",
            "n_copies - 1 + zeroifnull(n_links) AS n_links",
            "coalesce(component_id, first_id) AS root",
        )
    )
    release(distinct_vectors, tiles, linked_vectors)
    return hashed_vectors.join(assignments, ["digest", "check"], "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root, vec_id) = vec_id AS kept",
    )


def _l2_normalize(embeddings: pa.ChunkedArray) -> np.ndarray:
    vectors = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_quantised_tiles(vectors: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition vectors into tiles and return one row of packed ids and quantised vectors per tile."""

    def pack_tile(tile: pa.Table) -> pa.Table:
        fields = {
            "ids": tile["first_id"].to_numpy(),
            **quantise(_l2_normalize(tile["embedding"]))._asdict(),
        }
        packed = {
            name: pack_lists(values, np.array([0, values.size]))
            for name, values in fields.items()
        }
        return pa.table(
            {name: tile[name][:1] for name in ("space", "n_tiles", "tile")} | packed
        )

    # This tile count gives about four tile pairs per core.
    target_tiles = math.isqrt(8 * vectors.sparkSession.sparkContext.defaultParallelism)
    min_tiles = ceil(F.sum(col("length") + _VECTOR_BYTES) / MAX_TILE_BYTES)
    n_tiles = greatest(
        least(ceil(count("*") / tile_size), lit(target_tiles)), min_tiles
    )
    spaces = vectors.groupBy("label", "length").agg(
        F.min("first_id").alias("space"), n_tiles.alias("n_tiles")
    )
    tiled_vectors = vectors.join(materialize(spaces), ["label", "length"]).selectExpr(
        "space",
        "n_tiles",
        "pmod(xxhash64(first_id), n_tiles) AS tile",
        "first_id",
        "embedding",
    )
    return tiled_vectors.groupBy("space", "tile").applyInArrow(pack_tile, _TILES)


def _iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of left and right indices for pairs whose cosine upper bound is at least ``threshold``."""
    for (left_start, left_chunk), (right_start, right_chunk) in product(
        left.strips(_LEFT_ROWS), right.strips(_RIGHT_ROWS)
    ):
        is_candidate = cosine_upper_bounds(left_chunk, right_chunk) >= threshold
        if is_candidate.any():
            left_indices, right_indices = np.nonzero(is_candidate)
            yield left_start + left_indices, right_start + right_indices


def _screen_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors that appear in a candidate pair across two tiles, or within a single tile."""
    ids, offsets = unpack_lists(tile_pair["ids"], np.int64)
    dtypes = {"codes": np.int8, "scales": np.float32, "errors": np.float32}
    fields = [
        unpack_lists(tile_pair[name], dtype)[0].reshape(len(ids), -1)
        for name, dtype in dtypes.items()
    ]
    left, right = (
        QuantisedVectors(*(field[tile_slice] for field in fields))
        for tile_slice in (slice(offsets[1]), slice(offsets[-2], None))
    )
    is_candidate = np.zeros(len(ids), bool)
    for left_indices, right_indices in _iter_candidate_pairs(left, right, threshold):
        pairs = np.stack([left_indices, offsets[-2] + right_indices])
        is_candidate[pairs[:, pairs[0] < pairs[1]]] = True
    candidates = tile_pair.select([*_TILE_PAIR, "tile"]).take(
        parent_indices(offsets)[is_candidate]
    )
    return candidates.append_column("first_id", pa.array(ids[is_candidate]))


def _iter_similar_pairs(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs ``i < j``, from ``left`` and ``right``, whose exact cosine meets ``threshold``."""
    batch_size = max(_EXACT_COMPONENTS // unit_vectors.shape[1], 1)
    for left_indices, right_indices in _iter_candidate_pairs(
        quantise(unit_vectors[left]), quantise(unit_vectors[right]), threshold
    ):
        candidates = np.stack([left[left_indices], right[right_indices]])
        candidates = candidates[:, candidates[0] < candidates[1]]
        batches = np.split(
            candidates, range(batch_size, candidates.shape[1], batch_size), axis=1
        )
        cosines = np.concatenate(
            [np.einsum("ij,ij->i", *unit_vectors[batch]) for batch in batches]
        )
        yield candidates[:, cosines >= threshold]


def _link_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the link count and local component root (minimum id) of each linked vector in a tile pair."""
    tile_pair = tile_pair.sort_by("tile")
    ids, n_copies, tiles = (
        tile_pair[name].to_numpy() for name in ("first_id", "n_copies", "tile")
    )
    unit_vectors = _l2_normalize(tile_pair["embedding"])
    left, right = (
        np.flatnonzero(tiles == tile_pair[side][0].as_py())
        for side in ("left_tile", "right_tile")
    )
    n_links = np.zeros(len(ids), np.int64)
    edges = np.zeros((2, 0), np.int64)
    for links in _iter_similar_pairs(unit_vectors, left, right, threshold):
        np.add.at(n_links, links.ravel(), n_copies[links[::-1].ravel()])
        edges = np.concatenate([edges, ids[links]], axis=1)
        if edges.shape[1] > 2 * len(ids):
            edges = np.stack(local_connected_components(*edges))
    linked_indices, (members, roots) = np.flatnonzero(
        n_links
    ), local_connected_components(*edges)
    return pa.table(
        {
            "first_id": members,
            "n_links": n_links[linked_indices[np.argsort(ids[linked_indices])]],
            "root": roots,
        }
    )
