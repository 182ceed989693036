"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

A fixed-size sketch saturates and reports every key as frequent. This one grows with the input and is
never collected on one node. Each block builds a sparse sketch of its own keys. The sketches are summed
per shard, and each block receives the totals for only the cells it updated.

With very many shards, a block would emit nearly one row per cell. To keep rows densely packed, intermediate
combiners (``relay``) first merge many blocks' sketches over a coarse shard, then split it into regular shards.

Counts are quantised to one-byte *levels*, rounded up, so an estimate is never below the true count.
Level 0 therefore guarantees that a key occurs exactly once in the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from citeloom.llm.arrays import (
    hash_to_bucket,
    pack_lists,
    run_offsets,
    mix64,
    unpack_lists,
)
from citeloom.llm.documents import DocumentBlocks, group_by_partition, n_parts

# Maximum count for each level: 1, 2, 3, ... and then four levels per doubling.
LEVEL_COUNTS = np.unique(np.ceil(2 ** (np.arange(250) / 4)))

# A shard has 2 ** 23 cells, which a task can aggregate in 64 MB.
_SHARD_BITS = 23

# Sketches with more shards than this are merged in two stages.
MAX_DIRECT_SHARDS = 16_384

_SKETCHES = "block int, shard int, upper binary, lower binary, levels binary"
_SUMS = "block int, shard int, levels binary"

Estimator = Callable[[np.ndarray], np.ndarray]


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Round each count up to the nearest quantisation level and return the level indices."""
    levels = np.zeros(len(counts), np.uint8)
    repeated = np.flatnonzero(counts > 1)
    levels[repeated] = np.searchsorted(LEVEL_COUNTS, counts[repeated])
    return levels


def _cells(keys: np.ndarray, depth: int, shards_per_row: int) -> np.ndarray:
    """Return the cell index of each key in each sketch row, in row-major order."""
    rows = []
    for row in range(depth):
        hashes = mix64(keys, seed=row)
        shard = hash_to_bucket(hashes, shards_per_row) + row * shards_per_row
        rows.append(
            shard << _SHARD_BITS | hashes.view(np.int64) & (1 << _SHARD_BITS) - 1
        )
    return np.concatenate(rows)


def _upper_bits_dtype(shard_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << shard_bits - 16) - 1)


def _pack_sparse_sketch(
    block: pa.Scalar, cells: np.ndarray, counts: np.ndarray, shard_bits: int
) -> pa.Table:
    """Pack one row per shard. The upper bits of sorted cell indices compress well, so they are stored separately."""
    shards = cells >> shard_bits
    offsets = run_offsets(shards)
    return pa.table(
        {
            "block": pa.repeat(block, len(offsets) - 1),
            "shard": shards[offsets[:-1]].astype(np.int32),
            "upper": pack_lists(
                (cells >> 16 & (1 << shard_bits - 16) - 1).astype(
                    _upper_bits_dtype(shard_bits)
                ),
                offsets,
            ),
            "lower": pack_lists(cells.astype(np.uint16), offsets),
            "levels": pack_lists(quantise_counts(counts), offsets),
        }
    )


def _unpack_sketches(
    sketches: pa.Table, shard_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack one shard's sketches into shard-relative cell indices, counts and per-sketch offsets."""
    upper = unpack_lists(sketches["upper"], _upper_bits_dtype(shard_bits))[0]
    lower = unpack_lists(sketches["lower"], np.uint16)[0]
    levels, offsets = unpack_lists(sketches["levels"], np.uint8)
    return upper.astype(np.int64) << 16 | lower, LEVEL_COUNTS[levels], offsets


def _merge_shard(sketches: pa.Table) -> pa.Table:
    cells, counts, offsets = _unpack_sketches(sketches, _SHARD_BITS)
    sums = np.bincount(cells, counts)
    return sketches.select(["block", "shard"]).append_column(
        "levels", pack_lists(quantise_counts(sums[cells]), offsets)
    )


def _lookup_levels(cells: np.ndarray, sums: pa.Table) -> np.ndarray:
    """Look up each cell's level in the merged ``sums`` for its sketch."""
    return unpack_lists(sums.sort_by("shard")["levels"], np.uint8)[0][
        np.unique(cells, return_inverse=True)[1]
    ]


def _merged(sketches: DataFrame, n_shards: int) -> DataFrame:
    """Merge sketches by shard and return the corpus-wide levels for each input row's cells."""
    return group_by_partition(sketches, "shard", n_shards).applyInArrow(
        _merge_shard, _SUMS
    )


def _merge_in_two_stages(
    sketches: DataFrame, n_blocks: int, n_shards: int, coarse_bits: int
) -> DataFrame:
    """Merge coarse shards via combiners. Each holds about one block's worth of cells and is merged like a block."""
    n_coarse_shards = math.ceil(n_shards / (1 << coarse_bits - _SHARD_BITS))
    n_combiners = math.ceil(n_blocks / n_coarse_shards) * n_coarse_shards

    def group_by_combiner() -> GroupedData:
        combiner = expr(f"block - block % {n_coarse_shards} + shard")
        return group_by_partition(
            sketches.toDF(*sketches.columns).withColumn("relay", combiner),
            "relay",
            n_combiners,
        )

    def combine_sketches(group: pa.Table) -> pa.Table:
        cells, counts, _ = _unpack_sketches(group, coarse_bits)
        cells, inverse = np.unique(
            group["shard"][0].as_py() << coarse_bits | cells, return_inverse=True
        )
        return _pack_sparse_sketch(
            group["relay"][0], cells, np.bincount(inverse, counts), _SHARD_BITS
        )

    def scatter_sums(group: pa.Table, sums: pa.Table) -> pa.Table:
        cells, _, offsets = _unpack_sketches(group, coarse_bits)
        return group.select(["block", "shard"]).append_column(
            "levels", pack_lists(_lookup_levels(cells, sums), offsets)
        )

    merged = _merged(
        group_by_combiner().applyInArrow(combine_sketches, _SKETCHES), n_shards
    )
    return (
        group_by_combiner()
        .cogroup(group_by_partition(merged, "block", n_combiners))
        .applyInArrow(scatter_sums, _SUMS)
    )


def map_blocks_with_counts(
    blocks: DocumentBlocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    func: Callable[[pa.Table, Estimator], pa.Table],
    schema: str,
    depth: int,
    cells_per_byte: float,
) -> DataFrame:
    """Count the 64-bit keys from ``extract_keys`` across all blocks, then apply ``func(block, estimate)`` to each.

    ``estimate`` must be called with the same keys as were extracted from the block, and returns their
    corpus-wide levels. The sketch has ``depth`` rows, each with at least ``cells_per_byte`` cells per byte of text.
    """
    shards_per_row = n_parts(
        blocks.texts, blocks.n_bytes * cells_per_byte, 1 << _SHARD_BITS
    )
    hash_to_cells = partial(_cells, depth=depth, shards_per_row=shards_per_row)
    n_shards = depth * shards_per_row
    is_direct = n_shards <= MAX_DIRECT_SHARDS
    shard_bits = _SHARD_BITS if is_direct else _SHARD_BITS + n_shards.bit_length() // 2

    def build_sketch(block: pa.Table) -> pa.Table:
        cells = hash_to_cells(extract_keys(block))
        cells.sort()
        offsets = run_offsets(cells)
        return _pack_sparse_sketch(
            block["block"][0], cells[offsets[:-1]], np.diff(offsets), shard_bits
        )

    def process_block(block: pa.Table, sums: pa.Table) -> pa.Table:
        return func(
            block,
            lambda keys: _lookup_levels(hash_to_cells(keys), sums)
            .reshape(depth, len(keys))
            .min(axis=0),
        )

    sketches = blocks.visit(build_sketch, _SKETCHES)
    sums = (
        _merged(sketches, n_shards)
        if is_direct
        else _merge_in_two_stages(sketches, blocks.count, n_shards, shard_bits)
    )
    return blocks.visit_with(sums, process_block, schema)
