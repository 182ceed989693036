"""NumPy helpers for processing flattened arrays within a Spark task.

Variable-length lists are stored as ``values`` plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHED_VALUES = 16_000


def cache_sized_slices(length: int) -> list[slice]:
    """Return slices that fit in a CPU core's cache, where chained operations run several times faster."""
    return [
        slice(start, start + _CACHED_VALUES)
        for start in range(0, length, _CACHED_VALUES)
    ]


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with SplitMix64. Each seed gives a different pseudorandom permutation of the uint64 range."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _GAMMA % 2**64
    )
    for chunk in (mixed[chunk_slice] for chunk_slice in cache_sized_slices(len(mixed))):
        chunk ^= chunk >> np.uint64(30)
        chunk *= _MULTIPLIERS[0]
        chunk ^= chunk >> np.uint64(27)
        chunk *= _MULTIPLIERS[1]
        chunk ^= chunk >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, n_buckets)`` using its upper 32 bits."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``, returning 0 for empty lists."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = ufunc.reduceat(values, offsets[non_empty])
    result = np.zeros(len(offsets) - 1, reduced.dtype)
    result[non_empty] = reduced
    return result


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit keys. Sorting packed (key, index) pairs is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def sort_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a copy of ``values`` with each list sorted."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets."""
    values = sort_lists(values, offsets)
    is_first = is_run_start(values)
    is_first[offsets[offsets < len(values)]] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark shuffles much faster than one row per element."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack_lists(
    column: pa.Array | pa.ChunkedArray, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not pc.sum(pc.binary_length(column)).as_py():
        return np.zeros(0, dtype), np.zeros(len(column) + 1, np.int64)
    byte_offsets = np.frombuffer(
        column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(column.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_bigint_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert lists of hashes to an Arrow array matching Spark's ``array<bigint>`` type."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), hashes.view(np.int64)
    )
