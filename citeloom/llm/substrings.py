"""Substring deduplication: remove passages that already occur in an earlier document.

1. Merged count-min sketches give an upper bound on the frequency of each word window. This proves
   most windows unique, at a cost of two bytes for each row of the sketch.
2. Only the remaining candidates are grouped exactly, by fingerprint, to find the first document of each.
3. Each document drops the words covered by windows that first occur in an earlier document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from citeloom.llm.arrays import (
    lengths_to_offsets,
    hash_to_bucket,
    parent_indices,
    pack_lists,
    reduce_lists,
    run_offsets,
    unpack_lists,
)
from citeloom.llm.count_min import Estimator, map_blocks_with_counts
from citeloom.llm.documents import BLOCK_BYTES, DocumentBlocks, group_by_partition
from citeloom.llm.words import split_words, window_hashes, window_starts, word_hashes

_CANDIDATE_SCHEMA = "block int, shard int, is_settled boolean, start binary, doc_id binary, high binary, low binary"


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 13,
    sketch_depth: int = 2,
    cells_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages duplicated from earlier documents and return ``(doc_id, text, n_words, n_removed)``.

    A word and its trailing whitespace are removed if it lies in a window of ``width`` consecutive words
    that also occurs in a document with a smaller id. Windows are taken from the original input and compared
    without normalization, using fingerprints of over 96 bits. The sketch dimensions affect only performance.

    Repeats within a document are kept, as are texts of fewer than ``width`` words. A null text stays
    null and has no words. Long texts are never truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(docs, block_bytes)
    candidates = map_blocks_with_counts(
        blocks,
        partial(_window_keys, width=width),
        partial(_find_candidate_windows, width=width, n_shards=blocks.count),
        _CANDIDATE_SCHEMA,
        sketch_depth,
        cells_per_byte,
    )
    duplicates = group_by_partition(candidates, "shard", blocks.count).applyInArrow(
        _find_duplicates_in_shard, "block int, start binary"
    )
    return blocks.visit_with(
        duplicates,
        partial(_remove_windows, width=width),
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )


def _window_keys(block: pa.Table, width: int) -> np.ndarray:
    words = split_words(block["text"])
    return window_hashes(word_hashes(words), width)[
        window_starts(words.bounds, width)[0]
    ]


def _occurs_in_earlier_doc(
    doc_ids: np.ndarray, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose fingerprint also occurs in a document with a smaller id."""
    order = np.lexsort((low, high))
    group_offsets = run_offsets(high[order], low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[order], group_offsets[:-1]), np.diff(group_offsets)
    )
    return min_doc_ids < doc_ids


def _find_candidate_windows(
    block: pa.Table, estimate: Estimator, width: int, n_shards: int
) -> pa.Table:
    """Return the candidate duplicate windows, packed by fingerprint shard.

    Duplicates of an earlier document in the same block are resolved locally and shuffled without a
    fingerprint, so even the most common passage reaches its shard from only one document per block.
    """
    words = split_words(block["text"])
    hashes, (starts, bounds) = word_hashes(words), window_starts(words.bounds, width)
    keys = window_hashes(hashes, width)[starts]
    candidate_idx = np.flatnonzero(estimate(keys))
    starts = starts[candidate_idx]
    high = keys[candidate_idx]
    doc_ids = block["doc_id"].to_numpy()[parent_indices(bounds)[candidate_idx]]
    low = window_hashes(hashes, width, seed=1)[starts]
    is_resolved = _occurs_in_earlier_doc(doc_ids, high, low)
    shards = np.where(
        is_resolved, block["block"][0].as_py() % n_shards, hash_to_bucket(low, n_shards)
    )
    order = np.lexsort((shards, is_resolved))
    row_offsets = run_offsets(shards[order], is_resolved[order])
    unresolved_idx = order[: np.count_nonzero(~is_resolved)]
    unresolved_offsets = np.minimum(row_offsets, len(unresolved_idx))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(row_offsets) - 1),
            "shard": shards[order[row_offsets[:-1]]].astype(np.int32),
            "is_settled": is_resolved[order[row_offsets[:-1]]],
            "start": pack_lists(starts[order].astype(np.uint32), row_offsets),
            "doc_id": pack_lists(doc_ids[unresolved_idx], unresolved_offsets),
            "high": pack_lists(high[unresolved_idx], unresolved_offsets),
            "low": pack_lists(
                low[unresolved_idx].astype(np.uint32), unresolved_offsets
            ),
        }
    )


def _find_duplicates_in_shard(suspects: pa.Table) -> pa.Table:
    """Return, for each block, the start positions of the windows that occur in an earlier document."""
    resolved = suspects.filter(suspects["is_settled"]).select(["block", "start"])
    unresolved = suspects.filter(pc.invert(suspects["is_settled"]))
    starts, bounds = unpack_lists(unresolved["start"], np.uint32)
    fingerprint = (
        unpack_lists(unresolved["high"], np.uint64)[0],
        unpack_lists(unresolved["low"], np.uint32)[0],
    )
    duplicate_idx = np.flatnonzero(
        _occurs_in_earlier_doc(
            unpack_lists(unresolved["doc_id"], np.int64)[0], *fingerprint
        )
    )
    columns = [
        unresolved["block"],
        pack_lists(starts[duplicate_idx], np.searchsorted(duplicate_idx, bounds)),
    ]
    return pa.concat_tables([resolved, pa.table(columns, schema=resolved.schema)])


def _remove_windows(block: pa.Table, repeats: pa.Table, width: int) -> pa.Table:
    words = split_words(block["text"])
    starts = unpack_lists(repeats["start"], np.uint32)[0]
    window_deltas = np.zeros(len(words.starts) + 1, np.int32)
    window_deltas[starts] = 1
    window_deltas[starts + width] -= 1
    removed_idx = np.flatnonzero(np.cumsum(window_deltas))
    removed_offsets = np.searchsorted(removed_idx, words.bounds)

    text_ends = words.text_bounds[1:] - 1
    span_starts = words.starts[removed_idx]
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        text_ends[parent_indices(removed_offsets)],
    )
    span_deltas = np.zeros(len(words.data), np.int8)
    span_deltas[span_starts] = 1
    span_deltas[span_ends] -= 1
    keep_mask = np.cumsum(span_deltas, dtype=np.int8) == 0
    keep_mask[text_ends] = False
    lengths = (
        np.diff(words.text_bounds)
        - 1
        - reduce_lists(np.add, span_ends - span_starts, removed_offsets)
    )
    texts = pack_lists(words.data[keep_mask], lengths_to_offsets(lengths)).view(
        pa.string()
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": pc.if_else(block["text"].is_valid(), texts, None),
            "n_words": np.diff(words.bounds),
            "n_removed": np.diff(removed_offsets),
        }
    )
