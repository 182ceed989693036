"""Candidate generation for line deduplication, using an inverted index of prefix words.

Two lines in a posting list form a candidate pair if they pass the length, positional and bitmap
filters (Sandes, Teodoro and Melo, 2020). None of these filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from citeloom.llm.arrays import (
    hash_to_bucket,
    parent_indices,
    pack_lists,
    concat_ranges,
    reduce_lists,
    run_offsets,
    mix64,
    stable_argsort,
    is_run_start,
    unpack_lists,
)
from citeloom.llm.documents import group_by_partition, n_parts
from citeloom.llm.prefixes import min_overlap, reach

# A line indexed by ``words``, a packed slice of its sorted word set that starts at offset ``n_skipped``.
POSTING_SCHEMA = "doc_id bigint, line_no int, size int, n_skipped int, bitmap_0 bigint, bitmap_1 bigint, words binary"

# Shuffle format of a single-word posting. A posting probes for earlier lines (``asks``), is indexed
# for later lines to find (``answers``), or both. ``piece`` is the salt that splits a long posting list.
_POSTING_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("line_no", np.int32),
        ("size", np.int32),
        ("n_skipped", np.int32),
        ("bitmap_0", np.int64),
        ("bitmap_1", np.int64),
        ("words", np.uint64),
        ("piece", np.int32),
        ("asks", bool),
        ("answers", bool),
    ]
)
_CANDIDATE_SCHEMA = f"{POSTING_SCHEMA}, piece int, asks boolean, answers boolean, earlier_doc_id bigint, earlier_line_no int"

# Number of postings a task holds in memory. Their pairs are filtered in batches that fit the CPU cache.
_POSTINGS_PER_TASK = 400_000
_BATCH_ASKERS, _BATCH_PAIRS = 2_000, 64_000


def bitmaps(elements: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return a 128-bit XOR bitmap for each set, as two bigints.

    Each element flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bits = np.uint64(1) << (elements & np.uint64(63))
    upper_bits = bits * (elements >> np.uint64(6) & np.uint64(1))
    combined, upper_half = (
        reduce_lists(np.bitwise_xor, masks, offsets).view(np.int64)
        for masks in (bits, upper_bits)
    )
    return [combined ^ upper_half, upper_half]


def search(postings: DataFrame, threshold: Fraction, max_candidates: int) -> DataFrame:
    """Find candidate pairs among ``POSTING_SCHEMA`` rows that also have ``piece``, ``asks`` and ``answers``.

    Returns two kinds of rows. Rows with ``(earlier_doc_id, earlier_line_no)`` set are candidate
    pairs, up to ``max_candidates`` per probe. Rows where these are null hold the posting lists that
    need another pass, because a probe exceeded the limit or searched only its own salt bucket.
    In those rows, ``asks`` marks the pending probes.
    """
    n_shards = n_parts(
        postings,
        (postings.agg(F.sum(length("words"))).first()[0] or 0) / 8,
        _POSTINGS_PER_TASK,
    )
    shards = postings.select(*_POSTING_DTYPE.names).mapInArrow(
        lambda batches: (_shard_postings(batch, n_shards) for batch in batches),
        "shard int, postings binary",
    )
    return group_by_partition(shards, "shard", n_shards).applyInArrow(
        lambda shard: _search_shard(shard, threshold, max_candidates), _CANDIDATE_SCHEMA
    )


def _posting_list_keys(words: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return mix64(mix64(words) + salts.astype(np.uint64))


def _shard_postings(batch: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    words, offsets = unpack_lists(batch["words"], np.uint64)
    lines = np.zeros(len(batch), _POSTING_DTYPE)
    line_idx = parent_indices(offsets)
    for name in set(_POSTING_DTYPE.names) - {"words"}:
        lines[name] = batch[name].to_numpy(zero_copy_only=False)
    shards = hash_to_bucket(
        _posting_list_keys(words, lines["piece"][line_idx]), n_shards
    )
    order = stable_argsort(shards)
    line_idx = line_idx[order]
    shard_offsets = run_offsets(shards[order])
    postings = lines.take(line_idx)
    postings["words"] = words[order]
    postings["n_skipped"] += order - offsets[line_idx]
    return pa.record_batch(
        {
            "shard": shards[order[shard_offsets[:-1]]].astype(np.int32),
            "postings": pack_lists(postings, shard_offsets),
        }
    )


def _search_shard(
    shard: pa.Table, threshold: Fraction, max_candidates: int
) -> pa.Table:
    postings = unpack_lists(shard["postings"], _POSTING_DTYPE)[0]
    # Posting lists whose 32-bit keys collide within a shard are searched together, which loses no matches.
    list_ids = _posting_list_keys(postings["words"], postings["piece"]).astype(np.int32)
    order = np.argsort(postings["doc_id"])
    for key in (postings["size"].copy(), list_ids):
        order = order[stable_argsort(key[order])]
    postings, list_ids = postings.take(order), np.cumsum(is_run_start(list_ids[order]))

    candidate_counts = np.zeros(len(postings), np.int64)
    probe_idx, candidate_idx = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *_iter_candidate_pairs(
                postings, list_ids, threshold, max_candidates, candidate_counts
            ),
        ]
    )
    is_pending_probe = (candidate_counts > max_candidates) | (
        postings["asks"] & postings["answers"] & (postings["piece"] > 0)
    )
    pending_idx = np.flatnonzero(
        is_pending_probe
        | postings["answers"] & np.isin(list_ids, list_ids[is_pending_probe])
    )
    postings["asks"] = is_pending_probe
    rows, earlier = (
        postings.take(np.concatenate([indices, pending_idx]))
        for indices in (probe_idx, candidate_idx)
    )
    is_pending = np.arange(len(rows)) >= len(probe_idx)
    columns = {name: np.ascontiguousarray(rows[name]) for name in _POSTING_DTYPE.names}
    columns["words"] = pack_lists(columns["words"], np.arange(len(rows) + 1))
    earlier_columns = {
        f"earlier_{name}": pa.array(earlier[name].copy(), mask=is_pending)
        for name in ("doc_id", "line_no")
    }
    return pa.table({**columns, **earlier_columns})


def _max_symmetric_difference(
    total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum symmetric difference size of two similar sets whose sizes sum to ``total_size``."""
    numerator, denominator = threshold.as_integer_ratio()
    return total_size * (denominator - numerator) // (denominator + numerator)


def _iter_candidate_pairs(
    postings: np.ndarray,
    list_ids: np.ndarray,
    threshold: Fraction,
    max_candidates: int,
    candidate_counts: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of ``(probe, earlier)`` index pairs into ``postings``.

    Updates ``candidate_counts`` in place and stops a probe once its count exceeds ``max_candidates``.
    """
    doc_id, line_no, size, n_skipped, *bitmap_halves = (
        postings[name].astype(np.int64) for name in _POSTING_DTYPE.names[:6]
    )
    max_match_size = np.minimum(reach(size, n_skipped, threshold), 1 << 31)
    max_hamming_dist = np.clip(
        _max_symmetric_difference(size + max_match_size, threshold), 0, 128
    ).astype(np.uint8)

    # Each posting list is sorted by size, so the postings within a probe's size bounds are contiguous.
    indexed_idx = np.flatnonzero(postings["answers"])
    list_base_keys = list_ids << 32
    sort_keys = (list_base_keys + size)[indexed_idx]
    cursor = np.searchsorted(sort_keys, list_base_keys + min_overlap(size, threshold))
    end = np.searchsorted(sort_keys, list_base_keys + max_match_size, side="right")
    probes, bitmap_halves = np.flatnonzero(postings["asks"] & (cursor < end)), [
        half.view(np.uint64) for half in bitmap_halves
    ]
    for active in np.split(probes, range(_BATCH_ASKERS, len(probes), _BATCH_ASKERS)):
        while len(active):
            step = np.minimum(end[active] - cursor[active], _BATCH_PAIRS // len(active))
            probe_idx, candidate_idx = np.repeat(active, step), indexed_idx.take(
                concat_ranges(cursor[active], step)
            )
            hamming_dist = sum(
                np.bitwise_count(bits.take(probe_idx) ^ bits.take(candidate_idx))
                for bits in bitmap_halves
            )
            passing_idx = np.flatnonzero(
                hamming_dist <= max_hamming_dist.take(probe_idx)
            )
            probe_idx, candidate_idx = (
                probe_idx[passing_idx],
                candidate_idx[passing_idx],
            )
            same_doc = doc_id[candidate_idx] == doc_id[probe_idx]
            is_earlier = np.where(
                same_doc,
                line_no[candidate_idx] < line_no[probe_idx],
                doc_id[candidate_idx] < doc_id[probe_idx],
            )
            passes_bitmap_filter = hamming_dist[
                passing_idx
            ] <= _max_symmetric_difference(
                size[probe_idx] + size[candidate_idx], threshold
            )
            pairs = np.stack([probe_idx, candidate_idx])[
                :,
                is_earlier
                & passes_bitmap_filter
                & (size[probe_idx] <= max_match_size[candidate_idx]),
            ]
            paired_probes = pairs[0, is_run_start(pairs[0])]
            n_new = np.diff(run_offsets(pairs[0]))
            yield pairs[
                :,
                concat_ranges(candidate_counts[paired_probes], n_new) < max_candidates,
            ]
            candidate_counts[paired_probes] += n_new
            cursor[active] += step
            active = active[
                (cursor[active] < end[active])
                & (candidate_counts[active] <= max_candidates)
            ]
