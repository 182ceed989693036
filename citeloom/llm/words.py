"""Vectorized tokenization and fingerprinting of text batches, without creating a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from citeloom.llm.arrays import (
    lengths_to_offsets,
    cache_sized_slices,
    concat_ranges,
    mix64,
    unpack_lists,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_array(text: Column | str) -> Column:
    """Split a text into a Spark array of words; return null for a null text."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


class TokenizedTexts(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``. ``bounds`` and ``text_bounds`` hold each text's word and byte offsets.

    Every text is followed by one space in ``data``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Tokenize ``texts`` on whitespace. A null text has no words."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()), "", " ", null_handling="replace"
    )
    data, text_bounds = unpack_lists(padded, np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return TokenizedTexts(
        data,
        text_bounds,
        boundaries[::2],
        boundaries[1::2],
        np.searchsorted(boundaries, text_bounds) // 2,
    )


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    salts = mix64(np.arange(9))

    def read_salted_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lengths = np.minimum(lengths, 8)
        return (uint64_view[starts] & masks[lengths]) ^ salts[lengths]

    hashes = np.empty(len(words.starts), np.uint64)
    for batch in cache_sized_slices(len(hashes)):
        starts, lengths = words.starts[batch], words.ends[batch] - words.starts[batch]
        heads = read_salted_chunks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        offset = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = mix64(
            read_salted_chunks(starts[word_idx] + offset, lengths[word_idx] - offset)
            ^ mix64(offset, seed=1)
        )
        heads[long_idx] ^= np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        hashes[batch] = mix64(heads)
    return hashes


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every window of ``width`` words within a text, and each text's window offsets."""
    n_windows = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], n_windows), lengths_to_offsets(n_windows)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word. Different seeds give independent hashes."""
    combined = np.zeros(len(hashes), np.uint64)
    weights = mix64(np.arange(min(width, len(hashes))), seed) | np.uint64(1)
    for batch in cache_sized_slices(len(hashes)):
        for offset, weight in enumerate(weights):
            combined[: len(hashes) - offset][batch] += hashes[offset:][batch] * weight
    return mix64(combined)
