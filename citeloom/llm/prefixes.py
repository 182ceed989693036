"""Prefix, length and positional filters for exact Jaccard joins (Xiao, Wang, Lin and Yu, 2008).

With elements sorted by ascending frequency, two similar sets must share one of their first few
elements, the *prefix*. The later the first shared element occurs in a set, the smaller the other set must be.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, floor

from citeloom.llm.arrays import lengths_to_offsets, concat_ranges, reduce_lists, mix64

# An element's sort key stores its hash in this many low bits and its frequency level in the high bits.
HASH_BITS = 56


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so that borderline pairs are compared with exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def min_overlap(sizes: np.ndarray | int, threshold: Fraction) -> np.ndarray | int:
    """Return the minimum overlap required for a match, which is also the minimum size of a matching set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def reach(
    size: np.ndarray | Column, n_skipped: np.ndarray | Column, threshold: Fraction
) -> np.ndarray | Column:
    """Return the maximum size of a matching set that shares none of this set's first ``n_skipped`` elements.

    Two sets pass the length and positional filters if and only if each one's size is within the other's bound.
    """
    numerator, denominator = threshold.as_integer_ratio()
    scaled_overlap = (size - n_skipped) * (numerator + denominator)
    return (
        floor(scaled_overlap / numerator)
        if isinstance(size, Column)
        else scaled_overlap // numerator
    ) - size


def is_similar(left: str, right: str, threshold: Fraction) -> Column:
    """Check whether two arrays of distinct elements have a Jaccard similarity of at least ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(array_intersect(left, right))
    total_size = F.size(left) + F.size(right)
    return (
        overlap.cast("bigint") * (numerator + denominator)
        >= total_size.cast("bigint") * numerator
    )


def frequency_sort_keys(hashes: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Encode elements as keys that sort by ascending frequency, consistently across tasks."""
    return levels.astype(np.uint64) << np.uint64(HASH_BITS) | hashes >> np.uint64(
        64 - HASH_BITS
    )


class Prefixes(NamedTuple):
    """Prefixes for a batch of sets, excluding each set's ``n_unique`` leading elements that occur in no other set."""

    elements: np.ndarray
    bounds: np.ndarray
    n_unique: np.ndarray


def compute_prefixes(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction, n_common: int = 1
) -> Prefixes:
    """Compute prefixes of frequency-sorted sets such that similar sets share at least ``n_common`` prefix elements.

    A set with too many unique elements to match any other set gets an empty prefix.
    """
    sizes = np.diff(offsets)
    n_unique = reduce_lists(np.add, elements < np.uint64(1 << HASH_BITS), offsets)
    max_unmatched = sizes - min_overlap(sizes, threshold)
    lengths = np.where(
        n_unique > max_unmatched,
        0,
        np.minimum(max_unmatched + n_common, sizes) - n_unique,
    )
    return Prefixes(
        elements[concat_ranges(offsets[:-1] + n_unique, lengths)],
        lengths_to_offsets(lengths),
        n_unique,
    )


def set_digests(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-independent digest that identifies each set, as two bigints."""
    high, low = (
        reduce_lists(np.add, terms, offsets).view(np.int64)
        for terms in (mix64(hashes), hashes)
    )
    return high, low
