"""Near-duplicate document clustering using an exact size-aware Jaccard join (based on Deng, Tao and Li, 2018).

Similar shingle sets share several prefix elements. *Light* sets, those below a size boundary,
enumerate the fixed-size subsets of their prefix and use them as join keys. *Heavy* sets have too
many subsets, so they scan the inverted lists of their prefix elements instead. The boundary is chosen
to minimise the combined estimated cost. Every candidate pair is verified against the full sets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from citeloom.llm import prefixes
from citeloom.llm.arrays import (
    lengths_to_offsets,
    to_bigint_list_array,
    concat_ranges,
    reduce_lists,
    mix64,
    sort_lists,
    sort_and_deduplicate_lists,
)
from citeloom.llm.count_min import LEVEL_COUNTS, Estimator, map_blocks_with_counts
from citeloom.llm.documents import BLOCK_BYTES, DocumentBlocks, deduplicate_by_id
from citeloom.llm.prefixes import (
    HASH_BITS,
    frequency_sort_keys,
    set_digests,
    compute_prefixes,
)
from citeloom.llm.words import split_words, window_hashes, word_hashes
from citeloom.operators.connectivity import connected_components
from citeloom.operators.ordering import top_k
from citeloom.sources.scratch import advance_state, materialize, release

_SETS = (
    "doc_id bigint, size bigint, high bigint, low bigint, n_unique bigint, scan_cost double, "
    "prefix array<bigint>, shingles array<bigint>"
)

# Costs are aggregated into this many size classes per doubling of the set size.
_CLASSES_PER_DOUBLING = 4

# The pivot count grows by this factor on each pass over the unresolved posting lists.
_PIVOT_GROWTH = 30


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    subset_size: int = 2,
    boundary: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, n_shingles, component_id)``.

    Each document is ASCII-lowercased and converted to a set of ``width``-word shingles, stored as
    64-bit fingerprints; a shorter text yields one shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, with no false negatives. ``component_id`` is the minimum id in
    the connected component. ``subset_size`` and ``boundary`` (default: cost-based) only affect performance.

    A null text or one with no words has an empty set and no links. Texts are never truncated.
    Rows with a null id are dropped, the rest are deduplicated by id, and other columns are
    ignored. Empty input returns an empty result.
    """
    if min(width, subset_size) < 1:
        raise ValueError("shingles and subsets need at least one element")
    exact_threshold = prefixes.exact_threshold(threshold)
    summarize = partial(
        _summarize_sets, width=width, threshold=exact_threshold, subset_size=subset_size
    )
    blocks = DocumentBlocks(docs, block_bytes)
    sets = materialize(
        map_blocks_with_counts(
            blocks,
            lambda block: _build_shingle_sets(block, width)[0],
            summarize,
            _SETS,
            1,
            cells_per_byte=2,
        )
    )
    candidates = sets.filter("scan_cost > 0")
    by_digest = candidates.groupBy("high", "low")
    exact_groups = materialize(
        by_digest.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"))
    )
    representatives = candidates.drop("shingles").join(
        exact_groups.selectExpr("first_id AS doc_id", "n_copies"), "doc_id"
    )
    distinct_sets = materialize(_prune_unshared_elements(representatives))
    if boundary is None:
        boundary = choose_size_boundary(
            _estimate_costs_by_size(distinct_sets, subset_size)
        )
    components = _cluster_similar_sets(
        _build_signature_postings(
            distinct_sets, exact_threshold, subset_size, boundary
        ),
        candidates,
        exact_threshold,
    )
    release(distinct_sets)
    labelled_groups = exact_groups.join(
        components.withColumnRenamed("doc_id", "first_id"), "first_id", "left"
    )
    clustered = candidates.join(labelled_groups, ["high", "low"]).select(
        "doc_id", "size", coalesce("component_id", "first_id")
    )
    singletons = sets.filter("scan_cost = 0").select(
        "doc_id", "size", col("doc_id").alias("component_id")
    )
    return singletons.union(clustered).toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one row per ``find_near_duplicate_groups`` group: the document with the minimum id, with all its columns."""
    representative_ids = (
        find_near_duplicate_groups(docs, threshold, width)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs).join(representative_ids, "doc_id", "left_semi")


def _build_shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(block["text"]))
    hashes = word_hashes(words)
    n_words = np.diff(words.bounds)
    shingles = window_hashes(hashes, width)
    short_docs = np.flatnonzero((n_words > 0) & (n_words < width))
    positional_hashes = mix64(
        hashes[concat_ranges(words.bounds[short_docs], n_words[short_docs])]
        ^ mix64(concat_ranges(0, n_words[short_docs]))
    )
    shingles[words.bounds[short_docs]] = reduce_lists(
        np.add, positional_hashes, lengths_to_offsets(n_words[short_docs])
    )
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return sort_and_deduplicate_lists(
        shingles[concat_ranges(words.bounds[:-1], n_shingles)],
        lengths_to_offsets(n_shingles),
    )


def _summarize_sets(
    block: pa.Table,
    estimate: Estimator,
    width: int,
    threshold: Fraction,
    subset_size: int,
) -> pa.Table:
    """Compute each document's set size and digest, plus the prefix, shingles and scan cost for match candidates only."""
    shingles, offsets = _build_shingle_sets(block, width)
    rarest_first = sort_lists(
        frequency_sort_keys(shingles, estimate(shingles)), offsets
    )
    prefix = compute_prefixes(rarest_first, offsets, threshold, subset_size)
    list_lengths = LEVEL_COUNTS[prefix.elements >> np.uint64(HASH_BITS)]
    n_output_shingles = np.where(np.diff(prefix.bounds), np.diff(offsets), 0)
    high, low = set_digests(shingles, offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": np.diff(offsets),
            "high": high,
            "low": low,
            "n_unique": prefix.n_unique,
            "scan_cost": reduce_lists(np.add, list_lengths, prefix.bounds),
            "prefix": to_bigint_list_array(prefix.elements, prefix.bounds),
            "shingles": to_bigint_list_array(
                shingles[concat_ranges(offsets[:-1], n_output_shingles)],
                lengths_to_offsets(n_output_shingles),
            ),
        }
    )


def _prune_unshared_elements(sets: DataFrame) -> DataFrame:
    """Drop prefix elements that occur only in a set's ``n_copies`` exact duplicates, and count them as unique."""
    n_unshared_levels = size(
        F.filter(lit(LEVEL_COUNTS), lambda count: count <= col("n_copies"))
    )
    n_unshared = expr(
        f"size(filter(prefix, element -> shiftrightunsigned(element, {HASH_BITS}) < n_own_levels))"
    )
    pruned_columns = {
        "prefix": expr("slice(prefix, n_own + 1, size(prefix))"),
        "n_unique": expr("n_unique + n_own"),
        "scan_cost": expr("scan_cost - n_own * n_copies"),
    }
    return (
        sets.withColumn("n_own_levels", n_unshared_levels)
        .withColumn("n_own", n_unshared)
        .withColumns(pruned_columns)
    )


def _estimate_costs_by_size(
    sets: DataFrame, subset_size: int
) -> list[tuple[int, float, float]]:
    """Return ``(max set size, subsets to enumerate, postings to scan)`` for each size class."""
    binomial_factors = (
        greatest(size("prefix") - i, lit(0)) / (i + 1) for i in range(subset_size)
    )
    size_classes = sets.groupBy(floor(log2("size") * _CLASSES_PER_DOUBLING))
    return [
        row[1:]
        for row in size_classes.agg(
            F.max("size"), F.sum(math.prod(binomial_factors)), F.sum("scan_cost")
        ).collect()
    ]


def choose_size_boundary(costs: Iterable[tuple[int, float, float]]) -> int:
    """Return the cost-optimal minimum size of a heavy set, given ``(max size, light cost, heavy cost)`` per size class."""
    boundary, saving, best_saving = 0, 0.0, 0.0
    for max_size, light_cost, heavy_cost in sorted(costs):
        saving += heavy_cost - light_cost
        if saving > best_saving:
            boundary, best_saving = max_size + 1, saving
    return boundary


def _build_signature_postings(
    sets: DataFrame, threshold: Fraction, subset_size: int, boundary: int
) -> DataFrame:
    """Build ``(signature, doc_id, size, reach, scans)`` postings.

    Any two similar sets share a signature for which at least one of them has ``scans`` set.
    """
    # Sets up to this size may share fewer than subset_size elements with a match, so they must scan.
    max_scan_only_size = math.floor((subset_size - 1) / threshold)
    is_light = col("size").between(max_scan_only_size + 1, boundary - 1)
    matches_only_light = col("size").between(
        math.floor(max_scan_only_size / threshold) + 1,
        math.ceil(boundary * threshold) - 1,
    )

    def explode_subsets(df: DataFrame, n_elements: int, scans: Column) -> DataFrame:
        df = df.select(
            "doc_id",
            "size",
            "n_unique",
            "prefix",
            posexplode("prefix").alias("last", "signature"),
        )
        for _ in range(n_elements - 1):
            next_position = explode(sequence(col("last") + 1, size("prefix") - 1))
            df = df.filter("last + 1 < size(prefix)").withColumn("last", next_position)
            df = df.withColumn(
                "signature", xxhash64("signature", get("prefix", "last"))
            )
        max_match_size = prefixes.reach(
            col("size"), col("n_unique") + col("last") - (n_elements - 1), threshold
        )
        return df.select(
            "signature",
            "doc_id",
            "size",
            max_match_size.alias("reach"),
            scans.alias("scans"),
        )

    inverted_lists = explode_subsets(
        sets.filter(~matches_only_light), 1, scans=~is_light
    )
    return inverted_lists.union(
        explode_subsets(sets.filter(is_light), subset_size, scans=lit(True))
    )


def _cluster_similar_sets(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, component_id, n_members)`` for sets with at least one link.

    Avoids an all-pairs expansion of each posting list. Each pass picks a few pivots from the smallest
    components, compares them with members of other components and removes them from the list. A list is
    resolved once its remaining postings share a component, so a dense near-duplicate cluster takes one pass.
    """
    postings = postings.withColumns(
        {"component_id": col("doc_id"), "n_members": lit(1)}
    )
    links = []
    for n_passes in itertools.count():
        pivot_pairs = _pair_with_pivots(postings, _PIVOT_GROWTH**n_passes)
        pairs = pivot_pairs.filter("may_link").selectExpr(
            "least(doc_id, pivot_id) AS src", "greatest(doc_id, pivot_id) AS dst"
        )
        links.append(materialize(_verified(pairs.distinct(), sets, threshold)))
        if not (n_passes and links[-1].isEmpty()):
            components = materialize(
                connected_components(reduce(DataFrame.union, links)).toDF(
                    "doc_id", "component_id", "n_members"
                )
            )
        remaining = pivot_pairs.filter("stays").select(
            "signature", "doc_id", "size", "reach", "scans"
        )
        relabelled = materialize(
            remaining.join(components, "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
            .fillna(1, ["n_members"])
        )
        postings = advance_state(postings, _filter_unresolved_entries(relabelled))
        release(pivot_pairs, relabelled)
        if postings.isEmpty():
            release(postings, *links)
            return components


def _pair_with_pivots(postings: DataFrame, n_pivots: int) -> DataFrame:
    """Join each posting to the pivots that precede it in its posting list.

    ``may_link`` flags candidate pairs, and ``stays`` flags one row per posting that remains in the list.
    """
    pivots = materialize(
        top_k(postings, ["n_members", "doc_id"], n_pivots, ["signature"])
    )
    follows_pivot = expr(
        "e.signature = p.signature AND (e.n_members, e.doc_id) > (p.n_members, p.doc_id)"
    )
    is_candidate = "e.component_id != p.component_id AND (e.scans OR p.scans) AND e.size <= p.reach AND p.size <= e.reach"
    joined = postings.alias("e").join(pivots.alias("p"), follows_pivot)
    flagged = joined.selectExpr(
        "e.*",
        "p.doc_id AS pivot_id",
        f"{is_candidate} AS may_link",
        f"p.rk = {n_pivots} AS stays",
    )
    return advance_state(pivots, flagged.filter("may_link OR stays"))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    for endpoint in ("src", "dst"):
        pairs = pairs.join(
            sets.selectExpr(f"doc_id AS {endpoint}", f"shingles AS {endpoint}_set"),
            endpoint,
        )
    return pairs.filter(prefixes.is_similar("src_set", "dst_set", threshold)).select(
        "src", "dst"
    )


def _filter_unresolved_entries(postings: DataFrame) -> DataFrame:
    """Keep the postings that could still link two different components."""
    signature_stats = postings.groupBy("signature").agg(
        expr("min(component_id) != max(component_id) AND bool_or(scans) AS is_mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    unresolved = postings.join(signature_stats.filter("is_mixed"), "signature")
    return unresolved.filter("least_size <= reach AND size <= most_reach").select(
        *postings.columns
    )
