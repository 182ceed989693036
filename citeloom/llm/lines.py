"""Line deduplication using an exact set-similarity join.

1. Convert each line to a word set, sorted by ascending frequency. Lines with the same set are exact
   duplicates, and only the first occurrence enters the join.
2. Generate candidate pairs from lines that share a prefix word and pass the ``line_lists`` filters.
3. Verify candidates on their full word sets, and remove the later line of each match.

One match is enough to remove a line, so each line starts with a few candidates and gets more only
if all of them fail verification. This avoids enumerating all pairs in a cluster of similar lines.
"""

from __future__ import annotations

import itertools
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from citeloom.llm import line_lists
from citeloom.llm.arrays import (
    pack_lists,
    concat_ranges,
    reduce_lists,
    is_run_start,
    sort_and_deduplicate_lists,
)
from citeloom.llm.count_min import LEVEL_COUNTS, Estimator, map_blocks_with_counts
from citeloom.llm.documents import (
    BLOCK_BYTES,
    DocumentBlocks,
    unique_column_name,
    select_texts_with_id,
    deduplicate_by_id,
)
from citeloom.llm.line_lists import bitmaps
from citeloom.llm.prefixes import (
    HASH_BITS,
    exact_threshold,
    frequency_sort_keys,
    set_digests,
    compute_prefixes,
)
from citeloom.llm.words import split_words, word_hashes
from citeloom.sources.scratch import advance_state, materialize, release

_LINE = ["doc_id", "line_no"]
_LINES = (
    f"{line_lists.POSTING_SCHEMA}, n_rare int, high bigint, low bigint, is_copy boolean"
)

# Initial candidate limit per line and posting list, and the factor it grows by on each later pass.
_FIRST_QUOTA = 4
_QUOTA_GROWTH = 128

# Up to this many candidate pairs, line keys are broadcast to fetch their text. Above it, a shuffle join is used.
MAX_BROADCAST_PAIRS = 500_000


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove the lines found by ``find_near_duplicate_lines`` from ``text`` and count them in ``n_lines_removed``.

    The remaining lines keep their order and content. A text with all lines removed becomes empty,
    and a null text stays null. Other columns pass through; an existing ``n_lines_removed`` is replaced.
    Rows with a null id are dropped, rows are deduplicated by id, and empty input gives empty output.
    """
    removed_col = unique_column_name(docs, "removed")
    lines_col = unique_column_name(docs, "lines")
    removed_by_doc = (
        find_near_duplicate_lines(docs, threshold)
        .groupBy("doc_id")
        .agg(collect_list("line_no").alias(removed_col))
    )
    kept_line_nos = array_except(sequence(lit(0), size(lines_col) - 1), removed_col)
    deduplicated_text = array_join(
        transform(kept_line_nos, lambda line_no: get(lines_col, line_no)), "\n"
    )
    return (
        deduplicate_by_id(docs)
        .join(removed_by_doc, "doc_id", "left")
        .withColumn(lines_col, when(col(removed_col).isNotNull(), split("text", "\n")))
        .withColumn(
            "text",
            when(col(lines_col).isNull(), col("text")).otherwise(deduplicated_text),
        )
        .withColumn(
            "n_lines_removed", zeroifnull(array_size(removed_col)).cast("bigint")
        )
        .drop(removed_col, lines_col)
    )


def find_near_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    max_list_length: int = 4096,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, line_no)`` for each line whose similarity to an earlier line is at least ``threshold``.

    Uses Jaccard similarity on sets of word hashes, after ASCII lowercasing. Lines are split on line
    feeds, numbered from 0 and ordered by ``(doc_id, line_no)``, so a line can match another in the same
    document. The earlier line counts even if it is itself a duplicate. Null texts and lines without
    words never match, and long lines are not truncated. Long posting lists are salted into buckets of
    about ``max_list_length`` lines, which reduces skew without losing matches.
    """
    ratio = exact_threshold(threshold)
    lines = materialize(
        _flag_exact_duplicates(
            DocumentBlocks(docs, block_bytes), ratio, max_list_length
        )
    )
    postings = _build_salted_postings(lines.filter("NOT is_copy"), max_list_length)
    search_results = None
    matches = []
    for n_passes in itertools.count():
        search_results = advance_state(
            search_results,
            line_lists.search(postings, ratio, _FIRST_QUOTA * _QUOTA_GROWTH**n_passes),
        )
        matches.append(
            _verified(search_results.filter("earlier_doc_id IS NOT NULL"), docs, ratio)
        )
        pending_postings = search_results.filter("earlier_doc_id IS NULL")
        probes = materialize(
            pending_postings.filter("asks")
            .join(matches[-1], _LINE, "left_anti")
            .drop("piece")
            .distinct()
        )
        if probes.isEmpty():
            release(search_results, probes)
            return reduce(
                DataFrame.union, matches, lines.filter("is_copy").select(*_LINE)
            )
        postings = _replicate_probes(probes, pending_postings.filter("answers"))


def _build_word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return sort_and_deduplicate_lists(word_hashes(words), words.bounds)


def _flag_exact_duplicates(
    blocks: DocumentBlocks, threshold: Fraction, max_list_length: int
) -> DataFrame:
    """Return one row per line that has words, flagging duplicate word sets with ``is_copy``.

    Each block flags its own duplicates first, so the window partition for a set's unflagged rows
    receives at most one row per block.
    """
    lines = map_blocks_with_counts(
        blocks,
        lambda block: word_hashes(split_words(pc.ascii_lower(block["text"]))),
        partial(_summarize_lines, threshold=threshold, max_list_length=max_list_length),
        _LINES,
        depth=1,
        cells_per_byte=0.25,
    )
    digest_window = Window.partitionBy(
        "high", "low", when(col("is_copy"), col("doc_id"))
    ).orderBy(*_LINE)
    return lines.withColumn(
        "is_copy", col("is_copy") | (row_number().over(digest_window) > 1)
    ).drop("high", "low")


def _summarize_lines(
    block: pa.Table, estimate: Estimator, threshold: Fraction, max_list_length: int
) -> pa.Table:
    """Compute the prefix, bitmap, digest and block-local duplicate flag for each line that has words.

    The first ``n_rare`` words of a prefix are rare enough that their posting lists need no salting.
    """
    texts = pc.split_pattern(pc.ascii_lower(block["text"]).fill_null(""), "\n")
    n_lines = pc.list_value_length(texts).to_numpy()
    words = split_words(pc.list_flatten(texts))
    vocabulary = pa.array(word_hashes(words)).dictionary_encode()
    hashes = vocabulary.dictionary.to_numpy()
    elements, offsets = sort_and_deduplicate_lists(
        frequency_sort_keys(hashes, estimate(hashes)).take(
            vocabulary.indices.to_numpy()
        ),
        words.bounds,
    )
    prefix = compute_prefixes(elements, offsets, threshold)
    is_rare = LEVEL_COUNTS[prefix.elements >> np.uint64(HASH_BITS)] <= max_list_length
    (high, low), (bitmap_0, bitmap_1) = set_digests(elements, offsets), bitmaps(
        elements, offsets
    )
    digest_order = np.lexsort((low, high))
    is_duplicate = np.empty(len(digest_order), bool)
    is_duplicate[digest_order] = ~is_run_start(high[digest_order], low[digest_order])
    columns = {
        "doc_id": np.repeat(block["doc_id"].to_numpy(), n_lines),
        "line_no": concat_ranges(0, n_lines).astype(np.int32),
        "size": np.diff(offsets).astype(np.int32),
        "n_skipped": prefix.n_unique.astype(np.int32),
        "bitmap_0": bitmap_0,
        "bitmap_1": bitmap_1,
        "words": pack_lists(prefix.elements, prefix.bounds),
        "n_rare": reduce_lists(np.add, is_rare, prefix.bounds).astype(np.int32),
        "high": high,
        "low": low,
        "is_copy": is_duplicate,
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _build_salted_postings(lines: DataFrame, max_list_length: int) -> DataFrame:
    """Index each line by its prefix words. ``piece`` is a positive salt for long posting lists and 0 otherwise."""
    rare_postings = lines.filter("n_rare > 0").withColumn(
        "words", expr("substr(words, 1, 8 * n_rare)")
    )
    common_postings = (
        lines.filter("8 * n_rare < length(words)")
        .withColumn(
            "place", expr("explode(sequence(n_rare, int(length(words) div 8) - 1))")
        )
        .withColumns(
            {
                "words": expr("substr(words, 8 * place + 1, 8)"),
                "n_skipped": expr("n_skipped + place"),
            }
        )
    )
    bucket_counts = common_postings.groupBy("words").agg(
        ceil(count("*") / max_list_length).alias("n_pieces")
    )
    with_bucket_counts = common_postings.join(
        materialize(bucket_counts.filter("n_pieces > 1")), "words", "left"
    )
    salt = zeroifnull(pmod(xxhash64(*_LINE), "n_pieces") + 1)
    search_columns = {"piece": salt, "asks": lit(True), "answers": lit(True)}
    return with_bucket_counts.unionByName(
        rare_postings, allowMissingColumns=True
    ).withColumns(search_columns)


def _replicate_probes(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the posting lists with pending probes, replicating each probe to every salt bucket of its list."""
    indexed_postings = postings.join(probes, "words", "left_semi").withColumn(
        "asks", lit(False)
    )
    replicated_probes = probes.join(
        postings.select("words", "piece").distinct(), "words"
    ).withColumn("answers", lit(False))
    return materialize(indexed_postings.unionByName(replicated_probes))


def _fetch_line_texts(pairs: DataFrame, n_pairs: int, docs: DataFrame) -> DataFrame:
    """Return materialized ``(doc_id, line_no, line)`` rows for both sides of the pairs."""
    line_keys = pairs.selectExpr(
        "stack(2, doc_id, line_no, earlier_doc_id, earlier_line_no) AS (doc_id, line_no)"
    )
    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        collect_set("line_no").alias("numbers")
    )
    candidate_docs = select_texts_with_id(docs).join(
        (
            broadcast(line_nos_by_doc)
            if n_pairs <= MAX_BROADCAST_PAIRS
            else line_nos_by_doc
        ),
        "doc_id",
    )
    texts = deduplicate_by_id(candidate_docs).withColumn("lines", split("text", "\n"))
    exploded = texts.withColumn("line_no", explode("numbers"))
    return materialize(exploded.select(*_LINE, get("lines", "line_no").alias("line")))


def _verified(candidates: DataFrame, docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``(doc_id, line_no)`` for lines that meet the Jaccard threshold with at least one candidate."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        texts = left, right, pc.binary_join_element_wise(left, right, " ")
        n_left, n_right, n_union = (
            np.diff(_build_word_sets(text)[1]) for text in texts
        )
        return pa.array(
            (n_left + n_right - n_union) * threshold.denominator
            >= n_union * threshold.numerator
        )

    pairs = materialize(
        candidates.select(*_LINE, "earlier_doc_id", "earlier_line_no").distinct()
    )
    if not (n_pairs := pairs.count()):
        return pairs.select(*_LINE)
    lines = _fetch_line_texts(pairs, n_pairs, docs)
    earlier_lines = lines.toDF("earlier_doc_id", "earlier_line_no", "earlier_line")
    pairs_with_text = pairs.join(
        earlier_lines, ["earlier_doc_id", "earlier_line_no"]
    ).join(lines, _LINE)
    match_flags = pairs_with_text.groupBy(*_LINE).agg(
        bool_or(is_similar("line", "earlier_line")).alias("matches")
    )
    matched = materialize(match_flags.filter("matches").select(*_LINE))
    release(pairs, lines)
    return matched
