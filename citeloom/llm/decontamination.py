"""Benchmark decontamination by a size-partitioned MinHash containment search, in built-in functions only.

A short test item has almost no Jaccard similarity with a long document that holds it, so signatures
of one fixed length would never meet. Instead the items are partitioned by size (Zhu et al., 2016),
and each partition gets a bottom-k MinHash signature with k tuned to its largest size. A document's
MinHash sketch is scaled instead: it holds all hashes up to the signatures' ceiling, and so grows
with the document. The share of a signature found in a sketch estimates the containment.

k exceeds the number of shingles that a contained item may lack. A long verbatim run is a leak however
small a share of its item it is, so a signature also holds the smallest hashes inside each such run.
The search thus misses neither kind. Candidates are then verified on the shingles and runs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_union,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from citeloom.llm.documents import select_texts_with_id, deduplicate_by_id
from citeloom.llm.prefixes import exact_threshold
from citeloom.sources.scratch import materialize, release

# So many consecutive words of an item are a leak, whatever has become of the rest of it.
RUN_WORDS = 13

# A candidate shows at least this many values of a signature, so that one stock phrase makes none.
_LEAST_HITS = 3

# A benchmark whose shingles weigh up to this is broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 48

_join_words = partial(concat_ws, " ")


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    run: int = RUN_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, containment)`` for each document that holds ``threshold`` or more of an item's shingles.

    A document that holds ``run`` or more consecutive words of an item is reported at any containment.

    Words are lower-cased runs of letters and digits, so case and punctuation hide nothing. Shingles
    have ``width`` words, and a shorter item has to stand in the document as a whole. Null and
    wordless texts match nothing, and texts of any length are read whole. Documents without an id
    are left out and those with the same id count once. Items may share a text or lack an id; several
    under one id report their best containment. Other columns are ignored, and no rows give no rows.
    """
    if min(width, run) < 1:
        raise ValueError("a shingle or a run needs at least one word")
    texts = select_texts_with_id(docs)
    worded = items.select("item_id", _tokenize("text")).filter("size(words) > 0")
    keyed = materialize(worded.withColumn("item", xxhash64("words")))
    index = materialize(
        _build_item_index(
            keyed.dropDuplicates(["item"]), exact_threshold(threshold), width, run
        )
    )
    passages = concat("shingles", "runs")
    weight = octet_length(array_join(passages, "")) + _ROW_BYTES * F.size(passages)
    partitions = (
        index.groupBy("width", "max_size")
        .agg(F.max(array_max("signature")), F.sum(weight))
        .collect()
    )
    widths, _, ceilings, weights = zip(*partitions or [(width, 0, 0, 0)])
    shared = broadcast if sum(weights) <= MAX_BROADCAST_BYTES else lambda rows: rows

    sketches = _explode_shingles(texts, {*widths, min(width, run)}, xxhash64).filter(
        col("shingle") <= max(ceilings)
    )
    signatures = index.select(
        "item", "least_hits", explode("signature").alias("shingle")
    )
    hits = sketches.join(shared(signatures), "shingle").groupBy(
        "doc_id", "item", "least_hits"
    )
    candidates = materialize(
        hits.agg(_count_distinct("n_hits"))
        .filter("n_hits >= least_hits")
        .select("doc_id", "item")
    )

    suspects = deduplicate_by_id(texts).join(candidates, "doc_id", "left_semi")
    wanted = index.select(
        "item", "size", "least_shared", posexplode(passages).alias("place", "shingle")
    )
    common = _explode_shingles(suspects, {*widths, run}, _join_words).join(
        shared(wanted), "shingle"
    )
    pairs = common.join(candidates, ["doc_id", "item"], "left_semi").groupBy(
        "doc_id", "item", "size", "least_shared"
    )
    is_run = col("place") >= col("size")
    overlaps = pairs.agg(
        _count_distinct("n_shared", when(~is_run, col("place"))),
        bool_or(is_run).alias("has_run"),
    )
    contained = overlaps.filter("n_shared >= least_shared OR has_run")
    named = contained.join(keyed.select("item", "item_id").distinct(), "item").groupBy(
        "doc_id", "item_id"
    )
    found = materialize(
        named.agg(F.max(col("n_shared") / col("size")).alias("containment"))
    )
    release(keyed, index, candidates)
    return found


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    run: int = RUN_WORDS,
) -> DataFrame:
    """The documents in which ``find_test_items`` finds nothing, once each and with all their columns."""
    return deduplicate_by_id(docs).join(
        find_contamination(docs, items, threshold, width, run), "doc_id", "left_anti"
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")


def _count_distinct(name: str, values: Column | str = "shingle") -> Column:
    return F.size(collect_set(values)).alias(name)


def _shingle_starts(width: int) -> Column:
    return sequence(lit(0), greatest(F.size("words") - width, lit(0)))


def _shingle_words(start: Column, width: int) -> list[Column]:
    """Beyond the end of the text these are null, which hashing and joining both skip."""
    return [get("words", start + offset) for offset in range(width)]


def _build_item_index(
    items: DataFrame, threshold: Fraction, width: int, run: int
) -> DataFrame:
    """Each item's shingles, runs, size partition ``(width, max_size)`` and signature, and what a match must reach."""
    top, bottom = threshold.as_integer_ratio()

    def distinct_shingles(form: Callable[..., Column]) -> Column:
        return array_distinct(
            transform(
                _shingle_starts(width),
                lambda start: form(*_shingle_words(start, width)),
            )
        )

    def of_each_run(form: Callable[[Column], Column]) -> Column:
        return transform(
            F.filter(
                _shingle_starts(run), lambda start: start + run <= F.size("words")
            ),
            form,
        )

    def smallest_hashes(first: Column) -> Column:
        starts = sequence(first, first + max(run - width, 0))
        hashes = transform(
            starts, lambda start: xxhash64(*_shingle_words(start, min(width, run)))
        )
        return F.slice(sort_array(array_distinct(hashes)), 1, _LEAST_HITS)

    def may_lack(size: str) -> Column:
        return expr(f"CAST({size} * {bottom - top}L div {bottom} AS int)")

    return (
        items.select(
            "item",
            least(F.size("words"), lit(width)).alias("width"),
            distinct_shingles(_join_words).alias("shingles"),
            sort_array(distinct_shingles(xxhash64)).alias("signature"),
            array_distinct(
                of_each_run(lambda start: _join_words(*_shingle_words(start, run)))
            ).alias("runs"),
            of_each_run(smallest_hashes).alias("run_signatures"),
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("max_size", F.pow(2, ceil(log2("size"))).cast("bigint"))
        .withColumn(
            "signature", F.slice("signature", 1, may_lack("max_size") + _LEAST_HITS)
        )
        .withColumn("least_hits", F.size("signature") - may_lack("size"))
        .withColumn("least_shared", col("size") - may_lack("size"))
        .withColumn("signature", array_union("signature", flatten("run_signatures")))
        .withColumn(
            "least_hits",
            least("least_hits", array_min(transform("run_signatures", F.size))),
        )
        .drop("run_signatures")
    )


def _explode_shingles(
    texts: DataFrame, widths: Collection[int], form: Callable[..., Column]
) -> DataFrame:
    """``(doc_id, shingle)`` for every place and width, streamed through generated code without being stored."""
    places = texts.select("doc_id", _tokenize("text")).withColumn(
        "start", explode(_shingle_starts(min(widths)))
    )
    forms = [form(*_shingle_words(col("start"), width)) for width in sorted(widths)]
    return places.select(
        "doc_id",
        (explode(array(*forms)) if len(forms) > 1 else forms[0]).alias("shingle"),
    )
