"""Co-citation counts computed from materialized, distinct ``(src, dst)`` pairs.

Reference lists are expanded into unordered pairs, with long lists split into tiles. When only a small
part of a long list can affect the result, only those candidate pairs are generated. Counts remain
exact because the list is still probed for every pair under consideration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from citeloom.operators import graph
from citeloom.operators.ordering import number_rows, top_k, top_partners
from citeloom.operators.running import (
    RunningAggregate,
    running_sum,
    with_running_aggregates,
    running_xor,
)
from citeloom.sources.scratch import materialize, tidy
from citeloom.sources.tables import repartition_small_input

# Maximum length of a reference list expanded without tiling, and the approximate tile size for longer lists.
SHORT_LIST = 128

# A long list is pruned only if that shrinks it by at least this factor. Otherwise full expansion is cheaper.
_LEAST_SAVING = 4

# A task sorts at most this many of the long lists that cite one paper.
_BLOCK_LISTS = 4096

_PAIR = ["paper_id", "other_id"]


def _reference_list_lengths(entries: DataFrame) -> DataFrame:
    return entries.groupBy("src").agg(count("*").alias("length"))


def _expand(entries: DataFrame) -> DataFrame:
    """Generate every ``(paper_id, other_id)`` pair in each short list, with the smaller id first."""
    lists = (
        entries.groupBy("src")
        .agg(sort_array(collect_list("dst")).alias("refs"))
        .filter("size(refs) > 1")
    )
    exploded = repartition_small_input(lists).selectExpr(
        "refs", "posexplode(refs) AS (place, paper_id)"
    )
    return exploded.selectExpr(
        "paper_id", "explode(slice(refs, place + 2, size(refs))) AS other_id"
    )


def _expand_in_tiles(entries: DataFrame) -> DataFrame:
    """Like ``_expand``, but handle lists of any length by distributing pairs of tiles across tasks."""
    with_length = entries.select("src", "dst").join(
        _reference_list_lengths(entries), "src"
    )
    with_tile_count = with_length.withColumn(
        "n_tiles", ceil(col("length") / SHORT_LIST)
    )
    tile = pmod(xxhash64("dst"), "n_tiles").alias("tile")
    tiles = materialize(
        with_tile_count.groupBy("src", "n_tiles", tile).agg(
            collect_list("dst").alias("refs")
        )
    )
    return (
        tiles.withColumn("other_tile", expr("explode(sequence(tile, n_tiles - 1))"))
        .join(
            tiles.selectExpr("src", "tile AS other_tile", "refs AS other_refs"),
            ["src", "other_tile"],
        )
        .repartition("src", "tile", "other_tile")
        .withColumn("paper_id", explode("refs"))
        .withColumn("other_id", explode("other_refs"))
        .filter("tile < other_tile OR paper_id < other_id")
        .select(least(*_PAIR).alias("paper_id"), greatest(*_PAIR).alias("other_id"))
    )


def _count_pairs(
    pairs: DataFrame,
    prune: Callable[[DataFrame], DataFrame],
    make_pairs: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return ``(paper_id, other_id, n_citers)`` for all pairs that can affect the result.

    ``prune`` selects the relevant entries of the long lists, and ``make_pairs`` generates candidate
    pairs from a list's full and selected entries.
    """

    def count_citers(cocited: DataFrame) -> DataFrame:
        return cocited.groupBy(*_PAIR).agg(count("*").alias("n_citers"))

    long_lists = materialize(
        _reference_list_lengths(pairs).filter(col("length") > SHORT_LIST)
    )
    if long_lists.isEmpty():
        return count_citers(_expand(pairs))
    long_refs = materialize(
        pairs.join(number_rows(long_lists, [desc("length"), "src"], "list_no"), "src")
    )
    selected = materialize(prune(long_refs).select("src", "dst"))
    dense_lists = long_lists.join(selected.groupBy("src").count(), "src").filter(
        f"count * {_LEAST_SAVING} > length"
    )
    to_tile = materialize(dense_lists.select("src"))
    cocited = _expand(pairs.join(long_lists, "src", "left_anti")).union(
        _expand_in_tiles(long_refs.join(to_tile, "src"))
    )
    to_probe, selected = (
        entries.join(to_tile, "src", "left_anti") for entries in (long_refs, selected)
    )
    return _add_long_list_counts(
        count_citers(cocited), make_pairs(to_probe, selected), to_probe
    )


def _add_long_list_counts(
    partial_counts: DataFrame, candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return total counts for the pairs in ``partial_counts`` and ``candidates``.

    For each pair, the long lists that contain the less cited paper are probed for the other paper.
    """
    zero_counts = candidates.filter("paper_id != other_id").select(
        least(*_PAIR), greatest(*_PAIR), lit(0)
    )
    all_pairs = materialize(_sum_pair_counts(partial_counts.union(zero_counts)))
    citer_counts = materialize(graph.citer_counts(entries))
    oriented = (
        all_pairs.join(
            graph.as_endpoint(citer_counts, "paper_id", own_citers="n_citers"),
            "paper_id",
        )
        .join(
            graph.as_endpoint(citer_counts, "other_id", other_citers="n_citers"),
            "other_id",
        )
        .selectExpr(
            *_PAIR,
            "IF(own_citers <= other_citers, paper_id, other_id) AS dst",
            "IF(own_citers <= other_citers, other_id, paper_id) AS probed",
        )
    )
    probes = entries.selectExpr("src", "dst AS probed")
    common_citers = oriented.join(entries, "dst").join(
        probes, ["src", "probed"], "left_semi"
    )
    long_counts = common_citers.groupBy(*_PAIR).agg(count("*").alias("n_long"))
    return all_pairs.join(long_counts, _PAIR, "left").selectExpr(
        *_PAIR, "n_citers + coalesce(n_long, 0) AS n_citers"
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAIR).agg(F.sum("n_citers").alias("n_citers"))


def _with_running_aggregates(
    long_refs: DataFrame, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the long lists that cite each paper, from the longest to the current row's list."""
    return with_running_aggregates(long_refs, ["dst"], "list_no", _BLOCK_LISTS, columns)


def _pair_up(entries: DataFrame, partners: DataFrame) -> DataFrame:
    return entries.selectExpr("src", "dst AS paper_id").join(
        partners.selectExpr("src", "dst AS other_id"), "src"
    )


@tidy
def top_cocited(pairs: DataFrame, k: int) -> DataFrame:
    """Return each paper's exact top ``k`` co-cited papers, ranked in ``rk``, breaking ties by the smaller id.

    For two papers that share only long lists, consider the shortest such list. Its members that appear
    in exactly the same longer lists as one paper are co-cited with the other at least as often, so only
    the ``k + 1`` smallest ids of each equivalence class can reach any top ``k``. The longest list forms
    a single class.
    """

    def select_representatives(long_refs: DataFrame) -> DataFrame:
        hashes = {
            salt: running_xor(xxhash64(lit(salt), "src")) for salt in ("high", "low")
        }
        return top_k(
            _with_running_aggregates(long_refs, **hashes),
            ["dst"],
            k + 1,
            ["src", *hashes],
        )

    return top_partners(
        _count_pairs(pairs, select_representatives, _pair_up), "n_citers", k
    )


def _frequent_pairs(entries: DataFrame, min_support: int) -> DataFrame:
    """Return the pairs with at least ``min_support`` common citers.

    Long lists can be pruned: a frequent pair found only in long lists must occur in one where both
    papers already appear in at least ``min_support - 1`` longer lists.
    """

    def filter_by_depth(long_refs: DataFrame) -> DataFrame:
        return _with_running_aggregates(long_refs, depth=running_sum(lit(1))).filter(
            col("depth") >= min_support
        )

    counts = _count_pairs(
        entries, filter_by_depth, lambda _, selected: _expand_in_tiles(selected)
    )
    return counts.filter(col("n_citers") >= min_support)


@tidy
def frequent_sets(pairs: DataFrame, min_support: int) -> DataFrame:
    """Return ``(paper_ids, n_citers)`` for every pair or triple of papers with at least ``min_support`` common citers.

    Triples are never enumerated from reference lists. Candidates are the triangles among frequent pairs,
    and each is counted by checking which common citers of its two less cited papers also cite the third.
    """
    support = materialize(
        graph.citer_counts(pairs).filter(col("n_citers") >= min_support)
    )
    entries = materialize(
        pairs.join(graph.as_endpoint(support, "dst"), "dst", "left_semi")
    )
    rarer_first = "(own_citers, paper_id) < (other_citers, other_id)"
    frequent_pairs = materialize(
        _frequent_pairs(entries, min_support)
        .join(graph.as_endpoint(support, "paper_id", own_citers="n_citers"), "paper_id")
        .join(
            graph.as_endpoint(support, "other_id", other_citers="n_citers"), "other_id"
        )
        .selectExpr(
            f"IF({rarer_first}, paper_id, other_id) AS a",
            f"IF({rarer_first}, other_id, paper_id) AS b",
            "n_citers",
        )
    )
    candidates = materialize(
        frequent_pairs.select("a", "b")
        .join(frequent_pairs.selectExpr("a AS b", "b AS c"), "b")
        .join(frequent_pairs.selectExpr("a", "b AS c"), ["a", "c"], "left_semi")
    )

    def get_citers(paper_col: str) -> DataFrame:
        return entries.selectExpr("src", f"dst AS {paper_col}")

    prefixes = candidates.select("a", "b").distinct()
    common_citers = prefixes.join(get_citers("a"), "a").join(
        get_citers("b"), ["src", "b"], "left_semi"
    )
    frequent_triples = (
        common_citers.join(candidates, ["a", "b"])
        .join(get_citers("c"), ["src", "c"], "left_semi")
        .groupBy("a", "b", "c")
        .agg(count("*").alias("n_citers"))
        .filter(col("n_citers") >= min_support)
    )
    return frequent_pairs.selectExpr(
        "sort_array(array(a, b)) AS paper_ids", "n_citers"
    ).union(frequent_triples.selectExpr("sort_array(array(a, b, c))", "n_citers"))
