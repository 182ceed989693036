"""History-based recommender: find papers cited repeatedly by the references of a reading history.

A paper is *referred* if a paper in the history cites it. Its *support* is the number of incoming
edges from referred papers. A single history is a table of ``paper_id``; multi-reader histories also
have ``reader_id`` and require materialized edges aggregated by ``(src, dst)``. Support is grouped by
both reader and paper, so a shared account with a huge history does not cause partition skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, lit, struct, xxhash64

from citeloom.operators import graph
from citeloom.operators.ordering import top_k
from citeloom.operators.unread import first_unread, most_popular_unread, exclude_history
from citeloom.sources.scratch import materialize, tidy

LIST_LENGTH = 5

# Minimum ``referred + support`` for a paper to be recommended. One citation triangle or diamond
# meets the loose threshold; the strict threshold requires more.
STRICT, LOOSE = 3, 2

# Hubs are papers with more references than this. Their reference lists are traversed once for all
# readers who share the same hubs; every other list is traversed once per reader.
HUB_REFERENCES = 2_000


def reader_histories(reads: DataFrame) -> DataFrame:
    """Return the distinct ``(reader_id, paper_id)`` pairs in a reading log."""
    return (
        reads.filter("paper_id IS NOT NULL").select("reader_id", "paper_id").distinct()
    )


def referred_papers(
    edges: DataFrame, histories: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct papers that each history cites.

    The result is materialized so that, when it is small, joining it does not shuffle the edges.
    """
    cited = edges.join(histories.select(*by, col("paper_id").alias("src")), "src")
    return materialize(cited.select(*by, col("dst").alias("paper_id")).distinct())


def _compute_support(
    edges: DataFrame, referred: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, paper_id, referred, support)`` for the ``referred`` papers and the papers they cite."""
    support_edges = edges.join(referred.withColumnRenamed("paper_id", "src"), "src")
    return (
        support_edges.selectExpr(
            *by, "dst AS paper_id", "0D AS referred", "n_edges AS support"
        )
        .union(referred.selectExpr(*by, "paper_id", "1D", "0L"))
        .groupBy(*by, "paper_id")
        .agg(
            F.max("referred").alias("referred"),
            F.sum("support").cast("double").alias("support"),
        )
    )


def _meets_threshold(threshold: int) -> Column:
    return col("referred") + col("support") >= threshold


def top_k_by_support(
    candidates: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` candidates by support, ranked in ``rk``, breaking ties by the smaller id."""
    ranked = top_k(candidates, [desc("support"), "paper_id"], k, by)
    return ranked.select(*by, "rk", "paper_id", "referred", "support")


def recommend(
    edges: DataFrame,
    history: DataFrame,
    threshold: int = STRICT,
    unread_only: bool = False,
) -> DataFrame:
    """Return ``(paper_id, referred, support)`` for one history, where ``referred + support >= threshold``."""
    candidates = _compute_support(edges, referred_papers(edges, history)).filter(
        _meets_threshold(threshold)
    )
    return (
        candidates.join(history, "paper_id", "left_anti") if unread_only else candidates
    )


def find_hubs(edges: DataFrame) -> DataFrame:
    """Return the materialized ``paper_id`` of every hub, given edges aggregated by ``(src, dst)``."""
    out_degrees = edges.groupBy(col("src").alias("paper_id")).count()
    return materialize(
        out_degrees.filter(col("count") > HUB_REFERENCES).select("paper_id")
    )


def recommend_to_readers(
    edges: DataFrame,
    histories: DataFrame,
    k: int | None = None,
    threshold: int = STRICT,
    unread_only: bool = False,
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Compute ``recommend`` for all readers at once. If ``k`` is set, keep each reader's top ``k``, ranked in ``rk``.

    For repeated calls on the same graph, call ``find_hubs`` once and pass the result as ``hubs``.
    """
    hubs = find_hubs(edges) if hubs is None else hubs
    if not hubs.isEmpty():
        scored = _compute_support_with_hubs(
            edges, histories, hubs, k, threshold, unread_only
        )
    else:
        scored = _compute_support(
            edges, referred_papers(edges, histories, ["reader_id"]), ["reader_id"]
        )
    candidates = scored.filter(_meets_threshold(threshold))
    if unread_only:
        candidates = candidates.join(histories, ["reader_id", "paper_id"], "left_anti")
    return candidates if k is None else top_k_by_support(candidates, k, ["reader_id"])


def _compute_support_with_hubs(
    edges: DataFrame,
    histories: DataFrame,
    hubs: DataFrame,
    k: int | None,
    threshold: int,
    unread_only: bool,
) -> DataFrame:
    """Compute exact support for every recommendable paper without joining readers to a hub's references.

    A reader's ``profile`` is a hash of the hubs they read and the hubs cited by their non-hub papers.
    Support from hubs is computed once per profile and joined to each reader's own candidates. Any other
    paper has only the profile's scores, so only the profile's top papers can be recommended.
    """
    referred = referred_papers(
        edges, histories.join(hubs, "paper_id", "left_anti"), ["reader_id"]
    )
    reached = histories.withColumn("is_read", lit(True)).unionByName(
        referred.withColumn("is_read", lit(False))
    )
    reader_hubs = materialize(reached.join(hubs, "paper_id", "left_semi").distinct())
    hashes = (
        bit_xor(xxhash64(lit(salt), "paper_id", "is_read")).alias(salt)
        for salt in ("high", "low")
    )
    profiles = materialize(
        reader_hubs.groupBy("reader_id").agg(struct(*hashes).alias("profile"))
    )

    profile_hubs = (
        reader_hubs.join(profiles, "reader_id")
        .select("profile", "paper_id", "is_read")
        .distinct()
    )
    hub_references = referred_papers(edges, profile_hubs.filter("is_read"), ["profile"])
    shared_referred = hub_references.union(
        profile_hubs.filter("NOT is_read").drop("is_read")
    ).distinct()
    shared = materialize(_compute_support(edges, shared_referred, ["profile"]))

    keys = ["profile", "paper_id"]
    reader_referred = referred.join(profiles, "reader_id", "left").join(
        shared.filter("referred = 1"), keys, "left_anti"
    )
    reader_support = (
        _compute_support(edges, reader_referred, ["reader_id", "profile"])
        .join(shared.toDF(*keys, "shared_referred", "shared_support"), keys, "left")
        .selectExpr(
            "reader_id",
            "paper_id",
            "referred + coalesce(shared_referred, 0) AS referred",
            "support + coalesce(shared_support, 0) AS support",
        )
    )

    def get_top_per_profile(depth: int | None) -> DataFrame:
        eligible = shared.filter(_meets_threshold(threshold))
        return (
            eligible
            if depth is None
            else top_k_by_support(eligible, depth, ["profile"])
        )

    if k is not None and unread_only:
        profile_recs = first_unread(
            profiles, "reader_id", get_top_per_profile, exclude_history(histories), k
        )
    else:
        profile_recs = profiles.join(materialize(get_top_per_profile(k)), "profile")
    grouped = reader_support.unionByName(
        profile_recs.select(*reader_support.columns)
    ).groupBy("reader_id", "paper_id")
    return grouped.agg(
        F.max("referred").alias("referred"), F.max("support").alias("support")
    )


@tidy
def cold_start(
    edges: DataFrame, histories: DataFrame, readers: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most cited unread papers for ``readers`` with no history-based recommendations."""
    cold_readers = materialize(
        readers.join(
            recommend_to_readers(edges, histories, k=1), "reader_id", "left_anti"
        )
    )
    return most_popular_unread(
        cold_readers,
        histories,
        graph.citer_counts(edges.filter("src != dst")),
        "n_citers",
        k,
    )
