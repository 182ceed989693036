"""Select the top unread papers from a shared ranking, without cross joining readers with the full ranking."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence, struct

from citeloom.operators.ordering import top_k
from citeloom.sources.scratch import materialize, tidy

_FIRST_DEPTH_FACTOR = 4
_DEEPENING = 8
_PAGE = 4096


class TopRankings(NamedTuple):
    """The top ``depth`` papers of each ranking, keyed by the ``by`` columns, with their rank in ``place``."""

    rows: DataFrame
    by: list[str]
    depth: int

    def offered_to(self, askers: DataFrame) -> DataFrame:
        """Join each requester to the top papers of its ranking, distributing deep rankings across tasks by page."""
        pages = askers.withColumn(
            "page", explode(sequence(lit(0), lit(math.ceil(self.depth / _PAGE) - 1)))
        )
        if self.depth > _PAGE:
            pages = pages.repartition(
                askers.sparkSession.sparkContext.defaultParallelism
            )
        ranks = expr(
            f"sequence(page * {_PAGE} + 1, least((page + 1) * {_PAGE}, {self.depth}))"
        )
        return (
            pages.withColumn("place", explode(ranks))
            .drop("page")
            .join(self.rows, [*self.by, "place"])
        )


# Returns, for each requester, the top papers of their ranking that they have not read.
UnreadFilter = Callable[[DataFrame, TopRankings], DataFrame]


def exclude_history(histories: DataFrame) -> UnreadFilter:
    """Build a filter that excludes each reader's papers in ``histories``. Requesters must have a ``reader_id``."""
    return lambda readers, rankings: rankings.offered_to(readers).join(
        histories, ["reader_id", "paper_id"], "left_anti"
    )


def exclude_read_before_request(reads: DataFrame) -> UnreadFilter:
    """Build a filter that excludes papers read before a request's ``asked_at``. Its ``reader_id`` may be null.

    Papers read before a reader's earliest pending request are filtered out once for all their requests.
    This avoids a cost of reads times requests for heavily used shared accounts.
    """
    first_reads = materialize(
        reads.groupBy("reader_id", "paper_id").agg(
            F.min("read_at").alias("first_read_at")
        )
    )
    is_unread = "(first_read_at < asked_at) IS NOT true"

    def filter_unread(requests: DataFrame, rankings: TopRankings) -> DataFrame:
        keys = ["reader_id", *rankings.by]
        earliest = requests.groupBy(*keys).agg(F.min("asked_at").alias("asked_at"))
        candidates = (
            rankings.offered_to(earliest)
            .join(first_reads, ["reader_id", "paper_id"], "left")
            .filter(is_unread)
        )
        requests, candidates = (
            df.withColumn("search", struct(*keys)) for df in (requests, candidates)
        )
        return (
            requests.join(candidates.drop(*keys, "asked_at"), "search")
            .filter(is_unread)
            .drop("search", "first_read_at")
        )

    return filter_unread


@tidy
def first_unread(
    askers: DataFrame,
    asker: str,
    best: Callable[[int], DataFrame],
    unread: UnreadFilter,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unread papers, ranked in ``rk``, for each row of ``askers`` (keyed by column ``asker``).

    ``best(depth)`` returns the top rows of every ranking, numbered in ``rk``; the columns it shares
    with ``askers`` are the join keys. Each requester starts with a small multiple of ``k`` candidates.
    Only those with fewer than ``k`` results are retried at a greater depth, until their ranking is
    exhausted, so the result is exact for any history size.
    """
    completed, depth = [], _FIRST_DEPTH_FACTOR * k
    while True:
        rankings = materialize(best(depth).withColumnRenamed("rk", "place"))
        join_keys = [column for column in askers.columns if column in rankings.columns]
        top_unread = materialize(
            top_k(
                unread(askers, TopRankings(rankings, join_keys, depth)),
                ["place"],
                k,
                [asker],
            )
        )
        incomplete = askers.join(top_unread.filter(col("rk") == k), asker, "left_anti")
        truncated_rankings = rankings.filter(col("place") == depth)
        askers = materialize(
            incomplete.join(truncated_rankings, join_keys, "left_semi")
            if join_keys
            else incomplete
        )
        if askers.isEmpty() or truncated_rankings.isEmpty():
            return reduce(DataFrame.unionByName, completed, top_unread)
        completed.append(top_unread.join(askers, asker, "left_anti"))
        depth *= _DEEPENING


def most_popular_unread(
    readers: DataFrame,
    histories: DataFrame,
    popularity: DataFrame,
    metric_col: str,
    k: int,
) -> DataFrame:
    """Return each reader's top ``k`` unread papers by ``metric_col``, breaking ties by ascending paper id."""

    def get_most_popular(depth: int) -> DataFrame:
        return top_k(popularity, [desc(metric_col), "paper_id"], depth)

    top_unread = first_unread(
        readers.select("reader_id"),
        "reader_id",
        get_most_popular,
        exclude_history(histories),
        k,
    )
    return top_unread.select("reader_id", "rk", "paper_id", metric_col)
