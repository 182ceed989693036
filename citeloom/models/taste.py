"""Item-to-item collaborative filtering on reading histories alone (Linden, Smith and York, 2003).

Reading logs are too sparse for latent factors to beat a popularity baseline, and scoring factors
requires a cross join of readers and papers. Instead, each read paper votes for the few papers most
often read with it, so the cost scales with the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, rint

from citeloom.operators.cocitation import top_cocited
from citeloom.operators.ordering import top_k
from citeloom.operators.unread import most_popular_unread
from citeloom.sources.scratch import materialize, release, tidy
from citeloom.sources.tables import repartition_small_input

_DEEPENING = 4


def _top_k_per_reader(scored: DataFrame, k: int) -> DataFrame:
    return top_k(scored, [desc("score"), "paper_id"], k, ["reader_id"]).select(
        "reader_id", "rk", "paper_id", "score"
    )


def _recommend_by_votes(
    targets: DataFrame, histories: DataFrame, popularity: DataFrame, k: int, depth: int
) -> DataFrame:
    """Recommend papers for the reading histories in ``targets``, with each paper voting for ``depth`` neighbours.

    Recurses with a larger ``depth`` for readers who have fewer than ``k`` results and may have more neighbours.
    """
    co_read = top_cocited(
        histories.selectExpr("reader_id AS src", "paper_id AS dst"), depth
    )
    vote = expr("n_citers / sqrt(n_readers + 2) AS vote")
    neighbours = materialize(
        co_read.join(popularity, "paper_id").select("paper_id", "rk", "other_id", vote)
    )
    scored = (
        repartition_small_input(targets)
        .join(neighbours, "paper_id")
        .groupBy("reader_id", col("other_id").alias("paper_id"))
        .agg((rint(F.sum("vote") * 1e9) / 1e9).alias("score"))
        .join(targets, ["reader_id", "paper_id"], "left_anti")
    )
    recs = materialize(_top_k_per_reader(scored, k))
    underfilled = targets.join(recs.filter(col("rk") == k), "reader_id", "left_anti")
    expandable = materialize(
        underfilled.join(neighbours.filter(col("rk") == depth), "paper_id", "left_semi")
    )
    release(neighbours)
    if expandable.isEmpty():
        return recs
    targets = materialize(targets.join(expandable, "reader_id", "left_semi"))
    co_readers = histories.join(targets, "paper_id", "left_semi")
    co_reader_histories = materialize(
        histories.join(co_readers, "reader_id", "left_semi")
    )
    expanded_recs = _recommend_by_votes(
        targets, co_reader_histories, popularity, k, depth * _DEEPENING
    )
    return recs.join(expandable, "reader_id", "left_anti").unionByName(expanded_recs)


@tidy
def recommend(histories: DataFrame, k: int, neighbours: int = 20) -> DataFrame:
    """Return ``k`` unread papers per reader as ``(reader_id, rk, paper_id, score)``.

    ``histories`` must be materialized. Each paper votes for its nearest ``neighbours``, and that limit
    grows for readers with fewer than ``k`` results. A vote is the number of common readers, damped by
    the popularity of the voting paper. Only once a reader's neighbours are exhausted is the list
    padded with the most read papers, which get negative scores.
    """
    popularity = materialize(
        histories.groupBy("paper_id").agg(count("*").alias("n_readers"))
    )
    recs = _recommend_by_votes(histories, histories, popularity, k, neighbours)
    readers = histories.select("reader_id").distinct()
    underfilled = materialize(
        readers.join(recs.filter(col("rk") == k), "reader_id", "left_anti")
    )
    excluded = histories.select("reader_id", "paper_id").union(
        recs.select("reader_id", "paper_id")
    )
    fallback = most_popular_unread(underfilled, excluded, popularity, "n_readers", k)
    padded = recs.drop("rk").unionByName(
        fallback.selectExpr("reader_id", "paper_id", "-1 / n_readers AS score")
    )
    return _top_k_per_reader(padded, k)
