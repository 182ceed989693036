"""Evaluate rankings against citation counts, and recommendations against subsequent reads.

*Inversions* are pairs in which the earlier paper has strictly fewer citations. *Rank distance* is
the mean absolute difference between a paper's position in the list and its position by citations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from citeloom.operators import by_history
from citeloom.operators.crawls import with_citations
from citeloom.operators.ordering import (
    Order,
    max_group_size,
    number_rows,
    number_within,
)
from citeloom.sources.scratch import materialize

# Long lists are scored in blocks of at least this many positions.
MIN_BLOCK = 4096


def _citation_order() -> Order:
    return [desc("citations"), "list_position"]


def _list_metrics() -> list[Column]:
    return [
        count("*").alias("n_papers"),
        expr("avg(abs(list_position - citation_position)) AS rank_distance"),
        expr("max(IF(list_position = 1, citations, NULL)) AS top_citations"),
    ]


def score_top_lists(lists: DataFrame, counts: DataFrame, by: str) -> DataFrame:
    """Score the output of a top-k recommender, whose lists are ranked by ``rk`` and have at most k entries.

    Returns ``(by, n_papers, inversions, rank_distance, top_paper_id, top_citations)``.
    """
    entries = with_citations(
        lists.select(by, col("rk").alias("list_position"), "paper_id"), counts
    )
    citation_window = Window.partitionBy(by).orderBy(*_citation_order())
    reranked = entries.withColumn(
        "citation_position", row_number().over(citation_window)
    )
    scored = reranked.groupBy(by).agg(
        *_list_metrics(),
        min_by("paper_id", "list_position").alias("top_paper_id"),
        sort_array(collect_list(struct("list_position", "citations")))[
            "citations"
        ].alias("shown"),
    )
    inversions_per_entry = "transform(shown, (own, place) -> size(filter(slice(shown, 1, place), earlier -> earlier < own)))"
    return scored.selectExpr(
        by,
        "CAST(n_papers AS int) AS n_papers",
        f"aggregate({inversions_per_entry}, 0L, (total, n) -> total + n) AS inversions",
        "rank_distance",
        "top_paper_id",
        "top_citations",
    )


def _assign_positions(
    lists: DataFrame, counts: DataFrame, max_list_size: int
) -> DataFrame:
    entries = with_citations(lists.distinct(), counts)
    ranked = number_within(entries, ["list_id"], ["rk"], "list_position", max_list_size)
    return number_within(
        ranked, ["list_id"], _citation_order(), "citation_position", max_list_size
    )


def rerank_lists(lists: DataFrame, counts: DataFrame) -> DataFrame:
    """Deduplicate ``(list_id, rk, paper_id)`` rows and add ``citations``, ``list_position`` and ``citation_position``."""
    return _assign_positions(lists, counts, max_group_size(lists, ["list_id"]))


def score_lists(lists: DataFrame, counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Score lists of any length as ``(list_id, n_papers, rank_distance, top_citations, *extra_aggs, inversions)``."""
    max_list_size = max_group_size(lists, ["list_id"])
    return _score_entries(
        materialize(_assign_positions(lists, counts, max_list_size)),
        max_list_size,
        *extra_aggs,
    )


def score_ranking(papers: DataFrame, order: Order) -> DataFrame:
    """Score ``papers``, which must have ``citations``, as a single list under a total ``order``. Returns one row."""
    ranked = number_rows(papers, order, "list_position").select(
        "list_position", "citations"
    )
    entries = number_rows(ranked, _citation_order(), "citation_position").withColumn(
        "list_id", lit(0)
    )
    return _score_entries(entries, entries.count()).selectExpr(
        "coalesce(max(n_papers), 0) AS n_papers",
        "coalesce(max(inversions), 0) AS inversions",
        "max(rank_distance) AS rank_distance",
    )


def _score_entries(
    entries: DataFrame, max_list_size: int, *extra_aggs: Column
) -> DataFrame:
    metrics = entries.groupBy("list_id").agg(*_list_metrics(), *extra_aggs)
    return metrics.join(
        _count_inversions(entries, max_list_size), "list_id", "left"
    ).fillna(0, ["inversions"])


def _count_inversions(entries: DataFrame, max_list_size: int) -> DataFrame:
    """Count inversions exactly in O(n log n), with no task holding more than about sqrt(n) rows of a list.

    Both positions are bucketed into blocks. An inverted pair shares its list block, only its citation
    block, or neither. The first two cases are counted within the shared block, and the third from
    the entry counts in each cell of the block grid.
    """
    block_size = max(MIN_BLOCK, math.isqrt(max_list_size) + 1)
    blocks = entries.selectExpr(
        "list_id",
        "citation_position",
        f"(list_position - 1) div {block_size} AS list_block",
        f"(list_position - 1) % {block_size} AS list_offset",
        f"(citation_position - 1) div {block_size} AS citation_block",
    )
    counts = _count_within_block_inversions(blocks, "list_block", "list_offset")
    if max_list_size > block_size:
        counts = counts.union(
            _count_within_block_inversions(blocks, "citation_block", "list_block")
        ).union(_count_cross_block_inversions(blocks))
    return counts.groupBy("list_id").agg(F.sum("inversions").alias("inversions"))


def _count_within_block_inversions(
    blocks: DataFrame, block: str, value: str
) -> DataFrame:
    """Count the pairs within each block whose earlier entry, in citation order, has the larger ``value``.

    Each pair is counted at the most significant bit where the two values differ: among entries with
    the same prefix above that bit, every 0 forms an inversion with each preceding 1.
    """
    n_bits = length(F.bin(F.max(value).over(Window.partitionBy("list_id", block))))
    bit_levels = blocks.withColumn("n_bits", n_bits).selectExpr(
        "*", "explode(sequence(0, n_bits - 1)) AS level"
    )
    bits = bit_levels.selectExpr(
        "*",
        f"shiftright({value}, level + 1) AS prefix",
        f"shiftright({value}, level) & 1 AS bit",
    )
    prefix_window = Window.partitionBy("list_id", block, "level", "prefix").orderBy(
        "citation_position"
    )
    ones_before = F.sum("bit").over(
        prefix_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bits.select("list_id", ((1 - col("bit")) * ones_before).alias("inversions"))


def _count_cross_block_inversions(blocks: DataFrame) -> DataFrame:
    """Multiply each cell's count by the count in earlier list blocks and later citation blocks, using two running sums."""
    cell_keys = ["list_id", "list_block", "citation_block"]
    extents = (
        blocks.groupBy("list_id")
        .agg(F.max("list_block").alias("last"))
        .filter("last > 0")
    )
    grid_rows = extents.selectExpr(
        "list_id", "last", "explode(sequence(0L, last)) AS list_block"
    )
    empty_cells = grid_rows.repartition(
        blocks.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(
        "list_id",
        "list_block",
        "explode(sequence(0L, last)) AS citation_block",
        "0L AS n",
    )
    cells = (
        empty_cells.union(blocks.selectExpr(*cell_keys, "1L"))
        .groupBy(*cell_keys)
        .agg(F.sum("n").alias("n"))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_sum = F.sum("n").over(
        preceding_rows.partitionBy("list_id", "list_block").orderBy(
            desc("citation_block")
        )
    )
    quadrant_sum = F.sum("later_in_row").over(
        preceding_rows.partitionBy("list_id", "citation_block").orderBy("list_block")
    )
    return cells.withColumn("later_in_row", row_sum).select(
        "list_id", (col("n") * quadrant_sum).alias("inversions")
    )


def holdout_accuracy(edges: DataFrame, reads: DataFrame, cutoff: Column) -> DataFrame:
    """Measure how well reads before ``cutoff`` predict later reads, for each reader with reads in both periods."""
    grouped_reads = reads.filter("paper_id IS NOT NULL").groupBy(
        "reader_id", "paper_id"
    )
    first_reads = materialize(
        grouped_reads.agg((F.min("read_at") < cutoff).alias("is_early"))
    )
    histories = first_reads.filter("is_early").drop("is_early")
    recommendations = by_history.recommend_to_readers(
        edges, histories, by_history.LIST_LENGTH, unread_only=True
    )
    outcomes = recommendations.join(
        first_reads, ["reader_id", "paper_id"], "full"
    ).groupBy("reader_id")
    reader_counts = outcomes.agg(
        count("rk").cast("int").alias("n_recommended"),
        count_if("is_early").alias("n_early"),
        expr("count_if(NOT is_early) AS n_targets"),
        expr("CAST(count_if(rk IS NOT NULL AND NOT is_early) AS int) AS hits"),
    )
    return reader_counts.filter("n_early > 0 AND n_targets > 0").selectExpr(
        "reader_id",
        "n_recommended",
        "n_targets",
        "hits",
        "coalesce(try_divide(hits, n_recommended), 0D) AS hit_precision",
        "hits / n_targets AS hit_recall",
        "2 * hits / (n_recommended + n_targets) AS f_measure",
    )


def summarize_by_publication_year(
    papers: DataFrame, abstracts: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Return paper counts, counts of papers without a usable abstract, and recommendation share by publication year."""
    usable_abstracts = (
        abstracts.filter("text RLIKE '[A-Za-z]'")
        .selectExpr("paper_id", "true AS has_abstract")
        .distinct()
    )
    recommendation_counts = recommendations.groupBy("paper_id").count()
    yearly_counts = materialize(
        papers.filter("pub_year IS NOT NULL")
        .join(usable_abstracts, "paper_id", "left")
        .join(recommendation_counts, "paper_id", "left")
        .groupBy("pub_year")
        .agg(
            count("*").alias("n_papers"),
            expr("count_if(has_abstract IS NULL) AS n_without_abstract"),
            expr("coalesce(sum(count), 0) AS n_recommendations"),
        )
    )

    def share_of_total(count_col: str) -> Column:
        return coalesce(
            try_divide(count_col, yearly_counts.agg(F.sum(count_col)).scalar()),
            lit(0.0),
        )

    return yearly_counts.withColumns(
        {
            "paper_share": share_of_total("n_papers"),
            "recommendation_share": share_of_total("n_recommendations"),
        }
    )
