"""PageRank for papers: ``rank = 0.15 + 0.85 * sum(citer's rank / citer's out-degree)``.

Ranks start at 0.15 and are updated synchronously. They are not normalised, and the rank of a dangling
node (a paper that cites nothing) is not redistributed. Duplicate citations and self-citations count.

The formula is linear, so each iteration only needs to propagate the deltas from the previous one.
Citations mostly point back in time, so most papers converge quickly and become inactive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from citeloom.operators import graph
from citeloom.operators.pieces import split_by_size
from citeloom.operators.pinned import MAX_PARTITION_EDGES, CachedEdges
from citeloom.sources.scratch import materialize

RESET_PROBABILITY = 0.15
ITERATIONS = 50
TOLERANCE = 1e-4

# Iterations per Spark job, which bounds the recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 17

# Inactive papers are pruned at checkpoints, so take the first one early.
_FIRST_CHECKPOINT = 4

# To speed up convergence, the change over one period is extrapolated after a warm-up.
_WARM_UP, _PERIOD = 12, 6
_FIRST_CONVERGENCE_CHECK = 10

# Smaller deltas are on the order of the rounding error in the rank's sum.
_RANK_CHANGED = "abs(change) > 1e-14 * rank"


class Progress(NamedTuple):
    """The ``(paper_id, rank)`` rows after some iterations, and the largest change in the last one."""

    ranks: DataFrame
    iterations: int
    last_change: float


def _cache_edges(
    edges: DataFrame, reset_prob: float, by: Sequence[str] = ()
) -> CachedEdges:
    """Cache the edges with the ``share`` of source rank each propagates, plus a null-share self-loop per paper."""
    weighted_edges = graph.with_weights(edges, by).select(
        *by, "src", "dst", ((1.0 - reset_prob) * col("weight")).alias("share")
    )
    return CachedEdges(
        weighted_edges.unionByName(
            graph.self_loops(edges, by), allowMissingColumns=True
        ),
        by,
    )


def _initial_ranks(cached_edges: CachedEdges, base_rank: Column) -> DataFrame:
    self_loops = cached_edges.edges.filter("share IS NULL")
    return self_loops.select(
        *cached_edges.by, col("src").alias("paper_id"), base_rank.alias("rank")
    )


def _iterate(
    cached_edges: CachedEdges, ranks: DataFrame, base_rank: Column, iterations: int
) -> DataFrame:
    """Run ``iterations`` updates from ``ranks`` and return each paper's ``rank`` and last ``change``.

    ``base_rank`` is the constant term for the paper ``src``. The first iteration propagates full ranks, not deltas.
    """
    new_rank = F.sum(coalesce(expr("share * rank"), base_rank))
    previous_rank = expr("max(IF(share IS NULL, rank, NULL))")
    state = cached_edges.send(ranks).agg(
        new_rank.alias("rank"), (new_rank - previous_rank).alias("change")
    )

    should_send = expr(f"share IS NULL OR {_RANK_CHANGED}")
    rank = expr("sum(coalesce(share * change, rank)) AS rank")
    delta = expr("sum(coalesce(share * change, 0D)) AS change")
    for _ in range(iterations - 1):
        state = cached_edges.send(state, should_send).agg(rank, delta)
    return state


def _propagate_deltas(
    cached_edges: CachedEdges, checkpoint: DataFrame, iterations: int
) -> DataFrame:
    """Resume from a checkpointed ``_iterate`` result, shuffling only the papers that receive a delta."""
    keys = [*cached_edges.by, "paper_id"]
    checkpoint_ranks = cached_edges.rest(checkpoint, "rank")
    state = checkpoint.filter(_RANK_CHANGED)
    should_send = expr(f"share IS NULL OR {_RANK_CHANGED}")
    previous_rank = expr("max(IF(share IS NULL, rank, NULL)) AS rank")
    delta = expr("sum(coalesce(share * change, 0D)) AS change")
    for _ in range(iterations):
        updates = (
            cached_edges.send(state, should_send)
            .agg(previous_rank, delta)
            .hint("shuffle_hash")
        )
        state = updates.join(checkpoint_ranks, keys).selectExpr(
            *keys, "coalesce(rank, resting) + change AS rank", "change"
        )
    merged = state.hint("shuffle_hash").join(checkpoint_ranks, keys, "right")
    return merged.selectExpr(
        *keys, "coalesce(rank, resting) AS rank", "coalesce(change, 0D) AS change"
    )


def _run_iterations(
    edges: DataFrame,
    base_rank: Column,
    iterations: int,
    reset_prob: float,
    by: Sequence[str] = (),
) -> DataFrame:
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with _cache_edges(edges, reset_prob, by) as cached_edges:
        completed = min(iterations, _FIRST_CHECKPOINT) if cached_edges.n_edges else 1
        state = cached_edges.save(
            _iterate(
                cached_edges,
                _initial_ranks(cached_edges, base_rank),
                base_rank,
                completed,
            )
        )
        while completed < iterations and not state.filter(_RANK_CHANGED).isEmpty():
            interval = min(iterations - completed, 3 * completed, CHECKPOINT_INTERVAL)
            state, completed = (
                cached_edges.save(
                    _propagate_deltas(cached_edges, state, interval), replacing=state
                ),
                completed + interval,
            )
    return state.drop("change")


def _with_ranks(
    papers: DataFrame, ranks: DataFrame, reset_prob: float, by: Sequence[str] = ()
) -> DataFrame:
    joined = papers.join(ranks, [*by, "paper_id"], "left")
    return joined.select(
        *papers.columns, coalesce("rank", lit(reset_prob)).alias("rank")
    )


def rank_papers(
    edges: DataFrame,
    papers: DataFrame | None = None,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return the materialized ``rank`` of ``papers`` (default: all edge endpoints) after a fixed number of iterations."""
    ranks = _run_iterations(edges, lit(reset_prob), iterations, reset_prob)
    return (
        ranks if papers is None else materialize(_with_ranks(papers, ranks, reset_prob))
    )


def rank_from_history(
    edges: DataFrame,
    history: Sequence[int],
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Compute personalized PageRank seeded from ``history``, returning one row per reachable unread paper."""
    base_rank = when(col("src").isin(list(history)), reset_prob).otherwise(0.0)
    return (
        _run_iterations(edges, base_rank, iterations, reset_prob)
        .filter("rank > 0")
        .filter(~col("paper_id").isin(list(history)))
    )


def rank_until_converged(
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    start: DataFrame | None = None,
    on_progress: Callable[[Progress], None] | None = None,
    reset_prob: float = RESET_PROBABILITY,
) -> Progress:
    """Iterate until no rank changes by more than ``tolerance``, warm-starting from ``start`` if given.

    For any initial ranks, each result has a relative error of at most ``tolerance / reset_prob``.
    ``on_progress`` is called with the ranks after every checkpoint except the last.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    base_rank = lit(reset_prob)
    damping = 1.0 - reset_prob
    with _cache_edges(edges, reset_prob) as cached_edges:
        ranks = _initial_ranks(cached_edges, base_rank)
        if start is not None:
            ranks = _with_ranks(ranks.select("paper_id"), start, reset_prob)
        checkpoint, iterations, interval = None, 0, _WARM_UP
        while True:
            checkpoint = cached_edges.save(
                _iterate(cached_edges, ranks, base_rank, interval), replacing=checkpoint
            )
            ranks, iterations = checkpoint.drop("change"), iterations + interval
            max_delta = (
                checkpoint.filter(_RANK_CHANGED)
                .selectExpr("max(abs(change))")
                .first()[0]
                or 0.0
            )
            if max_delta <= tolerance:
                return Progress(ranks, iterations, max_delta)
            if on_progress:
                on_progress(Progress(ranks, iterations, max_delta))
            if iterations == _WARM_UP:
                ranks = _extrapolate(
                    ranks,
                    _iterate(cached_edges, ranks, base_rank, _PERIOD),
                    damping**_PERIOD,
                    reset_prob,
                )
                iterations, interval = iterations + _PERIOD, _FIRST_CONVERGENCE_CHECK
            else:
                interval = min(
                    math.ceil(math.log(tolerance / max_delta, damping)),
                    CHECKPOINT_INTERVAL,
                )


def _extrapolate(
    previous_ranks: DataFrame, current_ranks: DataFrame, decay: float, reset_prob: float
) -> DataFrame:
    """Extrapolate ranks, assuming each period's delta is ``decay`` times the previous one (Haveliwala et al., 2003).

    This is exact for closed cycles whose length divides the period, which are the slowest to converge.
    It roughly halves the iteration count and only changes the starting point of later iterations.
    """
    joined = current_ranks.join(
        previous_ranks.withColumnRenamed("rank", "earlier"), "paper_id"
    )
    remaining_delta = (col("rank") - col("earlier")) * (decay / (1.0 - decay))
    return joined.select(
        "paper_id",
        greatest(col("rank") + remaining_delta, lit(reset_prob)).alias("rank"),
    )


def rank_subgraphs(
    edges: DataFrame,
    members: DataFrame,
    by: str,
    iterations: int = ITERATIONS,
    reset_prob: float = RESET_PROBABILITY,
) -> DataFrame:
    """Rank many graphs at once, returning ``members`` with each one's ``rank`` within its group's ``edges``.

    Groups are first split by size. The large ones share one distributed loop. The small ones, usually
    nearly all, are distributed to tasks in a single shuffle and iterated locally. None of those exceeds
    the distributed loop's maximum edge count per partition.
    """
    small, large = split_by_size(
        edges.select(by, "src", "dst", "n_edges"), by, MAX_PARTITION_EDGES
    )
    ranks = _ranks_in_tasks(
        small, by, edges.schema[by].dataType.simpleString(), iterations, reset_prob
    )
    if large is not None:
        ranks = ranks.unionByName(
            _run_iterations(large, lit(reset_prob), iterations, reset_prob, [by])
        )
    return _with_ranks(members, ranks, reset_prob, [by])


def _ranks_in_tasks(
    batches: GroupedData, by: str, by_type: str, iterations: int, reset_prob: float
) -> DataFrame:
    """Rank each batch of small graphs as one block-diagonal system, to amortize the Python overhead."""

    def rank_batch(batch: pa.Table) -> pa.Table:
        groups = batch[by].combine_chunks().dictionary_encode()
        paper_ids, endpoints = np.unique(
            np.concatenate([batch["src"], batch["dst"]]), return_inverse=True
        )
        endpoint_groups = np.tile(groups.indices.to_numpy().astype(np.int64), 2)
        nodes, endpoints = np.unique(
            endpoint_groups * len(paper_ids) + endpoints, return_inverse=True
        )
        src, dst = np.split(endpoints, 2)
        edge_counts = batch["n_edges"].to_numpy()
        weights = edge_counts / np.bincount(src, edge_counts)[src]
        ranks = np.full(len(nodes), reset_prob)
        for _ in range(iterations):
            ranks = reset_prob + (1.0 - reset_prob) * np.bincount(
                dst, weights * ranks[src], len(nodes)
            )
        group_indices, paper_indices = np.divmod(nodes, len(paper_ids))
        return pa.table(
            {
                by: groups.dictionary.take(group_indices),
                "paper_id": paper_ids[paper_indices],
                "rank": ranks,
            }
        )

    return batches.applyInArrow(
        rank_batch, f"{by} {by_type}, paper_id bigint, rank double"
    )
