"""Split a table of independent graphs by size, for either in-task or distributed iteration.

A search log yields thousands of subgraphs with a few edges each, and a few huge ones. Iterating over
all of them would shuffle the small ones dozens of times, when one shuffle can distribute them to tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, when, xxhash64

from citeloom.sources.scratch import materialize

# Maximum edge count of a graph that is batched with others in one task, and the approximate batch size.
MAX_TASK_EDGES = 250_000

# Minimum parallelism assumed when computing a task's share of the edges, regardless of the core count.
_LEAST_SHARES = 8


class GraphSizeSplit(NamedTuple):
    """Edges of the ``small`` graphs, grouped into batches of whole graphs, and edges of the ``large`` graphs, if any."""

    small: GroupedData
    large: DataFrame | None


def split_by_size(edges: DataFrame, by: str, max_lone_edges: int = 0) -> GraphSizeSplit:
    """Split the graphs in ``edges``, keyed by the column ``by``, into small and large by edge count.

    A graph too big to share a batch gets its own if it has at most ``max_lone_edges`` edges and no more
    than one task's share of all edges. Distributed iteration would not improve core utilization for it.
    """
    edges, parallelism = (
        materialize(edges),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    graph_sizes = (
        edges.groupBy(by).count().withColumn("is_big", col("count") > MAX_TASK_EDGES)
    )
    edge_totals = dict(graph_sizes.groupBy("is_big").sum("count").collect())
    batch_id = pmod(
        xxhash64(by), lit(max(parallelism, edge_totals.get(False, 0) // MAX_TASK_EDGES))
    )
    if True not in edge_totals:
        return GraphSizeSplit(
            edges.withColumn("bundle", batch_id).groupBy("bundle"), None
        )
    is_large = col("count") > min(
        max_lone_edges, sum(edge_totals.values()) // max(parallelism, _LEAST_SHARES)
    )
    oversized_graphs = materialize(
        graph_sizes.filter("is_big").select(by, is_large.alias("is_large"))
    )
    flagged_edges = edges.join(broadcast(oversized_graphs), by, "left")
    batch_id = when(isnull("is_large"), batch_id).otherwise(xxhash64(by))
    small = flagged_edges.filter("is_large IS NOT TRUE").select(
        *edges.columns, batch_id.alias("bundle")
    )
    large = (
        None
        if oversized_graphs.filter("is_large").isEmpty()
        else flagged_edges.filter("is_large").select(*edges.columns)
    )
    return GraphSizeSplit(small.groupBy("bundle"), large)
