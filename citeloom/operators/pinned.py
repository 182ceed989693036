"""Edges that are partitioned and cached once, then joined with per-paper state in each iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from citeloom.session import derive_session
from citeloom.sources.scratch import materialize, release, rebind_to_session

# The minimum partition size justifies the overhead of a task. Up to the maximum, the state of a
# partition's source vertices fits in a hash table.
MIN_PARTITION_EDGES = 25_000
MAX_PARTITION_EDGES = 2_000_000

# Every iteration has the same known plan, so re-optimizing each one costs more than it saves. Disabling
# stage ids in class names and class loader isolation lets the iterations reuse generated code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def _partition_count(spark: SparkSession, n_edges: int) -> int:
    """Choose a partition count from the edge count, ignoring the session's shuffle partition setting."""
    useful_parallelism = min(
        n_edges // MIN_PARTITION_EDGES, spark.sparkContext.defaultParallelism
    )
    return max(2, useful_parallelism, math.ceil(n_edges / MAX_PARTITION_EDGES))


class CachedEdges:
    """Edges partitioned by source vertex and cached for the duration of a ``with`` block.

    State grouped by ``(*by, paper_id)`` is co-partitioned with the edges, so an iteration shuffles
    only its aggregated messages and never the edges. To handle skew, a source with more edges
    than fit in a partition is split into shards, and its state is replicated to each shard.
    """

    def __init__(self, edges: DataFrame, by: Sequence[str] = ()):
        self.by = list(by)
        self._spark = edges.sparkSession
        session = derive_session(self._spark, _LOOP_SETTINGS)
        self._table = materialize(edges, session)
        self._resting: DataFrame | None = None

        self.n_edges = self._table.count()
        n_partitions = _partition_count(self._spark, self.n_edges)
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)

        self._hubs = self._find_hubs(
            max(MIN_PARTITION_EDGES, self.n_edges // n_partitions)
        )
        sharded, shared_keys = self._table, self.by
        if self._hubs is not None:
            shard = pmod(xxhash64("dst"), coalesce("n_shards", lit(1)))
            sharded, shared_keys = self._with_shard(sharded, "src", shard), [
                *by,
                "shard",
            ]
        self.edges = (
            sharded.repartition(n_partitions, *shared_keys, "src")
            .sortWithinPartitions(*shared_keys, "src")
            .persist()
        )

        # Rename the join keys shared with the state once here, rather than in every iteration.
        self._outgoing = self.edges.withColumnsRenamed(
            {key: f"edge_{key}" for key in shared_keys}
        )
        self._from_sender = expr(
            " AND ".join(
                [*(f"edge_{key} = {key}" for key in shared_keys), "src = paper_id"]
            )
        )
        self._receiver = [*map(col, by), col("dst").alias("paper_id")]

    def _find_hubs(self, edges_per_partition: int) -> DataFrame | None:
        """Find sources whose edges exceed a partition. There are fewer hubs than partitions, so broadcasting is safe."""
        if self.n_edges <= edges_per_partition:
            return None
        hubs = (
            self._table.groupBy(*self.by, "src")
            .count()
            .filter(col("count") > edges_per_partition)
        )
        if hubs.count() == 0:
            return None
        n_shards = ceil(4 * col("count") / edges_per_partition)
        return broadcast(
            materialize(hubs.select(*self.by, "src", n_shards.alias("n_shards")))
        )

    def _with_shard(self, df: DataFrame, src_col: str, shard: Column) -> DataFrame:
        with_shard_counts = df.join(
            self._hubs.withColumnRenamed("src", src_col), [*self.by, src_col], "left"
        )
        return with_shard_counts.withColumn("shard", shard).drop("n_shards")

    def messages(self, state: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Join each edge with the state of its source vertex, optionally filtering by ``predicate``."""
        if self._hubs is not None:
            state = self._with_shard(
                state,
                "paper_id",
                expr("explode(sequence(0, coalesce(n_shards, 1) - 1))"),
            )
        join_condition = (
            self._from_sender if predicate is None else self._from_sender & predicate
        )
        return self._outgoing.join(state.hint("shuffle_hash"), join_condition)

    def send(self, state: DataFrame, predicate: Column | None = None) -> GroupedData:
        """Group the ``messages`` by destination vertex, aliased as ``paper_id``."""
        return self.messages(state, predicate).groupBy(*self._receiver)

    def rest(self, checkpoint: DataFrame, value_col: str) -> DataFrame:
        """Cache one checkpoint column as ``resting``, co-partitioned with the edges, replacing the previous one.

        Destination vertices look it up without a shuffle, so iterations can omit papers that receive no messages.
        """
        if self._resting is not None:
            self._resting.unpersist()
        keys = [*self.by, "paper_id"]
        values = rebind_to_session(checkpoint, self._table.sparkSession).select(
            *keys, col(value_col).alias("resting")
        )
        self._resting = values.repartition(*keys).persist()
        return self._resting

    def save(self, state: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Checkpoint ``state`` to a scratch table that outlives the ``with`` block, and release ``replacing``."""
        checkpoint = materialize(state, self._spark)
        release(replacing)
        return checkpoint

    def __enter__(self) -> CachedEdges:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.edges.unpersist()
        if self._resting is not None:
            self._resting.unpersist()
        release(self._table)
