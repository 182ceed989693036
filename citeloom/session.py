"""SparkSession helpers and the Spark configuration the library relies on."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import citeloom

# Pickle task functions by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(citeloom)

_AT_START = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Jobs run many plans with shared stages and build many columns: reuse generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults also apply to externally created sessions.
_DEFAULTS = {
    # Without this, a skewed join key stays in one task whenever splitting it would require an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # IDs compress well and citation joins fan out, so even a small shuffle should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Steps materialize their output, so shuffle files can be cleaned up without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Target number of narrow rows for one task to sort or aggregate.
TASK_ROWS = 1_000_000

# Spark coalesces and splits partitions by compressed size, which does not account for join fan-out.
_SMALL_TASKS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("citeloom").config(
        map={**_AT_START, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return apply_defaults(spark)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library defaults without overriding explicitly configured settings."""
    for key, value in _DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def derive_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``settings``, leaving ``spark`` unchanged."""
    derived = spark.newSession()
    inherited = derived.conf.getAll
    overrides = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited.get(key) != value
    }
    for key, value in {**overrides, **settings}.items():
        derived.conf.set(key, str(value))
    return derived


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's default number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def session_for_row_count(spark: SparkSession, n_rows: float) -> SparkSession:
    """Return a session tuned for about ``n_rows`` output rows, scaling the partition count to bound task size."""
    n_tasks = math.ceil(n_rows / TASK_ROWS)
    if n_tasks <= spark.sparkContext.defaultParallelism:
        return spark
    n_partitions = max(n_tasks, shuffle_partitions(spark))
    return derive_session(
        spark, {**_SMALL_TASKS, "spark.sql.shuffle.partitions": n_partitions}
    )


def with_scaled_partitions(rows: DataFrame, n_rows: float | None = None) -> DataFrame:
    """Rebind ``rows`` so downstream steps run in a session tuned for ``n_rows`` (default: the row count)."""
    session = session_for_row_count(
        rows.sparkSession, rows.count() if n_rows is None else n_rows
    )
    if session is rows.sparkSession:
        return rows
    # A union uses the session of its left side, and the optimizer prunes the empty relation.
    return session.createDataFrame([], rows.schema).limit(0).union(rows)


def deal(rows: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` (round-robin if none) to bound task size for a step producing about ``n_rows`` rows.

    Also applies ``with_scaled_partitions``, so later shuffles do not fall back to too few partitions.
    """
    scaled_df = with_scaled_partitions(rows, n_rows)
    if scaled_df is not rows:
        return scaled_df.repartition(shuffle_partitions(scaled_df.sparkSession), *keys)
    return (
        rows.repartition(*keys)
        if keys
        else rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to avoid idle cores, and return their results.

    Steps inherit the caller's job group and scratch scope. If one fails, the others still run to completion.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
