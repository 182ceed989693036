"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there serves three purposes. It truncates the lineage in a way that survives
executor loss. It gives Spark accurate size statistics, so the table is broadcast only if it really is
small. And it separates an aggregation from the downstream join: adaptive query execution splits a
skewed join key only when both sides come directly from a shuffle.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citeloom.session import is_local
from citeloom.sources import files

# Spark chooses broadcast joins by file size, and dictionary encoding could make a huge table look small.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_Arguments = ParamSpec("_Arguments")

_run_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeloom-"))
    return sc.getCheckpointDir()


def _get_run_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _run_folders:
        run_dir = f"{_get_shared_dir(spark)}/citeloom-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders[app_id] = run_dir
    return _run_folders[app_id]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is valid for the lifetime of the application."""
    return f"{_get_run_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back in ``session`` (default: the session of ``df``)."""
    path = scratch_path(df.sparkSession)
    if (scope_paths := _scope.get()) is not None:
        scope_paths.append(path)
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    table = (session or df.sparkSession).read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    return table


def rebind_to_session(table: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a table returned by ``materialize`` so downstream steps use the configuration of ``session``."""
    return (
        table
        if session is table.sparkSession
        else session.read.schema(table.schema).parquet(_table_paths[table])
    )


def release(*tables: DataFrame | None) -> None:
    """Delete the files of tables returned by ``materialize``. Other arguments are ignored."""
    for table in tables:
        if table is not None and table in _table_paths:
            _remove(table.sparkSession, _table_paths.pop(table))


def advance_state(previous_state: DataFrame | None, next_state: DataFrame) -> DataFrame:
    """Materialize the next iteration's state and release the previous one."""
    table = materialize(next_state)
    release(previous_state)
    return table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Release all tables materialized in the block on exit, so they do not accumulate in long-running jobs.

    Yields a ``keep`` function that exempts a table from this scope's cleanup and returns it.
    """
    scope_paths, parent_paths = [], _scope.get()

    def keep(table: DataFrame) -> DataFrame:
        scope_paths.remove(_table_paths[table])
        if parent_paths is not None:
            parent_paths.append(_table_paths[table])
        return table

    token = _scope.set(scope_paths)
    try:
        yield keep
    finally:
        _scope.reset(token)
        for path in scope_paths:
            _remove(spark, path)


def tidy(operator: Callable[_Arguments, DataFrame]) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator to release its scratch tables on return, except those its result still reads."""

    @wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        scope_paths, parent_paths = [], _scope.get()
        token = _scope.set(scope_paths)
        try:
            result = operator(*args, **kwargs)
        finally:
            _scope.reset(token)
            if parent_paths is not None:
                parent_paths.extend(scope_paths)
        input_files = files.input_listing(result)
        for path in scope_paths:
            if path.rpartition("/")[2] not in input_files:
                _remove(result.sparkSession, path)
        return result

    return wrapper


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)
