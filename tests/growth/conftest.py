"""Fixtures for simulating large tables with small inputs and inspecting materialized DataFrames."""

from __future__ import annotations

from collections.abc import Callable

import pytest

from citeloom import session
from citeloom.sources.scratch import materialize


@pytest.fixture
def many_tasks(spark, monkeypatch) -> Callable[[int], int]:
    """Provide a function that lowers ``TASK_ROWS`` so ``n_rows`` needs extra tasks and returns the default task count."""

    def lower_rows_per_task(n_rows: int) -> int:
        default_tasks = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        monkeypatch.setattr(session, "TASK_ROWS", n_rows / (2 * default_tasks))
        return default_tasks

    return lower_rows_per_task


@pytest.fixture
def written(monkeypatch) -> Callable[..., list]:
    """Provide a spy that records ``inspect(df)`` for each DataFrame a module subsequently materializes."""

    def spy_on_materialize(module, inspect: Callable) -> list:
        calls = []
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df, *args: calls.append(inspect(df)) or materialize(df, *args),
        )
        return calls

    return spy_on_materialize
