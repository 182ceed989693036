"""Helpers for inspecting the shuffles in a query plan."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def shuffles(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        rows.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def shuffle_tasks(rows: DataFrame) -> int:
    """Return the partition count used by shuffles that do not set one explicitly."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
