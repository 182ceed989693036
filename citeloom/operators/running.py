"""Running aggregates over arbitrarily large groups, where a plain window would sort each group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_xor, desc, expr, greatest, least, zeroifnull


class RunningAggregate(NamedTuple):
    """A forward or reverse running ``aggregate`` of ``value``, with a function to ``merge`` two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[str, str], Column]
    direction: Callable[[str], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum, which is 0 if all values up to the current row are null."""
    return RunningAggregate(
        value, F.sum, lambda local, prefix: zeroifnull(local) + zeroifnull(prefix), asc
    )


def running_xor(value: Column) -> RunningAggregate:
    """Define a cumulative bitwise XOR. Applied to hashes, it gives an order-independent digest."""
    return RunningAggregate(
        value,
        bit_xor,
        lambda local, prefix: zeroifnull(local).bitwiseXOR(zeroifnull(prefix)),
        asc,
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a cumulative maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest, asc)


def reverse_running_min(value: Column) -> RunningAggregate:
    """Define a minimum over the current and all following rows that ignores nulls."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    block_size: int,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add a running aggregate column for each entry of ``aggs``, inclusive of the current row.

    Rows are ordered by ``position_col``, an integer that must be unique within its group. Windows
    are partitioned into blocks of ``block_size`` positions, and one summary row per block
    propagates the aggregates across block boundaries.
    """
    blocks = df.withColumn("_block", expr(f"{position_col} div {block_size}"))
    keys = [*group_cols, "_block"]
    prefix_window = Window.partitionBy(*group_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_totals = []
    prefix_cols = []
    local_cols = {}
    merged_cols = {}
    for name, (value, aggregate, merge, direction) in aggs.items():
        block_totals.append(aggregate(value).alias(name))
        prefix_cols.append(
            aggregate(name)
            .over(prefix_window.orderBy(direction("_block")))
            .alias(f"_{name}")
        )
        local_cols[name] = aggregate(value).over(
            block_window.orderBy(direction(position_col))
        )
        merged_cols[name] = merge(name, f"_{name}")
    prefixes = blocks.groupBy(*keys).agg(*block_totals).select(*keys, *prefix_cols)
    return (
        blocks.withColumns(local_cols)
        .join(prefixes, keys, "left")
        .withColumns(merged_cols)
        .select(*df.columns, *aggs)
    )
