"""Top-k selection and row numbering that stay distributed when group sizes are heavily skewed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    expr,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    shiftright,
    xxhash64,
)

from citeloom.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of rows of one group to sort in a single task.
MAX_GROUP_ROWS = 1_000_000

# Floating-point scores this close count as tied, since summation order alone can cause the difference.
SCORE_TOLERANCE = 1e-9
_CELLS_PER_TOLERANCE = 25

# Up to this k, Spark automatically limits each group to k rows before the shuffle.
_MAP_SIDE_LIMIT = 1000
_SALTS = 256

# monotonically_increasing_id stores the row index in these low bits and the partition id above them.
_ROW_BITS = 33


def top_k(
    df: DataFrame, order: Order, k: int, by: Sequence[str] = (), output_col: str = "rk"
) -> DataFrame:
    """Return the first ``k`` rows per group, or overall, numbered from 1 in ``output_col``."""
    if not by and k > MAX_GROUP_ROWS:
        return (
            number_rows(df, order, output_col)
            .filter(col(output_col) <= k)
            .withColumn(output_col, col(output_col).cast("int"))
        )
    if not by:
        df = df.orderBy(*order).limit(k)
    elif k > _MAP_SIDE_LIMIT:
        salted = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_SALTS)))
        df = _top_k_by_window(salted, order, k, [*by, "_salt"], output_col).drop(
            "_salt", output_col
        )
    return _top_k_by_window(df, order, k, by, output_col)


def _top_k_by_window(
    df: DataFrame, order: Order, k: int, by: Sequence[str], output_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def top_partners(pairs: DataFrame, score_col: str, k: int) -> DataFrame:
    """Rank each paper's top ``k`` partners as ``rk``, given one scored ``(paper_id, other_id)`` row per unordered pair."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, paper_id, other_id, other_id, paper_id) AS (paper_id, other_id)",
        score_col,
    )
    return top_k(
        symmetric_pairs, [desc(score_col), "other_id"], k, ["paper_id"]
    ).select("paper_id", "rk", "other_id", score_col)


def top_papers(
    df: DataFrame, score_col: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Rank the top ``k`` papers by floating-point score as ``rk``, breaking near-ties by ``paper_id``.

    The highest remaining score ties with all scores within the tolerance, so the result for a smaller ``k``
    is always a prefix of that for a larger one. Scores are quantized into narrow buckets. Candidates are
    limited to ``k`` rows per bucket, and to the buckets down to one tolerance below the ``k``-th row.
    """
    bucketed = df.withColumn(
        "_cell", rint(col(score_col) * (_CELLS_PER_TOLERANCE / SCORE_TOLERANCE))
    )
    top_per_bucket = top_k(bucketed, ["paper_id"], k, [*by, "_cell"]).drop("rk")
    candidates = top_k(
        top_per_bucket, [desc("_cell"), "paper_id"], (_CELLS_PER_TOLERANCE + 2) * k, by
    ).drop("rk")
    score_window = Window.partitionBy(*by).orderBy(desc("_cell"), "paper_id")
    tier_merge_expr = f"(best, cell) -> IF(cell >= _cell AND best - cell > {_CELLS_PER_TOLERANCE}, cell, best)"
    tiers = (
        candidates.withColumn("_gap", lag("_cell").over(score_window) - col("_cell"))
        .withColumn(
            "_chain", count_if(col("_gap") > _CELLS_PER_TOLERANCE).over(score_window)
        )
        .withColumn(
            "_cells", collect_set("_cell").over(Window.partitionBy(*by, "_chain"))
        )
        .withColumn(
            "_tier",
            expr(
                f"aggregate(sort_array(_cells, false), double('inf'), {tier_merge_expr})"
            ),
        )
    )
    return _top_k_by_window(tiers, [desc("_tier"), "paper_id"], k, by, "rk").select(
        *df.columns, "rk"
    )


def number_rows(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, which must be a total ordering.

    The rows are sorted across the cluster and materialized, so a task retry cannot change the
    numbering. Only one count per partition is collected, to compute the partition offsets.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset = get(
        expr(f"array({', '.join(f'{number}L' for number in offsets)})"), partition_id
    )
    return with_ids.withColumn(
        output_col, offset + col("_serial") % (1 << _ROW_BITS)
    ).drop("_serial")


def max_group_size(df: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 for empty input."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def number_within(
    df: DataFrame, by: Sequence[str], order: Order, output_col: str, max_size: int
) -> DataFrame:
    """Number the rows of each group from 1. ``max_size`` is an upper bound on the group size.

    If a group may be too large for one task, the rows are numbered globally, which spreads that
    group over many tasks, and each group's starting offset is then subtracted.
    """
    if not by:
        return number_rows(df, order, output_col)
    if max_size <= MAX_GROUP_ROWS:
        return df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"),
        )
    numbered = number_rows(df, [*by, *order], output_col)
    group_offsets = materialize(
        numbered.groupBy(*by).agg(F.min(output_col).alias("_start"))
    )
    return (
        numbered.join(group_offsets, list(by))
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )
