"""Corpus table schemas and helpers for loading, deduplicating and partitioning documents.

Operators that compare documents use ``doc_id`` as the key. They drop rows with a null id
and resolve duplicate ids by keeping the row with the lexicographically greatest text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from citeloom.llm.arrays import is_run_start
from citeloom.session import apply_defaults
from citeloom.sources import tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Bytes of text a task processes at once. Working memory is about 30 times this size.
BLOCK_BYTES = 8 << 20

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 16


def load(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read ``columns`` (default: all) of the corpus table ``name`` from ``data_dir``."""
    path = tables.table_path(data_dir, name)
    return tables.conform_to_schema(
        tables.read_rows(spark, path), path, SCHEMAS[name], *columns
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Evaluate ``struct`` once and add the named fields as columns, replacing any with the same names."""
    tmp_col = unique_column_name(df, "whole")
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` from rows with a non-null id."""
    apply_defaults(docs.sparkSession)
    typed = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )
    return typed.filter("doc_id IS NOT NULL")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null ``doc_id``, breaking ties on the other columns."""
    row_number_col = unique_column_name(docs, "place")
    tiebreakers = [
        quoted_col(name).cast("string")
        for name in docs.columns
        if name not in ("doc_id", "text")
    ]
    window_spec = Window.partitionBy("doc_id").orderBy(desc("text"), *tiebreakers)
    ranked = docs.filter("doc_id IS NOT NULL").withColumn(
        row_number_col, row_number().over(window_spec)
    )
    return ranked.filter(col(row_number_col) == 1).drop(row_number_col)


def n_parts(df: DataFrame, total_size: float, partition_size: int) -> int:
    """Return the number of partitions needed to stay within ``partition_size``, with at least one per core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / partition_size),
    )


def group_by_partition(df: DataFrame, partition_col: str, n_groups: int) -> GroupedData:
    """Group by an int id below ``n_groups``. Groups go to tasks round-robin, as hashing so few keys causes skew."""
    groups_per_task = max(
        n_groups // int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1
    )
    return df.repartitionById(
        math.ceil(n_groups / groups_per_task), partition_col
    ).groupBy(partition_col)


def _sort_and_deduplicate_block(block: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        block, [("doc_id", "ascending"), ("text", "descending")]
    ).to_numpy()
    return block.take(order[is_run_start(block["doc_id"].to_numpy()[order])])


class DocumentBlocks:
    """Documents hash-partitioned by id into blocks of about ``block_bytes``, for multi-pass processing.

    Callbacks receive each block as a ``(doc_id, text, block)`` table sorted by id. The table is
    deterministic, so later passes and retried tasks see exactly the same words at the same positions.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        self.texts = select_texts_with_id(docs)
        row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
        self.n_bytes = self.texts.agg(F.sum(row_bytes)).first()[0] or 0
        self.count = n_parts(docs, self.n_bytes, block_bytes)

    def _grouped(self) -> GroupedData:
        block_id = pmod(xxhash64("doc_id"), lit(self.count)).cast("int")
        return group_by_partition(
            self.texts.toDF("doc_id", "text").withColumn("block", block_id),
            "block",
            self.count,
        )

    def visit(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined rows."""
        return self._grouped().applyInArrow(
            lambda block: func(_sort_and_deduplicate_block(block)), schema
        )

    def visit_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_df`` on the ``block`` column and apply ``func`` to each pair."""
        cogrouped = self._grouped().cogroup(
            group_by_partition(side_df, "block", self.count)
        )
        return cogrouped.applyInArrow(
            lambda block, side_rows: func(
                _sort_and_deduplicate_block(block), side_rows
            ),
            schema,
        )
