"""Text file readers that assign line numbers without forcing a whole file into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
    when,
)

from citeloom.operators.ordering import number_rows
from citeloom.session import apply_defaults
from citeloom.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the LF-delimited lines under ``path`` as ``(file, line)``, preserving carriage returns."""
    return _scan(spark, path).selectExpr("_metadata.file_path AS file", "value AS line")


def read_numbered_lines(
    spark: SparkSession, *paths: str, with_paths: bool = False
) -> DataFrame:
    """Read text files as ``(file_id, line_no, line)``, both numbers 1-based. ``with_paths`` adds a ``file`` column.

    Files are numbered in natural sort order (``2.txt`` before ``10.txt``). The ``part-NNNNN`` files
    in a directory are treated as one file, since that is how Spark writes large outputs. Lines are
    numbered within each split, then offset by the line counts of the preceding splits.
    """
    lines = materialize(
        _scan(spark, *paths).selectExpr(
            "_metadata.file_path AS part",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    splits = materialize(
        lines.groupBy("part", "split")
        .agg(F.min("serial").alias("first_serial"), count("*").alias("n_lines"))
        .withColumn("file", regexp_replace("part", r"/part-[0-9]{5}[^/]*$", ""))
    )
    file_names = splits.select(
        "file", _natural_sort_key("file").alias("sort_key")
    ).distinct()
    file_ids = number_rows(file_names, ["sort_key", "file"], "file_id")
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file").orderBy(_natural_sort_key("part"), "part", "split")
    )
    offsets = splits.withColumn(
        "shift", last_line_no - col("n_lines") - col("first_serial") + 1
    )
    return lines.join(offsets.join(file_ids, "file"), ["part", "split"]).selectExpr(
        "file_id", "serial + shift AS line_no", "line", *["file"] * with_paths
    )


def _scan(spark: SparkSession, *paths: str) -> DataFrame:
    return apply_defaults(spark).read.text(
        list(map(str, paths)), lineSep="\n", recursiveFileLookup=True
    )


def file_number_sort_key(path_col: str) -> Column:
    """Build a bigint sort key from the numbers in a file name; null if there are none or they overflow the key.

    Each number after the first is padded to four digits: ``dump-2024-1-12.txt.bz2`` gives 2024 0001 0012.
    """
    stem = substring_index(
        substring_index(regexp_replace(path_col, "%[0-9A-F]{2}", "_"), "/", -1), ".", 1
    )
    numbers = regexp_extract_all(stem, lit("[0-9]+"), 0)

    def pad_number(number: Column, index: Column) -> Column:
        return when(index == 0, number).when(length(number) <= 4, lpad(number, 4, "0"))

    return array_join(
        transform(numbers, pad_number), "", null_replacement="?"
    ).try_cast("bigint")


def _natural_sort_key(name_col: str) -> Column:
    """Build a natural sort key by zero-padding each digit sequence to 20 digits."""
    padded = regexp_replace(name_col, "([0-9]+)", "0" * 20 + "$1")
    return regexp_replace(padded, "0*([0-9]{20,})", "$1")
