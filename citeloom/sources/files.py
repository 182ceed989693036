"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_size(df: DataFrame, max_files: int) -> int | None:
    """Return the total bytes in the input files of ``df``, or None if it has no files or more than ``max_files``."""
    uris = df._jdf.inputFiles()
    return (
        sum(total_size(df.sparkSession, unquote(uri)) for uri in uris)
        if 0 < len(uris) <= max_files
        else None
    )


def input_listing(df: DataFrame) -> str:
    """Return the input file paths of ``df`` as one string, avoiding a JVM call per file."""
    return df.sparkSession._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
        df._jdf.inputFiles()
    )


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def _data_file_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of the files Spark would read for a file, directory or glob."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def walk(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isFile():
                yield status.getPath().getName()
            else:
                children = fs.listStatus(status.getPath())
                yield from walk(
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                )

    return walk(fs.globStatus(hadoop_path) or [])


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` points to Parquet data rather than text files."""
    return str(path).rstrip("/").endswith(".parquet") or next(
        _data_file_names(spark, path), ""
    ).endswith(".parquet")


def digest(df: DataFrame) -> str:
    """Return a short content hash of ``df`` that is independent of row order and file layout."""
    totals = df.agg(
        count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(repr(tuple(totals)).encode()).hexdigest()[:16]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under ``path`` to detect added, removed or rewritten files without opening them."""
    listing = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    return digest(listing.select("path", "length", "modificationTime"))


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker or a report."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
