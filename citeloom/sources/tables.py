"""Input table schemas, readers and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from citeloom.session import apply_defaults
from citeloom.sources import files
from citeloom.sources.stored import StoredTable

SCHEMAS = {
    "papers": (
        "paper_id bigint, paper_key string, title string, authors array<string>, pub_year int, "
        "venue string, field string, author_keywords array<string>"
    ),
    "abstracts": "paper_id bigint, text string, added_at timestamp",
    "citations": "src bigint, dst bigint, added_at timestamp",
    "dump_lines": "file_id bigint, line_no bigint, line string",
    "import_lines": "line_id bigint, layout string, line string",
    "term_postings": "term string, paper_id bigint",
    "keyword_requests": "request_id bigint, reader_id bigint, keywords string, asked_at timestamp",
    "reading_log": "reader_id bigint, paper_id bigint, read_at timestamp, logged_at timestamp",
    "citation_crawls": "paper_id bigint, cited_count bigint, crawled_at timestamp",
    "shown_lists": "list_id bigint, rk int, paper_id bigint, keywords string, reader_id bigint, relevant boolean",
    "outside_terms": "term string, doc_count bigint",
}

# Above this many bytes per core, a scan has enough parallelism without repartitioning.
_PARALLEL_SCAN_MIN_BYTES = 64 << 20


class InputError(ValueError):
    """Raised when a job's input is invalid."""


class SchemaError(InputError):
    """Raised when an input column is missing or its type is incompatible with the declared type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read ``columns`` (default: all) of the table ``name`` in ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name, *columns)


def read_table(spark: SparkSession, path: str, name: str, *columns: str) -> DataFrame:
    """Read ``path`` and validate the requested columns against the schema of the table ``name``."""
    return conform_to_schema(read_rows(spark, path), path, SCHEMAS[name], *columns)


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files or a stored table without schema validation."""
    stored_table = StoredTable.find(apply_defaults(spark), path)
    return stored_table.read() if stored_table else spark.read.parquet(str(path))


def conform_to_schema(
    df: DataFrame, path: str, schema: str, *columns: str
) -> DataFrame:
    """Select ``columns`` (default: all) cast to their types in the DDL ``schema``, or raise ``SchemaError``."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = {field.name: field.dataType for field in df.schema}
    required_fields = [
        expected_schema[column] for column in columns or expected_schema.names
    ]
    for field in required_fields:
        if field.name not in actual_types:
            raise SchemaError(f"{path}: column {field.name} is missing")
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            raise SchemaError(
                f"{path}: column {field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in required_fields
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    families = (
        IntegralType,
        (FloatType, DoubleType),
        (TimestampType, TimestampNTZType),
    )
    return actual == expected or any(
        isinstance(actual, family) and isinstance(expected, family)
        for family in families
    )


def values_table(
    spark: SparkSession, column: str, data_type: str, values: Iterable
) -> DataFrame:
    """Build a single-column DataFrame of the distinct ``values``, such as a reading list."""
    array = F.array(*(lit(value) for value in sorted(set(values)))).cast(
        f"array<{data_type}>"
    )
    return spark.range(0, 1, numPartitions=1).select(explode(array).alias(column))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Larger inputs are returned unchanged because their scan is already parallel.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = files.input_size(df, max_files=n_cores - 1)
    return (
        df
        if n_bytes is None or n_bytes >= n_cores * _PARALLEL_SCAN_MIN_BYTES
        else df.repartition(n_cores)
    )
