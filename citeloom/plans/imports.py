"""Import interchange files from other collections.

``lines`` is the path to a Parquet table of import lines or to text files. Malformed lines are
written to ``quarantine/`` with their source and a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from citeloom.functions import formats
from citeloom.operators import graph, interchange, keyword_index
from citeloom.operators.ordering import number_rows
from citeloom.plans.loaders import build_job_paths
from citeloom.sources import sinks
from citeloom.sources.files import is_parquet
from citeloom.sources.inputs import read_import_lines
from citeloom.sources.tables import (
    InputError,
    read_table,
    repartition_small_input,
    table_path,
)
from citeloom.sources.text_files import read_numbered_lines


def validate_inputs(
    spark: SparkSession, lines: str, output: str, layout: str | None = None
) -> DataFrame:
    """Count skipped, valid and malformed lines per layout, and report whether a job would accept the input.

    Text files require a ``layout``: edges, adjacency, abstracts or index. Their line ids start at 1.
    """
    if is_parquet(spark, lines):
        lines_df = read_table(spark, lines, "import_lines")
    elif layout:
        numbered = number_rows(
            read_numbered_lines(spark, lines), ["file_id", "line_no"], "line_id"
        )
        lines_df = numbered.withColumn("layout", lit(layout))
    else:
        raise InputError(f"{lines}: text files need a layout")
    validated = interchange.validate_lines(repartition_small_input(lines_df))
    is_malformed = col("reason") != interchange.SKIPPED
    sinks.write_table(validated.filter(is_malformed), f"{output}/quarantine")
    first_malformed = F.min(when(is_malformed, col("line_id"))).alias(
        "first_malformed_id"
    )
    counts = validated.groupBy("layout").agg(
        *interchange.line_counts(), first_malformed
    )
    return counts.withColumn("accepted", col("n_valid") > 0)


def _load(spark: SparkSession, lines: str, layout: str, output: str) -> DataFrame:
    parsed, rejects = interchange.LAYOUT_PARSERS[layout](
        read_import_lines(spark, lines, layout)
    )
    sinks.write_table(rejects, f"{output}/quarantine")
    return parsed


def load_edge_list(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load ``src dst`` lines into the typed table ``edges/``, and return the edge count for each pair."""
    edges = _load(spark, lines, "edges", output)
    return graph.counted_edges(sinks.save_table(edges, f"{output}/edges"))


def load_adjacency(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Convert ``id ref ref`` lines to ``src dst`` lines in ``edges/``, and return the edge count for each pair."""
    edges = _load(spark, lines, "adjacency", output)
    sinks.write_lines(edges, formats.format_edge_line(), f"{output}/edges")
    return graph.counted_edges(edges)


def load_abstract_lines(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load ``id###text`` lines into the typed table ``abstracts/``."""
    abstracts = _load(spark, lines, "abstracts", output)
    return sinks.save_table(abstracts, f"{output}/abstracts")


def load_token_lists(spark: SparkSession, lines: str) -> DataFrame:
    """Parse abstract lines leniently, using the first token as the paper id and the rest as its token list."""
    return interchange.parse_token_lists(read_import_lines(spark, lines, "abstracts"))


def load_term_index(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Merge both index line formats into the table ``postings/`` and ``term###id,id`` lines in ``index/``."""
    raw_postings = _load(spark, lines, "index", output)
    postings = sinks.save_table(raw_postings.distinct(), f"{output}/postings")
    sinks.write_lines(
        keyword_index.build_posting_lists(postings),
        formats.format_index_line(),
        f"{output}/index",
    )
    return postings


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge count for each pair in the imported edge lists."""
    return load_edge_list(spark, *build_job_paths(spark, data_dir, "import_lines"))


def adjacency_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge count for each pair in the imported adjacency lines."""
    return load_adjacency(spark, *build_job_paths(spark, data_dir, "import_lines"))


def abstract_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the imported abstract lines into typed rows."""
    return load_abstract_lines(spark, *build_job_paths(spark, data_dir, "import_lines"))


def abstract_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each imported abstract line into a paper id and a list of tokens."""
    return load_token_lists(spark, table_path(data_dir, "import_lines"))


def term_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct postings from the imported index lines."""
    return load_term_index(spark, *build_job_paths(spark, data_dir, "import_lines"))


def job_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped, valid and malformed line counts and an ``accepted`` flag for each imported layout."""
    return validate_inputs(spark, *build_job_paths(spark, data_dir, "import_lines"))
