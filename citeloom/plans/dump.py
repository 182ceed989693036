"""Preprocessing plans for a raw tagged dump: ids, abstracts, the citation graph, typed records and validation.

``dump`` is the path to a Parquet table of lines, or to text files with LF or CRLF line endings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions import formats
from citeloom.operators import ids
from citeloom.operators.dump import find_defects, parse_records
from citeloom.plans.loaders import build_job_paths
from citeloom.sources import sinks
from citeloom.sources.inputs import read_dump
from citeloom.sources.scratch import materialize


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    sinks.write_lines(dictionary, formats.format_dictionary_line(), path)


def number_keys(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Assign each key a dense id in order of first appearance, and write ``key,id`` lines to ``dictionary/``."""
    dictionary = ids.assign_ids(read_dump(spark, dump))
    write_dictionary(dictionary, f"{output}/dictionary")
    return dictionary


def relabel_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Write a compact dump with integer ids to ``dump/``, in line order, and the id mapping to ``dictionary/``."""
    lines = read_dump(spark, dump)
    dictionary = ids.assign_ids(lines)
    relabelled_lines = ids.relabel_lines(lines, dictionary)
    write_dictionary(dictionary, f"{output}/dictionary")
    sinks.write_dump(relabelled_lines, f"{output}/dump")
    return relabelled_lines


def extract_abstracts(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Write each record's abstract to ``abstracts/`` as ``id###text`` lines, the input to the keyword index."""
    lines = read_dump(spark, dump)
    abstracts = materialize(ids.numbered_abstracts(lines, ids.assign_ids(lines)))
    sinks.write_lines(abstracts, formats.format_abstract_line(), f"{output}/abstracts")
    return abstracts


def extract_graph(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Write the citation graph as ``id ref ref`` lines to ``adjacency/`` and as ``src dst`` lines to ``edges/``."""
    lines = read_dump(spark, dump)
    dictionary = ids.assign_ids(lines)
    references = materialize(ids.numbered_references(lines, dictionary))
    adjacency = materialize(ids.build_adjacency_lists(lines, dictionary, references))
    sinks.write_lines(references, formats.format_edge_line(), f"{output}/edges")
    sinks.write_lines(adjacency, formats.format_adjacency_line(), f"{output}/adjacency")
    return adjacency


def parse_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Parse each record's metadata, references and abstract, and write the typed table ``records/``."""
    return sinks.save_table(parse_records(read_dump(spark, dump)), f"{output}/records")


def validate_dump(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Write each invalid line with its text and defect type to ``defects/``, and report counts per defect type."""
    defects = sinks.save_table(
        find_defects(read_dump(spark, dump)), f"{output}/defects"
    )
    sinks.write_supported_papers(
        spark, output, dict(defects.groupBy("defect").count().collect())
    )
    return defects.drop("line")


def dump_id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key in the dump with its dense id, record count and incoming reference count."""
    return number_keys(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def dump_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump with keys replaced by ids and the author, year and venue lines removed."""
    return relabel_dump(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def dump_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump record's abstract with its paper id."""
    return extract_abstracts(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def dump_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump record's adjacency list of cited paper ids, preserving reference order."""
    return extract_graph(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump into one typed row per record."""
    return parse_dump(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and defect type of each invalid line in the dump."""
    return validate_dump(spark, *build_job_paths(spark, data_dir, "dump_lines"))
