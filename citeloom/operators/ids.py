"""Assign dense integer ids to the string keys of a dump and encode its contents with those ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    sort_array,
    struct,
)

from citeloom.functions.text import rstrip
from citeloom.operators import dump
from citeloom.operators.ordering import number_rows

_APPEARANCE = ["file_id", "line_no"]


def _distinct_keys(lines: DataFrame) -> DataFrame:
    """Return each distinct key with the position of its first occurrence and its record and reference counts."""
    return (
        dump.tag_lines(lines)
        .filter(dump.has_paper_key())
        .groupBy(col("value").alias("paper_key"))
        .agg(
            F.min(struct(*_APPEARANCE)).alias("first"),
            count_if(col("tag") == dump.INDEX).alias("n_records"),
            count_if(col("tag") == dump.REFERENCE).alias("n_references"),
        )
        .select("paper_key", "first.*", "n_records", "n_references")
    )


def assign_ids(lines: DataFrame) -> DataFrame:
    """Assign sequential ids from 1 in order of each key's first occurrence as a record or a reference."""
    numbered = number_rows(_distinct_keys(lines), _APPEARANCE, "paper_id")
    return numbered.select("paper_key", "paper_id", "n_records", "n_references")


def assign_new_ids(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Assign ids to the keys missing from ``dictionary``, starting after its maximum id."""
    max_id = dictionary.agg(F.max("paper_id")).first()[0] or 0
    new_keys = (
        _distinct_keys(lines)
        .select("paper_key", *_APPEARANCE)
        .join(dictionary, "paper_key", "left_anti")
    )
    return number_rows(new_keys, _APPEARANCE, "paper_id", start=max_id + 1).select(
        "paper_key", "paper_id"
    )


def translate(df: DataFrame, dictionary: DataFrame, key: str, id_col: str) -> DataFrame:
    """Replace the ``key`` column with its id from ``dictionary``, in a column named ``id_col``."""
    ids = dictionary.select(col("paper_key").alias(key), col("paper_id").alias(id_col))
    return df.join(ids, key).drop(key)


def relabel_lines(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Drop the author, year and venue lines from the dump and replace keys with ids."""
    filtered_lines = dump.tag_lines(lines).filter(
        ~col("tag").isin(dump.AUTHORS, dump.YEAR, dump.VENUE)
    )
    lines_with_ids = translate(
        filtered_lines.filter(dump.has_paper_key()), dictionary, "value", "paper_id"
    )
    relabelled = lines_with_ids.select(
        "file_id", "line_no", concat_ws("", "tag", "paper_id").alias("line")
    )
    return relabelled.union(
        filtered_lines.filter(~dump.has_paper_key()).select(
            "file_id", "line_no", rstrip("line")
        )
    )


def numbered_abstracts(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(file_id, line_no, paper_id, text)`` for every record that has an abstract."""
    abstracts = translate(
        dump.parse_record_abstracts(lines), dictionary, "paper_key", "paper_id"
    )
    return abstracts.select(
        "file_id", "line_no", "paper_id", col("abstract").alias("text")
    )


def numbered_references(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for every reference, with its ``ref_no`` and the position of the citing record."""
    refs_with_src = translate(
        dump.parse_record_references(lines), dictionary, "paper_key", "src"
    )
    return translate(refs_with_src, dictionary, "ref_key", "dst")


def build_adjacency_lists(
    lines: DataFrame, dictionary: DataFrame, references: DataFrame
) -> DataFrame:
    """Return each record's ``src`` and its ``dsts`` in line order, given the output of ``numbered_references``."""
    ordered_dsts = sort_array(collect_list(struct("ref_no", "dst")))["dst"]
    adjacency_lists = references.groupBy("file_id", "line_no").agg(
        ordered_dsts.alias("dsts")
    )
    records = translate(
        dump.parse_record_headers(lines), dictionary, "paper_key", "src"
    )
    return records.join(adjacency_lists, ["file_id", "line_no"], "left").select(
        "file_id",
        "line_no",
        "src",
        coalesce("dsts", array().cast("array<bigint>")).alias("dsts"),
    )
