"""Fixity auditing of WARC replicas using Merkle trees.

Records are the leaves, followed by ordered offset ranges, files, file buckets (``shelf``) and the
root. Each parent is the hash of its children, so replicas with matching roots are identical. Otherwise,
the audit descends only into mismatched subtrees and re-reads only the mismatched records.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from citeloom.llm.warc import resolve_folder_uri, hash_records, inspect_record
from citeloom.session import apply_defaults
from citeloom.sources.scratch import advance_state, materialize, release

# Key columns of a tree node. Higher levels set the finer-grained keys to an empty string or zero.
_NODE_KEYS = ["shelf", "file", "offset"]

# These bound the fan-out per node: on the order of a thousand records, 256 ranges, and 1/4096 of the files.
_RANGE_BYTES = (64 << 10, 16 << 20)
_N_FILE_BUCKETS = 4096

_REPORT_SCHEMA = "file string, offset bigint, replica string, length bigint, state string, url string"


def _parent_keys_by_level() -> list[list[Column]]:
    """Return the parent key expressions for each tree level, from the leaves up."""
    bucket, file, offset = map(col, _NODE_KEYS)
    no_file, zero = lit(""), lit(0).cast("bigint")
    keys_by_level = [(bucket, file, offset - offset % size) for size in _RANGE_BYTES]
    keys_by_level += [
        (bucket, file, zero),
        (bucket, no_file, zero),
        (zero, no_file, zero),
    ]
    return [
        [key.alias(name) for key, name in zip(keys, _NODE_KEYS)]
        for keys in keys_by_level
    ]


def build_merkle_trees(records: DataFrame) -> list[DataFrame]:
    """Build each replica's tree as ``(replica, shelf, file, offset, length, digest)`` levels, from leaves to roots."""
    levels = [
        materialize(
            records.withColumn("shelf", pmod(xxhash64("file"), lit(_N_FILE_BUCKETS)))
        )
    ]
    children_json = to_json(sort_array(collect_list("child")))
    for parent_keys in _parent_keys_by_level():
        child_nodes = levels[-1].select(
            "replica",
            *parent_keys,
            "length",
            struct(*_NODE_KEYS, "digest").alias("child"),
        )
        aggregations = F.sum("length").alias("length"), unhex(
            sha2(children_json, 256)
        ).alias("digest")
        levels.append(
            materialize(child_nodes.groupBy("replica", *_NODE_KEYS).agg(*aggregations))
        )
    return levels


def find_mismatched_records(levels: Sequence[DataFrame], n_replicas: int) -> DataFrame:
    """Traverse the trees top-down and return ``(file, offset)`` for records that differ across replicas."""

    def find_mismatched_nodes(nodes: DataFrame) -> DataFrame:
        replicas_match = (count("*") == n_replicas) & (
            F.min("digest") == F.max("digest")
        )
        return (
            nodes.groupBy(*_NODE_KEYS)
            .agg(replicas_match.alias("agree"))
            .filter("NOT agree")
            .select(*_NODE_KEYS)
        )

    mismatches = materialize(find_mismatched_nodes(levels[-1]))
    for nodes, parent_keys in zip(
        reversed(levels[:-1]), reversed(_parent_keys_by_level())
    ):
        if mismatches.isEmpty():
            break
        mismatched_parents = mismatches.select(struct(*_NODE_KEYS).alias("parent"))
        child_nodes = nodes.withColumn("parent", struct(*parent_keys)).join(
            mismatched_parents, "parent", "left_semi"
        )
        mismatches = advance_state(mismatches, find_mismatched_nodes(child_nodes))
    return mismatches.select("file", "offset")


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], split_bytes: int = 64 << 20
) -> DataFrame:
    """Compare named replica folders and return ``(file, offset, replica, length, state, url)`` per mismatch and replica.

    ``state`` is 'intact', 'trailing_bytes' or 'damaged', based on the record's own checksum. If a replica
    has no record at that offset, it is 'absent', or 'moved' if the same bytes occur elsewhere in the
    file, e.g. after an insertion. ``url`` is taken from any valid copy. Identical replicas, including
    empty ones, produce no rows. For a missing or empty file, every record is reported as absent.
    """
    if len(replicas) < 2:
        raise ValueError("an audit compares at least two replicas")
    apply_defaults(spark)
    scans = (
        hash_records(spark, replicas[name], split_bytes).withColumn(
            "replica", lit(name)
        )
        for name in replicas
    )
    levels = build_merkle_trees(reduce(DataFrame.union, scans))
    mismatches = levels[0].join(
        find_mismatched_records(levels, len(replicas)), ["file", "offset"], "left_semi"
    )
    uris = {name: resolve_folder_uri(spark, path) for name, path in replicas.items()}
    present = materialize(_inspect_records(mismatches, uris))
    release(*levels)

    expected = present.withColumn("replica", explode(lit(list(replicas))))
    missing = expected.join(present, ["file", "offset", "replica"], "left_anti")
    present_digests = (
        present.select("file", "replica", "digest")
        .distinct()
        .withColumn("is_held", lit(True))
    )
    missing_states = missing.join(
        present_digests, ["file", "replica", "digest"], "left"
    ).groupBy("file", "offset", "replica")
    missing_states = missing_states.agg(
        expr("IF(bool_or(is_held), 'moved', 'absent') AS state")
    )
    report = present.drop("digest").unionByName(
        missing_states, allowMissingColumns=True
    )
    return report.withColumn(
        "url", coalesce("url", F.max("url").over(Window.partitionBy("file", "offset")))
    )


def _inspect_records(records: DataFrame, uris: Mapping[str, str]) -> DataFrame:
    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for (replica, name), file_records in groupby(
                batch.to_pylist(), itemgetter("replica", "file")
            ):
                filesystem, root = FileSystem.from_uri(uris[replica])
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    results += [
                        inspect_record(file, record["offset"], record["length"])
                        for record in file_records
                    ]
            states, urls = (pa.array(values, pa.string()) for values in zip(*results))
            yield batch.append_column("state", states).append_column("url", urls)

    partitioned = records.select(
        "digest", "file", "offset", "replica", "length"
    ).repartition("replica", "file", expr(f"offset div {_RANGE_BYTES[-1]}"))
    return partitioned.sortWithinPartitions("replica", "file", "offset").mapInArrow(
        inspect_batches, f"digest binary, {_REPORT_SCHEMA}"
    )
