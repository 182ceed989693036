"""Mutable, versioned tables backed by plain Parquet.

Each write goes to a new directory and becomes visible only once its commit file is complete, so a crash
at any point leaves the previous snapshot readable. The latest commit file lists all live directories, so
reads and writes never replay the history. A write whose label has already been committed is skipped,
which makes batch replays idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from citeloom.session import with_scaled_partitions
from citeloom.sources import files

# Each write stores only a delta. Newer versions are compacted once a read would scan more directories than this.
MAX_LIVE_VERSIONS = 16

# Maximum number of lookup values to push down to the scan, which enables data skipping on a sorted table.
MAX_PUSHED_VALUES = 1_000


class Version(NamedTuple):
    """A committed write that supersedes all earlier versions numbered ``first`` or higher."""

    number: int
    first: int
    label: str
    folder: str


class StoredTable:
    """A table at ``path`` with a DDL ``schema``. Supports upserts given non-null ``key`` columns, otherwise appends.

    Data files are sorted by the first column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.key = list(key)
        self._fields = StructType.fromDDL(schema)

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Return the stored table at ``path``, or None if the path does not contain one."""
        definition = (
            None
            if files.is_file(spark, path)
            else files.read_note(spark, f"{path}/_table.json")
        )
        return cls(spark, path, **json.loads(definition)) if definition else None

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first."""
        number = self._note("_newest")
        if number is None:
            number = max(
                len(files.child_names(self.spark, f"{self.path}/_commits")) - 1, 0
            )
        live = self._live_after(number)
        while next_live := self._live_after(number + 1):
            number, live = number + 1, next_live
        return live

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        latest_number = max(
            (version.number for version in self.live_versions()), default=0
        )
        return [self._live_after(number)[-1] for number in range(1, latest_number + 1)]

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        number = self._note(f"_labels/{label}") if label else None
        return number is not None and any(
            version.label == label for version in self._live_after(number)
        )

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid and unchanged after later writes."""
        live = self.live_versions()
        if not live:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._fields
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self._merged(live).filter("NOT _deleted").select(*self._fields.names)

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows whose first column matches a value in the single-column ``lookup_keys``."""
        column = self._fields.names[0]
        values = lookup_keys.distinct().take(MAX_PUSHED_VALUES + 1)
        if len(values) > MAX_PUSHED_VALUES:
            live = self.live_versions()
            df = with_scaled_partitions(
                self.read(), self._scan(live).count() if live else 0
            )
            return df.join(lookup_keys.toDF(column).distinct(), column, "left_semi")
        return self.read().filter(col(column).isin([row[0] for row in values]))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table's contents with ``df``."""
        self._commit(self._flagged(df), label, first=1)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` to a table that has no key."""
        self.upsert(df, label)

    def upsert(
        self, df: DataFrame, label: str = "", delete: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the keys in ``delete``, which must not also appear in ``df``."""
        changes = self._flagged(df)
        if delete is not None:
            tombstones = delete.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, label)
        self._compact()

    def superseded(self) -> list[str]:
        """Return the directories the current snapshot no longer references, for a retention job to delete."""
        live = self.live_versions()
        return [version.folder for version in self.versions() if version not in live]

    def _compact(self) -> None:
        """Compact from the oldest version no larger than all newer ones combined, to limit write amplification."""
        live = self.live_versions()
        if len(live) > MAX_LIVE_VERSIONS:
            sizes = [files.total_size(self.spark, version.folder) for version in live]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(live) - 2,
            )
            merged = self._merged(live[start:]).repartitionByRange(
                *self._fields.names[:2]
            )
            self._commit(merged, label="", first=live[start].first)

    def _note(self, name: str) -> Any:
        """Return the value in a metadata file, or None if the file is missing or was truncated by a crash."""
        try:
            return json.loads(files.read_note(self.spark, f"{self.path}/{name}") or "")[
                "value"
            ]
        except json.JSONDecodeError:
            return None

    def _write_note(self, name: str, value: object) -> None:
        files.write_note(
            self.spark, f"{self.path}/{name}", json.dumps({"value": value})
        )

    def _live_after(self, number: int) -> list[Version]:
        names = (name.split(".") for name in self._note(f"_commits/{number:09d}") or [])
        return [
            Version(
                int(parts[0]), int(parts[1]), parts[2], f"{self.path}/{'.'.join(parts)}"
            )
            for parts in names
        ]

    def _merged(self, versions: list[Version]) -> DataFrame:
        """Return the latest row per key. The oldest version, usually the largest, is anti-joined to avoid a sort."""
        if not self.key or len(versions) == 1:
            return self._scan(versions)
        deltas = self._scan(versions[1:])
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        unchanged = self._scan(versions[:1]).join(
            deltas.select(*self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(
            deltas.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, _version int"
        )
        return reader.parquet(*(version.folder for version in versions))

    def _flagged(self, df: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._fields
        )
        return df.selectExpr(*cast_exprs, "false AS _deleted")

    def _commit(self, df: DataFrame, label: str, first: int | None = None) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if self.has_label(label):
            return
        live = self.live_versions()
        if not live:
            definition = json.dumps({"schema": self.schema, "key": self.key})
            files.write_note(self.spark, f"{self.path}/_table.json", definition)
        number = live[-1].number + 1 if live else 1
        dir_name = f"{number:09d}.{first or number}.{label}.{uuid.uuid4().hex[:8]}"
        sorted_df = df.withColumn("_version", lit(number)).sortWithinPartitions(
            self._fields.names[0]
        )
        sorted_df.write.parquet(f"{self.path}/{dir_name}")
        if label:
            self._write_note(f"_labels/{label}", number)
        retained_dirs = [
            version.folder.rpartition("/")[2]
            for version in live
            if version.number < (first or number)
        ]
        self._write_note(f"_commits/{number:09d}", [*retained_dirs, dir_name])
        self._write_note("_newest", number)
