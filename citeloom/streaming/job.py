"""Shared infrastructure for streaming jobs: file sources with explicit schemas, checkpoints and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from citeloom.session import apply_defaults, derive_session
from citeloom.sources import files
from citeloom.sources.scratch import materialize, scratch_scope
from citeloom.sources.stored import StoredTable
from citeloom.sources.tables import SCHEMAS

# Micro-batch size limits for processing a backlog. They also cap the data a hot key sends to a single task.
BATCH_BYTES = 4 << 30
BATCH_FILES = 1_000

_FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"

# Late rows are never dropped, so state cannot expire. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob:
    """A streaming job that persists its checkpoints and tables under ``store`` and resumes from them on restart.

    By default it processes all available files and returns. With a trigger interval in ``every``, such as
    ``"1 minute"``, it keeps polling for new files. A batch replayed after a restart keeps its label, and
    stored tables skip labels they have already committed, which gives exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        files_per_batch: int | None = None,
        every: str | None = None,
    ):
        self._spark = apply_defaults(spark)
        self._store = store
        self._files_per_batch = files_per_batch
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._session = derive_session(spark, _STATE_SETTINGS)
        self._side_outputs: list[DataStreamWriter] = []

    def read(self, inbox: str, table_name: str) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a stream, using the schema declared for ``table_name``."""
        reader = self._session.readStream.schema(SCHEMAS[table_name])
        if self._files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
        if files.is_file(self._spark, inbox):
            # The file source requires a directory or a glob, so convert a single file path to a glob.
            directory, separator, file_name = inbox.rpartition("/")
            inbox = f"{directory}{separator}{{{file_name}}}"
        return reader.parquet(inbox)

    def read_paths(self, inbox: str) -> DataFrame:
        """Stream the ``path`` of each file that arrives in ``inbox``, limiting the number of files per batch."""
        reader = self._session.readStream.format("binaryFile").schema(_FILE_LISTING)
        return (
            reader.option("maxFilesPerTrigger", self._files_per_batch or BATCH_FILES)
            .load(inbox)
            .select("path")
        )

    def table(
        self, name: str, schema: str, key_cols: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self._spark, f"{self._store}/{name}", schema, key_cols)

    def set_aside(self, df: DataFrame, name: str) -> None:
        """Register a side output that appends ``df`` to the Parquet directory ``name`` while the job runs."""
        writer = (
            self._writer(df, name)
            .format("parquet")
            .option("path", f"{self._store}/{name}")
        )
        self._side_outputs.append(writer)

    def run(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> None:
        """Run the job, passing each batch's materialized new or updated rows and its label to ``batch_handler``."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                batch_handler(materialize(batch, self._spark), f"batch-{batch_id}")

        main_writer = (
            self._writer(df, "main").outputMode("update").foreachBatch(process_batch)
        )
        queries = []
        try:
            for writer in (main_writer, *self._side_outputs):
                queries.append(writer.start())
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint = f"{self._store}/_checkpoints/{name}"
        return df.writeStream.trigger(**self._trigger).option(
            "checkpointLocation", checkpoint
        )
