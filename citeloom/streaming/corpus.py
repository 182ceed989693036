"""Streaming jobs that incrementally update paper records and term statistics from dump files and abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log10,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from citeloom.operators import dump, tfidf
from citeloom.plans.loaders import build_job_paths
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import SCHEMAS
from citeloom.sources.text_files import file_number_sort_key, read_numbered_lines
from citeloom.streaming.job import StreamJob

_RECORDS = (
    "paper_key string, n_records bigint, file_id bigint, file string, line_no bigint, refs array<string>, "
    "has_abstract boolean"
)
_WRITTEN_AT = "_metadata.file_modification_time"


def ingest_dump(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    text: bool = False,
) -> DataFrame:
    """Upsert each paper key's record count and latest record into ``records/``, regardless of arrival order.

    A dump file must be complete on arrival, though its lines may span several Parquet files. With ``text``,
    the inbox contains raw dump files. Each is parsed independently, and its ``file_id`` is derived from the
    numbers in its name, with ties broken by file name. Files whose names have no valid number are
    listed in ``quarantine/`` and do not block other files.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    records = job.table("records", _RECORDS, ["paper_key"])

    def upsert_records(batch: DataFrame, label: str) -> None:
        batch = materialize(batch.withColumn("n_records", lit(1)))
        order_cols = ["file_id", "file", "line_no"]
        latest_record = max_by(
            struct(*order_cols, "refs", "has_abstract"), struct(*order_cols)
        )
        grouped = (
            records.look_up(batch.select("paper_key"))
            .unionByName(batch)
            .groupBy("paper_key")
        )
        updates = grouped.agg(
            F.sum("n_records").alias("n_records"), latest_record.alias("last")
        )
        records.upsert(updates.select("paper_key", "n_records", "last.*"), label)

    def process_text_batch(batch: DataFrame, label: str) -> None:
        has_file_number = file_number_sort_key("path").isNotNull()
        if not (invalid_files := batch.filter(~has_file_number)).isEmpty():
            quarantine = job.table("quarantine", "path string, reason string")
            quarantine.append(
                invalid_files.withColumn("reason", lit("no_usable_number")), label
            )
        if paths := [row.path for row in batch.filter(has_file_number).collect()]:
            lines = read_numbered_lines(spark, *paths, with_paths=True)
            file_names = lines.select("file_id", "file").distinct()
            outlines = dump.parse_record_outlines(lines.drop("file")).join(
                file_names, "file_id"
            )
            upsert_records(
                outlines.withColumn("file_id", file_number_sort_key("file")), label
            )

    def process_parquet_batch(batch: DataFrame, label: str) -> None:
        """Fully ingest dump files first seen in this batch. Their remaining lines cannot be in older Parquet files."""
        ingested_files = job.table("taken_files", "file_id bigint")
        new_files = materialize(
            batch.select("file_id")
            .distinct()
            .join(ingested_files.read(), "file_id", "left_anti")
        )
        min_mtime = timestamp_micros(lit(batch.agg(F.min("written_at")).first()[0]))
        recent_lines = (
            spark.read.schema(SCHEMAS["dump_lines"])
            .parquet(inbox)
            .filter(col(_WRITTEN_AT) >= min_mtime)
        )
        lines = recent_lines.join(new_files, "file_id", "left_semi")
        upsert_records(
            dump.parse_record_outlines(lines).withColumn("file", lit("")), label
        )
        ingested_files.append(new_files, label)

    if text:
        job.run(job.read_paths(inbox), process_text_batch)
    else:
        line_stream = job.read(inbox, "dump_lines").select(
            "file_id", unix_micros(_WRITTEN_AT).alias("written_at")
        )
        job.run(line_stream, process_parquet_batch)
    return records.read().drop("file")


def track_document_frequencies(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``term_counts/`` and ``corpus_size/``, and return the counts with their ``idf``.

    IDF is computed at read time because every new abstract changes it for all terms.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    term_counts = job.table(
        "term_counts", "term string, df bigint, total_tf bigint", ["term"]
    )
    corpus_size = job.table("corpus_size", "n_documents bigint")

    def write_counts(updates: DataFrame, label: str) -> None:
        term_counts.upsert(updates.filter(col("term") != tfidf.EVERY_ROW), label)
        if not updates.isEmpty():
            corpus_size.replace(
                updates.filter(col("term") == tfidf.EVERY_ROW).selectExpr(
                    "df AS n_documents"
                ),
                label,
            )

    job.run(tfidf.term_counts(job.read(inbox, "abstracts")), write_counts)
    n_documents = corpus_size.read().agg(F.max("n_documents")).scalar()
    return term_counts.read().withColumn("idf", log10(n_documents / col("df")))


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dump and return the latest record for each paper."""
    return ingest_dump(spark, *build_job_paths(spark, data_dir, "dump_lines"))


def stream_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the abstracts and return the counts and IDF for each term."""
    return track_document_frequencies(
        spark, *build_job_paths(spark, data_dir, "abstracts")
    )
