"""Streaming jobs that incrementally update histories, recommendations and weekly favourites from reading events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, lit, sequence, unix_micros

from citeloom.functions.times import to_micros, week_start
from citeloom.operators import graph
from citeloom.operators.by_history import LIST_LENGTH, find_hubs, recommend_to_readers
from citeloom.operators.ordering import top_k
from citeloom.plans.loaders import build_job_paths
from citeloom.sources.inputs import read_edges
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import repartition_small_input
from citeloom.streaming.job import StreamJob

# Events logged more than this long after the read are excluded from the weekly counts.
LATE_AFTER = timedelta(hours=24)
WEEKLY_FAVOURITES = 5

_READER_PAPER = ["reader_id", "paper_id"]


def _read_reading_log(job: StreamJob, inbox: str) -> DataFrame:
    return job.read(inbox, "reading_log").filter("paper_id IS NOT NULL")


def track_reading_histories(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert deduplicated read counts and first and last read times per reader and paper into ``histories/``."""
    job = StreamJob(spark, store, files_per_batch, every)
    histories = job.table(
        "histories",
        "reader_id bigint, paper_id bigint, n_reads bigint, first_read_at timestamp, last_read_at timestamp",
        _READER_PAPER,
    )
    reads = (
        _read_reading_log(job, inbox).select(*_READER_PAPER, "read_at").dropDuplicates()
    )
    updates = reads.groupBy(*_READER_PAPER).agg(
        count("*").alias("n_reads"),
        F.min("read_at").alias("first_read_at"),
        F.max("read_at").alias("last_read_at"),
    )
    job.run(updates, histories.upsert)
    return histories.read()


def track_reader_recommendations(
    spark: SparkSession,
    inbox: str,
    citations: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``recommendations/``. Each batch recomputes them for readers who opened a new paper."""
    job = StreamJob(spark, store, files_per_batch, every)
    read_papers = job.table("read_papers", "reader_id bigint, paper_id bigint")
    recommendations = job.table(
        "recommendations",
        "reader_id bigint, rk int, paper_id bigint, referred double, support double",
        ["reader_id", "rk"],
    )
    edges = materialize(
        graph.aggregate_duplicate_edges(read_edges(spark, citations, store))
    )
    hubs = find_hubs(edges)

    def refresh_recommendations(new_reads: DataFrame, label: str) -> None:
        read_papers.append(new_reads, label)
        readers = materialize(new_reads.select("reader_id").distinct())
        histories = repartition_small_input(read_papers.look_up(readers))
        updates = materialize(
            recommend_to_readers(
                edges, histories, LIST_LENGTH, unread_only=True, hubs=hubs
            )
        )
        reader_ranks = readers.withColumn(
            "rk", explode(sequence(lit(1), lit(LIST_LENGTH)))
        )
        recommendations.upsert(
            updates,
            label,
            delete=reader_ranks.join(updates, recommendations.key, "left_anti"),
        )

    job.run(
        _read_reading_log(job, inbox).select(*_READER_PAPER).dropDuplicates(),
        refresh_recommendations,
    )
    return recommendations.read()


def track_weekly_reads(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``weekly_favourites/`` and route late events to ``late_reads/``.

    Reader counts never decrease, so only a week's current top papers and those with updated counts need reranking.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    favourites = job.table(
        "weekly_favourites",
        "week_start date, rk int, paper_id bigint, n_readers bigint",
        ["week_start", "rk"],
    )

    def update_weekly_rankings(updates: DataFrame, label: str) -> None:
        current_top = (
            favourites.read()
            .drop("rk")
            .join(updates.select("week_start").distinct(), "week_start")
        )
        candidates = current_top.unionByName(updates).groupBy("week_start", "paper_id")
        counts = candidates.agg(F.max("n_readers").alias("n_readers"))
        favourites.upsert(
            top_k(
                counts,
                [desc("n_readers"), "paper_id"],
                WEEKLY_FAVOURITES,
                ["week_start"],
            ),
            label,
        )

    reads = _read_reading_log(job, inbox)
    is_late = unix_micros("logged_at") - unix_micros("read_at") > to_micros(LATE_AFTER)
    job.set_aside(reads.filter(is_late), "late_reads")
    readers = (
        reads.filter(~is_late)
        .select(week_start("read_at").alias("week_start"), *_READER_PAPER)
        .dropDuplicates()
    )
    job.run(
        readers.groupBy("week_start", "paper_id").agg(count("*").alias("n_readers")),
        update_weekly_rankings,
    )
    return favourites.read()


def stream_reading_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log and return each reader's history."""
    return track_reading_histories(
        spark, *build_job_paths(spark, data_dir, "reading_log")
    )


def stream_reader_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log and return each reader's top unread recommendations."""
    return track_reader_recommendations(
        spark, *build_job_paths(spark, data_dir, "reading_log", "citations")
    )


def stream_weekly_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reading log and return each week's top papers by distinct reader count."""
    return track_weekly_reads(spark, *build_job_paths(spark, data_dir, "reading_log"))
