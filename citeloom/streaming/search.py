"""Streaming jobs that answer keyword search requests and track the reads that follow them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from citeloom.operators import crawls, follow_ups, matching
from citeloom.operators.by_keywords import LIST_LENGTH
from citeloom.operators.ordering import top_k
from citeloom.plans.loaders import build_job_paths
from citeloom.sources.inputs import read_postings
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import read_table
from citeloom.streaming.job import StreamJob


def answer_requests(
    spark: SparkSession,
    inbox: str,
    index: str,
    attempts: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append the most cited papers matching each request's keywords to ``answers/``, once per request.

    ``attempts`` is the path to the citation crawls table. Identical queries within a batch are evaluated once.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    answers = job.table(
        "answers", "request_id bigint, rk int, paper_id bigint, citations bigint"
    )
    postings = read_postings(spark, index, store)
    posting_counts = matching.count_postings_per_term(postings)
    citation_counts = crawls.latest_citation_counts(
        read_table(spark, attempts, "citation_crawls")
    )

    def append_answers(requests: DataFrame, label: str) -> None:
        queries = matching.resolve_queries(requests, posting_counts)
        matches = crawls.with_citations(
            matching.match_queries(queries, postings), citation_counts
        )
        top_matches = materialize(
            top_k(matches, [desc("citations"), "paper_id"], LIST_LENGTH, ["query"])
        )
        answers.append(
            requests.join(queries, "keywords").join(top_matches, "query"), label
        )

    requests = (
        job.read(inbox, "keyword_requests")
        .filter("keywords != ''")
        .select("request_id", "keywords")
    )
    job.run(requests.dropDuplicates(["request_id"]), append_answers)
    return answers.read()


def track_follow_ups(
    spark: SparkSession,
    request_inbox: str,
    reading_inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a summary of the papers a reader opened in the 30 minutes after each request into ``follow_ups/``.

    Either stream can lag the other indefinitely, so no watermark can safely finalize a request. Instead,
    both streams are persisted and each batch recomputes the affected (reader, 30-minute slot) pairs.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    events = job.table(
        "events",
        "reader_id bigint, slot bigint, request_id bigint, asked_at timestamp, paper_id bigint, read_at timestamp",
    )
    results = job.table(
        "follow_ups",
        "request_id bigint, reader_id bigint, n_papers bigint, first_paper_id bigint",
        ["request_id"],
    )

    def upsert_follow_ups(batch: DataFrame, label: str) -> None:
        events.append(batch.distinct(), label)
        min_slot, max_slot = batch.agg(F.min("slot"), F.max("slot")).first()
        candidates = events.read().filter(
            col("slot").between(lit(min_slot), lit(max_slot))
        )
        affected_slots = materialize(batch.select(*follow_ups.SLOT_KEYS).distinct())
        results.upsert(
            follow_ups.follow_ups(
                candidates.join(affected_slots, follow_ups.SLOT_KEYS, "left_semi")
            ),
            label,
        )

    job.run(
        follow_ups.assign_time_slots(
            job.read(request_inbox, "keyword_requests"),
            job.read(reading_inbox, "reading_log"),
        ),
        upsert_follow_ups,
    )
    return results.read()


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search log and return the search results for each request."""
    return answer_requests(
        spark,
        *build_job_paths(
            spark, data_dir, "keyword_requests", "term_postings", "citation_crawls"
        ),
    )


def stream_request_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search and reading logs and return a summary of each request's follow-up reads."""
    return track_follow_ups(
        spark, *build_job_paths(spark, data_dir, "keyword_requests", "reading_log")
    )
