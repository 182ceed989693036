"""Attribute reads to the search requests that preceded them within a time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, unix_micros

from citeloom.functions.times import to_micros, period_index
from citeloom.operators.running import (
    reverse_running_min,
    running_sum,
    with_running_aggregates,
)
from citeloom.sources.scratch import materialize

WINDOW = timedelta(minutes=30)
_SWEEP_BLOCK = timedelta(seconds=1)

SLOT_KEYS = ["reader_id", "slot"]


def assign_time_slots(requests: DataFrame, reads: DataFrame) -> DataFrame:
    """Union requests and reads, batch or streaming, into time slots that can be processed independently.

    Each slot is one window long. A request is assigned to its own slot. A read is assigned to both
    its own slot and the previous one, since it may also follow a request from that slot.
    """
    request_events = requests.filter("reader_id IS NOT NULL").select(
        "reader_id",
        period_index("asked_at", WINDOW).alias("slot"),
        "request_id",
        "asked_at",
    )
    read_slot = period_index("read_at", WINDOW)
    read_events = reads.filter("paper_id IS NOT NULL").select(
        "reader_id",
        explode(array(read_slot, read_slot - 1)).alias("slot"),
        "paper_id",
        "read_at",
    )
    return request_events.unionByName(read_events, allowMissingColumns=True)


def follow_ups(events: DataFrame) -> DataFrame:
    """Return the ``n_papers`` read within the window and the ``first_paper_id`` per request from ``assign_time_slots``.

    Avoids a range join of requests to reads, which would be quadratic for a busy shared account. A paper
    counts for every request time in a slot except during one gap: after its last read in the slot, and
    more than a window before its first read in the next. A running sum gives the count at any timestamp.
    """
    requests = events.filter("request_id IS NOT NULL")
    window_micros = to_micros(WINDOW)
    unique_requests = materialize(
        requests.select(
            *SLOT_KEYS, "request_id", _offset_in_slot("asked_at")
        ).distinct()
    )
    reads = events.filter("request_id IS NULL").select(
        *SLOT_KEYS, "paper_id", _offset_in_slot("read_at")
    )
    candidate_reads = materialize(
        reads.join(
            materialize(unique_requests.select(*SLOT_KEYS).distinct()),
            SLOT_KEYS,
            "left_semi",
        )
    )
    gaps = candidate_reads.groupBy(*SLOT_KEYS, "paper_id").agg(
        expr(f"max(IF(at < {window_micros}, at + 1, 0)) AS gone"),
        expr(
            f"min(IF(at < {window_micros}, {window_micros}, at - {window_micros})) AS back"
        ),
    )
    timeline = (
        gaps.selectExpr(
            *SLOT_KEYS,
            "stack(3, 0L, 1, gone, -1, greatest(gone, back), 1) AS (at, step)",
            "NULL AS paper_id",
        )
        .union(candidate_reads.selectExpr(*SLOT_KEYS, "at", "0", "paper_id"))
        .union(unique_requests.selectExpr(*SLOT_KEYS, "at", "0", "NULL"))
        .groupBy(*SLOT_KEYS, "at")
        .agg(F.sum("step").alias("step"), F.min("paper_id").alias("paper_id"))
    )
    running_aggs = {
        "n_papers": running_sum(col("step")),
        "next_read": reverse_running_min(
            expr("IF(paper_id IS NULL, NULL, struct(at, paper_id))")
        ),
    }
    states = with_running_aggregates(
        materialize(timeline), SLOT_KEYS, "at", to_micros(_SWEEP_BLOCK), running_aggs
    )
    return unique_requests.join(states, [*SLOT_KEYS, "at"]).selectExpr(
        "request_id",
        "reader_id",
        "n_papers",
        "IF(n_papers > 0, next_read.paper_id, NULL) AS first_paper_id",
    )


def _offset_in_slot(timestamp_col: str) -> Column:
    return (unix_micros(timestamp_col) - col("slot") * to_micros(WINDOW)).alias("at")
