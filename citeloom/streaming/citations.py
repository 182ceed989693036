"""Streaming jobs that incrementally update citation counts and patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from citeloom.operators import motifs
from citeloom.plans.loaders import build_job_paths
from citeloom.session import with_scaled_partitions
from citeloom.sources.scratch import materialize
from citeloom.sources.stored import StoredTable
from citeloom.streaming.job import StreamJob


def track_citation_counts(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``citation_counts/``: in-degree, distinct citer count and first/last citation time per cited paper."""
    job = StreamJob(spark, store, files_per_batch, every)
    counts = job.table(
        "citation_counts",
        "paper_id bigint, in_degree bigint, n_citers bigint, first_cited_at timestamp, last_cited_at timestamp",
        ["paper_id"],
    )
    citations = job.read(inbox, "citations").filter("dst IS NOT NULL")
    distinct_edges = citations.filter("src != dst").dropDuplicates(["src", "dst"])
    flagged = citations.withColumn("is_row", lit(True)).union(
        distinct_edges.withColumn("is_row", lit(False))
    )
    updates = flagged.groupBy(col("dst").alias("paper_id")).agg(
        count_if("is_row").alias("in_degree"),
        count_if(~col("is_row")).alias("n_citers"),
        F.min("added_at").alias("first_cited_at"),
        F.max("added_at").alias("last_cited_at"),
    )
    job.run(updates, counts.upsert)
    return counts.read()


def detect_patterns(
    spark: SparkSession,
    inbox: str,
    store: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``patterns/``: triangle and diamond counts per paper pair, regardless of when the edges arrive.

    Each micro-batch recounts the patterns starting at the ``src`` of a new edge. For papers citing that ``src``,
    it recounts only the pair connected through the new edge. It looks up only the required edges and upserts
    only the changed pairs. Counts never decrease, so stored rows never need to be deleted.
    """
    job = StreamJob(spark, store, files_per_batch, every)
    references = job.table("references", "src bigint, dst bigint")
    citers = job.table("citers", "dst bigint, src bigint")
    patterns = job.table(
        "patterns",
        "from_id bigint, to_id bigint, n_triangles bigint, n_diamonds bigint",
        ["from_id", "to_id"],
    )

    def process_batch(new_edges: DataFrame, label: str) -> None:
        n_new_edges = new_edges.count()
        new_edges = with_scaled_partitions(new_edges, n_new_edges)
        src_ids = materialize(new_edges.selectExpr("src AS paper_id").distinct())

        # Look up stored edges before appending the batch, to avoid needlessly shuffling the batch in the lookup.
        def look_up(edge_table: StoredTable, paper_ids: DataFrame) -> DataFrame:
            return with_scaled_partitions(edge_table.look_up(paper_ids), n_new_edges)

        if references.live_versions():
            # A batch replayed after a restart may already be committed.
            pending = new_edges.limit(0) if references.has_label(label) else new_edges
            one_hop = materialize(
                look_up(references, src_ids)
                .union(pending)
                .select("dst")
                .union(src_ids)
                .distinct()
            )
            counts = motifs.patterns(
                materialize(look_up(references, one_hop)).union(pending), src_ids
            )
        else:
            counts = motifs.patterns(new_edges)
        other_citers = (
            look_up(citers, src_ids)
            .join(src_ids.toDF("src"), "src", "left_anti")
            .toDF("from_id", "middle")
        )
        references.append(new_edges, label)
        citers.append(new_edges, label)

        pairs = materialize(
            other_citers.join(new_edges.toDF("middle", "to_id"), "middle")
            .drop("middle")
            .distinct()
        )
        if not pairs.isEmpty():
            out_edges = references.look_up(pairs.select("from_id"))
            in_edges = citers.look_up(pairs.select("to_id"))
            counts = counts.unionByName(
                motifs.patterns_between(pairs, out_edges, materialize(in_edges))
            )
        updates = counts.join(patterns.look_up(src_ids), counts.columns, "left_anti")
        # Materialize first so no task holds both its path counts and the table's sort buffer in memory.
        patterns.upsert(materialize(updates), label)

    job.run(
        job.read(inbox, "citations")
        .filter("src != dst")
        .select("src", "dst")
        .dropDuplicates(),
        process_batch,
    )
    return patterns.read()


def stream_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the citations table as a stream and return the citation counts per paper."""
    return track_citation_counts(spark, *build_job_paths(spark, data_dir, "citations"))


def stream_pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the citations table as a stream and return the triangle and diamond counts."""
    return detect_patterns(spark, *build_job_paths(spark, data_dir, "citations"))
