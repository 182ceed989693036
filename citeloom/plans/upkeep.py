"""Incrementally update stored tables as new dumps, crawls, abstracts and citations arrive.

All tables of a collection live under a ``store`` directory. Every job is idempotent, and an
interrupted job leaves each table readable in either its old or its new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from citeloom.functions.times import equal_period_filters, parse_iso_timestamp
from citeloom.operators import catalog, crawls, graph, ids, keyword_index, rank, tfidf
from citeloom.plans import defaults
from citeloom.plans.loaders import build_job_paths
from citeloom.session import deal, run_concurrently
from citeloom.sources import files
from citeloom.sources.inputs import read_abstracts, read_dump, read_edges
from citeloom.sources.scratch import materialize, release, scratch_path
from citeloom.sources.stored import StoredTable
from citeloom.sources.tables import load_table, read_rows, read_table

# Table name -> (schema, upsert keys). The keys are empty for tables that are never upserted.
STORE_TABLES = {
    "dictionary": ("paper_key string, paper_id bigint, is_new boolean", ()),
    "catalog": (
        "paper_key string, paper_id bigint, title string, pub_year int, venue string",
        ("paper_key",),
    ),
    "graph": ("src bigint, dst bigint, n_edges bigint, origin string", ()),
    "citation_counts": (
        "paper_id bigint, cited_count bigint, counted_at timestamp, last_tried_at timestamp",
        ("paper_id",),
    ),
    "corpus_counts": (
        "kind string, paper_id bigint, term string, digest binary, n bigint",
        (),
    ),
    "postings": ("term string, paper_id bigint", ("term", "paper_id")),
    "ranks": ("paper_id bigint, rank double", ()),
}

# Version label for a table's initial load. Once it is committed, the initial inputs are not reloaded.
_INITIAL = "initial"


def stored_table(spark: SparkSession, store: str, name: str) -> StoredTable:
    """Return the table ``name`` in ``store``, with its schema and keys from ``STORE_TABLES``."""
    return StoredTable(spark, f"{store}/{name}", *STORE_TABLES[name])


def read_stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Read the current rows of a table that a batch or streaming job maintains in ``store``."""
    return read_rows(spark, f"{store}/{table}")


def _extend_stored_dictionary(
    spark: SparkSession, papers: str, lines: DataFrame, store: str
) -> DataFrame:
    dictionary = stored_table(spark, store, "dictionary")
    catalog_ids = read_table(spark, papers, "papers", "paper_key", "paper_id")
    dictionary.replace(catalog_ids.withColumn("is_new", lit(False)), _INITIAL)
    new_ids = ids.assign_new_ids(lines, dictionary.read())
    if not new_ids.isEmpty():
        dictionary.append(new_ids.withColumn("is_new", lit(True)))
    return dictionary.read()


def extend_dictionary(
    spark: SparkSession, papers: str, dump: str, store: str
) -> DataFrame:
    """Add a dump's new keys to the stored id dictionary, seeded from ``papers``. Existing ids never change."""
    return _extend_stored_dictionary(spark, papers, read_dump(spark, dump), store)


def upsert_catalog(
    spark: SparkSession, papers: str, dump: str, store: str
) -> DataFrame:
    """Upsert a dump's metadata into the stored catalogue, seeded from ``papers``; ``action`` holds the change type.

    Reapplying a dump is a no-op, even if other dumps have been merged since.
    """
    lines = read_dump(spark, dump)
    dictionary = _extend_stored_dictionary(spark, papers, lines, store)
    table = stored_table(spark, store, "catalog")
    table.replace(
        read_table(
            spark, papers, "papers", "paper_key", "paper_id", *catalog.DETAIL_COLUMNS
        ),
        _INITIAL,
    )
    existing = table.read().withColumn("action", lit("unchanged"))
    fingerprint = files.fingerprint(spark, dump)
    if table.has_label(fingerprint):
        return existing
    changes = materialize(catalog.merge_details(existing, lines, dictionary))
    table.upsert(changes, fingerprint)
    return changes.unionByName(existing.join(changes, "paper_key", "left_anti"))


def merge_graph(
    spark: SparkSession, citations: str, papers: str, dump: str, store: str
) -> DataFrame:
    """Merge a dump into the stored graph, seeded from ``citations``, replacing the references of papers in the dump."""
    lines = read_dump(spark, dump)
    dictionary = _extend_stored_dictionary(spark, papers, lines, store)
    table = stored_table(spark, store, "graph")
    if not table.has_label(_INITIAL):
        initial_edges = graph.aggregate_duplicate_edges(
            read_edges(spark, citations, store)
        )
        table.replace(initial_edges.withColumn("origin", lit("stored")), _INITIAL)
    table.replace(
        catalog.merge_references(table.read(), lines, dictionary),
        files.fingerprint(spark, dump),
    )
    return table.read()


def apply_crawls(batch: DataFrame, store: str, label: str = "") -> None:
    """Upsert a batch of crawl attempts into the stored citation counts. A labelled batch is applied only once."""
    table = stored_table(batch.sparkSession, store, "citation_counts")
    incoming = crawls.merge_counts(crawls.attempts_to_counts(batch))
    existing = table.read().join(incoming, "paper_id", "left_semi")
    table.upsert(crawls.merge_counts(existing.unionByName(incoming)), label)


def upsert_citation_counts(
    spark: SparkSession, attempts: str, store: str, batches: int = 1
) -> DataFrame:
    """Upsert crawl attempts into the stored citation counts, split into ``batches`` consecutive time periods.

    After an interruption, a rerun resumes from the first uncommitted batch.
    """
    attempts_df = read_table(spark, attempts, "citation_crawls")
    fingerprint = files.fingerprint(spark, attempts)
    for batch_number, period_filter in enumerate(
        equal_period_filters(attempts_df, "crawled_at", batches), start=1
    ):
        apply_crawls(
            attempts_df.filter(period_filter),
            store,
            f"{fingerprint}-{batch_number}-of-{batches}",
        )
    return stored_table(spark, store, "citation_counts").read()


def _update_term_counts(abstracts: DataFrame, counts: StoredTable) -> None:
    """Append row counts ('row') and term counts ('tf', 'df') for rows not yet in ``counts``, in a single commit."""
    digest = unhex(
        sha2(to_json(struct(unix_micros("added_at").alias("added_at"), "text")), 256)
    )
    incoming = abstracts.groupBy("paper_id", digest.alias("digest"))
    existing = (
        counts.read()
        .filter("kind = 'row'")
        .groupBy("paper_id", "digest")
        .agg(F.sum("n").alias("n_counted"))
    )
    new_row_counts = materialize(
        incoming.agg(count("*").alias("n_delivered"), first("text").alias("text"))
        .join(existing, ["paper_id", "digest"], "left")
        .selectExpr(
            "'row' AS kind",
            "paper_id",
            "digest",
            "text",
            "n_delivered - zeroifnull(n_counted) AS n",
        )
        .filter("n > 0")
    )
    texts = new_row_counts.selectExpr("paper_id", "text", "explode(sequence(1, n))")
    size = tfidf.corpus_size(texts)
    if size.n_rows:
        frequencies = tfidf.term_frequencies(texts, size=size).selectExpr(
            "'tf' AS kind", "paper_id", "term", "tf AS n"
        )
        term_counts = frequencies.union(
            tfidf.document_frequencies(texts).selectExpr("'df'", "NULL", "term", "df")
        )
        counts.append(new_row_counts.unionByName(term_counts, allowMissingColumns=True))
    release(new_row_counts)


def apply_abstracts(abstracts: DataFrame, store: str) -> DataFrame:
    """Add a batch of ``(paper_id, text, added_at)`` rows to the stored index, and return the postings that changed.

    Batches may overlap: a row's count is its maximum number of occurrences in any single batch. Only new
    rows are tokenised, and their counts are appended to the stored counts. All papers are then rescored,
    because changes to the corpus size and document frequencies can affect any paper's keywords.
    """
    spark = abstracts.sparkSession
    table = stored_table(spark, store, "corpus_counts")
    _update_term_counts(abstracts, table)
    counts = table.read()

    def sum_counts(group_col: str, *kinds: str) -> DataFrame:
        return counts.filter(col("kind").isin(*kinds)).groupBy(group_col).sum("n")

    vocabulary, totals_by_kind = run_concurrently(
        spark,
        lambda: materialize(sum_counts("term", "df").toDF("term", "df")),
        lambda: dict(sum_counts("kind", "row", "df").collect()),
    )
    # Each 'tf' row adds at least 1 to a 'df' count, so the 'df' total bounds the 'tf' row count without a scan.
    tf_counts = deal(
        counts.filter("kind = 'tf'"), totals_by_kind.get("df", 0), "paper_id"
    )
    frequencies = tf_counts.groupBy("paper_id", "term").agg(F.sum("n").alias("tf"))
    keywords = tfidf.best_terms(
        tfidf.score_terms(frequencies, vocabulary, totals_by_kind.get("row", 0))
    )

    index = stored_table(spark, store, "postings")
    postings = keyword_index.drop_singleton_terms(keywords.select("term", "paper_id"))
    changes = materialize(keyword_index.diff_postings(index.read(), postings))
    if not changes.isEmpty():
        index.upsert(
            changes.filter("change = 'added'"),
            delete=changes.filter("change = 'removed'"),
        )
    return changes


def refresh_keyword_index(spark: SparkSession, abstracts: str, store: str) -> DataFrame:
    """Add new abstracts to the stored keyword index, and return the postings that changed."""
    return apply_abstracts(read_abstracts(spark, abstracts, store), store)


def apply_citations(edges: DataFrame, store: str) -> DataFrame:
    """Recompute the stored ranks to convergence, warm-starting from their old values, and return old and new ranks."""
    table = stored_table(edges.sparkSession, store, "ranks")
    old_ranks = table.read()
    table.replace(rank.rank_until_converged(edges, start=old_ranks).ranks)
    comparison = table.read().join(
        old_ranks.withColumnRenamed("rank", "old_rank"), "paper_id", "left"
    )
    return comparison.select("paper_id", "old_rank", "rank")


def refresh_ranks(spark: SparkSession, citations: str, store: str) -> DataFrame:
    """Refresh the stored ranks from the full current graph, and return each paper's old and new rank."""
    return apply_citations(read_edges(spark, citations, store), store)


def id_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's id dictionary after adding the keys from the new dump."""
    return extend_dictionary(
        spark, *build_job_paths(spark, data_dir, "papers", "dump_lines")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue after upserting the new dump, marking each paper as inserted, updated or unchanged."""
    return upsert_catalog(
        spark, *build_job_paths(spark, data_dir, "papers", "dump_lines")
    )


def citation_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation graph after merging the new dump, with the origin of each edge."""
    return merge_graph(
        spark, *build_job_paths(spark, data_dir, "citations", "papers", "dump_lines")
    )


def citation_counts_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return each paper's latest citation count after upserting all crawls in batches."""
    return upsert_citation_counts(
        spark, *build_job_paths(spark, data_dir, "citation_crawls"), batches
    )


def keyword_index_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.CUTOFF
) -> DataFrame:
    """Index the abstracts added before ``cutoff``, then add the rest and return the postings that changed."""
    abstracts = load_table(spark, data_dir, "abstracts")
    store = scratch_path(spark)
    before_cutoff = col("added_at") < parse_iso_timestamp(cutoff)
    apply_abstracts(abstracts.filter(before_cutoff), store)
    return apply_abstracts(abstracts.filter(~before_cutoff), store)


def citation_rank_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = defaults.CUTOFF
) -> DataFrame:
    """Return each paper's rank before and after applying the citations added since ``cutoff``."""
    citations = load_table(spark, data_dir, "citations")
    store = scratch_path(spark)
    apply_citations(
        graph.citations_to_edges(
            citations.filter(col("added_at") < parse_iso_timestamp(cutoff))
        ),
        store,
    )
    return apply_citations(graph.citations_to_edges(citations), store)
