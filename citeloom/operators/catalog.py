"""Merge a new dump into the stored catalogue and citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from citeloom.operators import dump, graph, ids
from citeloom.sources.scratch import materialize

DETAIL_COLUMNS = ("title", "pub_year", "venue")


def merge_details(
    stored: DataFrame, lines: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return the catalogue rows to upsert from the dump, with ``action`` set to 'inserted' or 'updated'.

    The latest record per key is used, and its null fields fall back to the stored values.
    """
    incoming = dump.get_latest_records(dump.parse_record_details(lines)).join(
        id_mapping, "paper_key"
    )
    existing = stored.select("paper_key", struct(*DETAIL_COLUMNS).alias("before"))
    merged = incoming.join(existing, "paper_key", "left").withColumns(
        {column: coalesce(column, f"before.{column}") for column in DETAIL_COLUMNS}
    )
    action = when(col("before").isNull(), "inserted").otherwise("updated")
    changed = merged.filter(~struct(*DETAIL_COLUMNS).eqNullSafe(col("before")))
    return changed.select(
        "paper_key", "paper_id", *DETAIL_COLUMNS, action.alias("action")
    )


def merge_references(
    stored: DataFrame, lines: DataFrame, id_mapping: DataFrame
) -> DataFrame:
    """Return ``(src, dst, n_edges, origin)``, replacing each key's stored references with its latest record's."""
    latest = materialize(dump.get_latest_records(dump.parse_record_headers(lines)))
    references = ids.numbered_references(lines, id_mapping).join(
        latest, ["file_id", "line_no"], "left_semi"
    )
    incoming_edges = graph.counted_edges(references).withColumn("origin", lit("dump"))
    incoming_src_ids = ids.translate(latest, id_mapping, "paper_key", "src").select(
        "src"
    )
    return stored.join(incoming_src_ids, "src", "left_anti").unionByName(incoming_edges)
