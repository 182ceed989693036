"""DuckDB SQL for the expected state of the stored tables after the incremental update plans run."""

from citeloom.plans.common_sql import CUTOFF, EDGES, statement
from citeloom.plans.corpus_sql import CORPUS, POSTINGS
from citeloom.plans.dump_sql import DICTIONARY, LINES, RECORDS

_EXTENDED_DICTIONARY = f"""{LINES}, {DICTIONARY}, extended AS (
    SELECT paper_key, paper_id, false AS is_new FROM papers
    UNION ALL
    SELECT paper_key, (SELECT coalesce(max(paper_id), 0) FROM papers) + row_number() OVER (ORDER BY paper_id), true
    FROM dictionary WHERE paper_key NOT IN (SELECT paper_key FROM papers))"""

_LATEST_RECORDS = f"""{RECORDS}, delivered AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY paper_key ORDER BY file_id DESC, line_no DESC) = 1)"""

ID_DICTIONARY_EXTEND = statement(_EXTENDED_DICTIONARY, "SELECT * FROM extended")

CATALOG_UPSERT = statement(
    _EXTENDED_DICTIONARY,
    _LATEST_RECORDS,
    """SELECT paper_key, e.paper_id, coalesce(d.title, p.title) AS title, coalesce(d.pub_year, p.pub_year) AS pub_year,
           coalesce(d.venue, p.venue) AS venue,
           CASE WHEN is_new THEN 'inserted'
                WHEN coalesce(d.title, p.title) IS DISTINCT FROM p.title
                  OR coalesce(d.pub_year, p.pub_year) IS DISTINCT FROM p.pub_year
                  OR coalesce(d.venue, p.venue) IS DISTINCT FROM p.venue THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM papers p FULL JOIN delivered d USING (paper_key) JOIN extended e USING (paper_key)""",
)

CITATION_GRAPH_MERGE = statement(
    EDGES,
    _EXTENDED_DICTIONARY,
    _LATEST_RECORDS,
    "lists AS (SELECT paper_id AS src, refs FROM delivered JOIN extended USING (paper_key))",
    """SELECT src, dst, count(*) AS n_edges, 'stored' AS origin FROM edges ANTI JOIN lists USING (src) GROUP BY src, dst
    UNION ALL
    SELECT src, paper_id, count(*), 'dump'
    FROM (SELECT src, unnest(refs) AS paper_key FROM lists) JOIN extended USING (paper_key) GROUP BY src, paper_id""",
)

CITATION_COUNTS_UPSERT = """
    SELECT paper_id, cited_count, CASE WHEN cited_count IS NOT NULL THEN crawled_at END AS counted_at,
           max(crawled_at) OVER (PARTITION BY paper_id) AS last_tried_at
    FROM citation_crawls
    QUALIFY row_number() OVER (
        PARTITION BY paper_id ORDER BY cited_count IS NULL, crawled_at DESC, cited_count DESC) = 1"""

_OLD_INDEX = statement(
    f"corpus AS (SELECT * FROM abstracts WHERE added_at < {CUTOFF})",
    POSTINGS,
    "FROM postings",
)
_NEW_INDEX = statement(CORPUS, POSTINGS, "FROM postings")

KEYWORD_INDEX_REFRESH = f"""
    SELECT term, paper_id, CASE WHEN earlier.term IS NULL THEN 'added' ELSE 'removed' END AS change
    FROM ({_OLD_INDEX}) earlier FULL JOIN ({_NEW_INDEX}) later USING (term, paper_id)
    WHERE earlier.term IS NULL OR later.term IS NULL"""
