"""DuckDB reference queries for the expected output of each streaming job once all input has been processed."""

from citeloom.plans.common_sql import (
    COUNTS,
    EDGES,
    HISTORIES,
    PAIRS,
    PATTERNS,
    UNREAD,
    top_five_per_reader,
    statement,
    support,
)
from citeloom.plans.corpus_sql import CORPUS, SCORES
from citeloom.plans.dump_sql import LINES, RECORDS
from citeloom.plans.keywords_sql import REQUEST_MATCHES

LATEST_RECORDS = statement(
    LINES,
    RECORDS,
    """SELECT paper_key, count(*) OVER (PARTITION BY paper_key) AS n_records, file_id, line_no, refs,
           abstract IS NOT NULL AS has_abstract
    FROM records QUALIFY row_number() OVER (PARTITION BY paper_key ORDER BY file_id DESC, line_no DESC) = 1""",
)

DOCUMENT_FREQUENCIES = statement(
    CORPUS,
    SCORES,
    "SELECT *, log10((SELECT count(*) FROM corpus) / df) AS idf FROM vocabulary",
)

CITATION_COUNTS = """
    SELECT dst AS paper_id, count(*) AS in_degree, count(DISTINCT src) FILTER (src <> dst) AS n_citers,
           min(added_at) AS first_cited_at, max(added_at) AS last_cited_at
    FROM citations WHERE dst IS NOT NULL GROUP BY dst"""

CITATION_PATTERNS = statement(PAIRS, PATTERNS, "SELECT * FROM patterns")

READING_HISTORIES = """
    SELECT reader_id, paper_id, count(DISTINCT read_at) AS n_reads,
           min(read_at) AS first_read_at, max(read_at) AS last_read_at
    FROM reading_log WHERE paper_id IS NOT NULL GROUP BY ALL"""

UNREAD_RECOMMENDATIONS = statement(
    EDGES,
    HISTORIES,
    support(),
    UNREAD,
    top_five_per_reader("unread"),
    "SELECT * FROM lists",
)

WEEKLY_FAVOURITES = statement(
    """weekly AS (
        SELECT date_trunc('week', make_timestamp(epoch_us(read_at)))::DATE AS week_start, paper_id,
               count(DISTINCT reader_id) AS n_readers
        FROM reading_log WHERE paper_id IS NOT NULL AND epoch_us(logged_at) - epoch_us(read_at) <= 86400000000
        GROUP BY ALL)""",
    """SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_readers DESC, paper_id)::INT AS rk,
           paper_id, n_readers
    FROM weekly QUALIFY rk <= 5""",
)

REQUEST_ANSWERS = statement(
    REQUEST_MATCHES,
    COUNTS,
    """lists AS (
        SELECT g, row_number() OVER (PARTITION BY g ORDER BY coalesce(cited_count, 0) DESC, paper_id)::INT AS rk,
               paper_id, coalesce(cited_count, 0) AS citations
        FROM matches LEFT JOIN counts USING (paper_id) QUALIFY rk <= 8)""",
    "SELECT request_id, rk, paper_id, citations FROM requests JOIN lists USING (g)",
)

REQUEST_FOLLOW_UPS = """
    SELECT request_id, r.reader_id, count(DISTINCT paper_id) AS n_papers,
           first(paper_id ORDER BY read_at, paper_id) AS first_paper_id
    FROM keyword_requests r LEFT JOIN (FROM reading_log WHERE paper_id IS NOT NULL) l
      ON l.reader_id = r.reader_id AND epoch_us(read_at) BETWEEN epoch_us(asked_at) AND epoch_us(asked_at) + 1800000000
    WHERE r.reader_id IS NOT NULL GROUP BY ALL"""
