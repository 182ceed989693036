"""DuckDB SQL equivalents of the keyword plans."""

from citeloom.plans.common_sql import (
    COUNTS,
    EDGES,
    EXAMPLE_TEXT,
    MATCHES_AS_MEMBERS,
    VERTICES,
    best,
    matches,
    ranks,
    statement,
    tiers,
)
from citeloom.plans.corpus_sql import CORPUS, POSTINGS

REQUEST_MATCHES = f"""
    requests AS (SELECT DISTINCT request_id, reader_id, coalesce(keywords, '') AS g, asked_at FROM keyword_requests),
    texts AS (SELECT DISTINCT g FROM requests),
    {matches("term_postings")}"""

REQUEST_RANKS = f"""{EDGES}, {VERTICES}, {REQUEST_MATCHES},
    members AS (SELECT * FROM matches UNION ALL SELECT '', paper_id FROM vertices),
    {ranks()}, {tiers("ranks", "rank")}"""

KEYWORD_RECOMMENDATION = statement(
    EDGES,
    VERTICES,
    EXAMPLE_TEXT,
    matches("term_postings"),
    MATCHES_AS_MEMBERS,
    ranks(),
    "SELECT paper_id, rank FROM ranks",
)

KEYWORD_SUBGRAPH = statement(
    EDGES,
    EXAMPLE_TEXT,
    matches("term_postings"),
    """SELECT src, dst, count(*) AS n_edges, count(*) / sum(count(*)) OVER (PARTITION BY src) AS weight
    FROM edges WHERE src IN (SELECT paper_id FROM matches) AND dst IN (SELECT paper_id FROM matches)
    GROUP BY src, dst""",
)

KEYWORD_READING_LIST = statement(
    EDGES,
    VERTICES,
    COUNTS,
    CORPUS,
    POSTINGS,
    EXAMPLE_TEXT,
    matches("postings"),
    MATCHES_AS_MEMBERS,
    ranks(),
    tiers("ranks", "rank"),
    best(8),
    """SELECT rk, paper_id, rank, title, pub_year, coalesce(cited_count, 0) AS citations
    FROM best LEFT JOIN papers USING (paper_id) LEFT JOIN counts USING (paper_id)""",
)

REQUEST_MATCH_COUNTS = statement(
    """requests AS (
        SELECT request_id, list_sort(list_distinct([w FOR w IN string_split(coalesce(keywords, ''), ',') IF w <> '']))
               AS words
        FROM (SELECT DISTINCT * FROM keyword_requests))""",
    "texts AS (SELECT DISTINCT array_to_string(words, ',') AS g FROM requests)",
    matches("term_postings"),
    """tallies AS (
        SELECT request_id, len(words)::INT AS n_words,
               (SELECT count(*) FROM known WHERE g = array_to_string(words, ','))::INT AS n_known,
               (SELECT count(*) FROM matches WHERE g = array_to_string(words, ',')) AS n_matches
        FROM requests)""",
    "SELECT *, CASE WHEN n_known = n_words THEN n_matches ELSE 0 END AS n_strict_matches FROM tallies",
)

REQUEST_RECOMMENDATIONS = statement(
    REQUEST_RANKS,
    best(8),
    "SELECT request_id, rk, paper_id, rank FROM requests JOIN best USING (g)",
)

KEYWORD_AND_HISTORY_RECOMMENDATIONS = statement(
    REQUEST_RANKS,
    """SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY tier, paper_id)::INT AS rk, paper_id, rank
    FROM requests r JOIN tiers t USING (g)
    WHERE NOT EXISTS (
        FROM reading_log l WHERE l.reader_id = r.reader_id AND l.paper_id = t.paper_id AND read_at < asked_at)
    QUALIFY rk <= 8""",
)
