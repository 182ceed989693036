"""DuckDB reference queries for the history plans."""

from citeloom.plans.common_sql import (
    COUNTS,
    EDGES,
    HISTORIES,
    HISTORY,
    PAIRS,
    PATTERNS,
    UNREAD,
    best,
    top_five_per_reader,
    statement,
    support,
    tiers,
)
from citeloom.plans.corpus_sql import CORPUS, SCORES

_SINGLE_HISTORY = f"histories AS (SELECT 0 AS reader_id, unnest(list_value{HISTORY})::BIGINT AS paper_id)"
_STRICT_THRESHOLD_SELECT = (
    "SELECT paper_id, referred, support FROM supported WHERE referred + support > 2"
)

READER_LISTS = f"{EDGES}, {HISTORIES}, {support()}, {top_five_per_reader('supported')}"

HISTORY_RECOMMENDATION = statement(
    EDGES, _SINGLE_HISTORY, support(), _STRICT_THRESHOLD_SELECT
)

HISTORY_READING_LIST = statement(
    EDGES,
    COUNTS,
    _SINGLE_HISTORY,
    support(),
    UNREAD,
    top_five_per_reader("unread"),
    """SELECT rk, paper_id, referred, support, title, pub_year, coalesce(cited_count, 0) AS citations
    FROM lists LEFT JOIN papers USING (paper_id) LEFT JOIN counts USING (paper_id)""",
)

REVERSED_HISTORY_RECOMMENDATION = statement(
    EDGES,
    "reversed AS (SELECT dst AS src, src AS dst FROM edges)",
    _SINGLE_HISTORY,
    support("reversed"),
    _STRICT_THRESHOLD_SELECT,
)

REVERSED_PATTERN_RECOMMENDATION = statement(
    PAIRS,
    PATTERNS,
    f"""SELECT from_id AS paper_id, sum(n_triangles)::BIGINT AS n_triangles, sum(n_diamonds)::BIGINT AS n_diamonds
    FROM patterns WHERE to_id IN {HISTORY} AND from_id NOT IN {HISTORY} GROUP BY from_id""",
)

PERSONALIZED_RANK = statement(
    EDGES,
    _SINGLE_HISTORY,
    """weighted AS MATERIALIZED (
        SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM edges
        UNION ALL SELECT paper_id, paper_id, 0 FROM histories)""",
    f"""steps(i, paper_id, rank) AS (
        SELECT 0, paper_id, 0.15::DOUBLE FROM histories
        UNION ALL
        SELECT i + 1, dst, CASE WHEN dst IN {HISTORY} THEN 0.15 ELSE 0 END + 0.85 * sum(rank * weight)
        FROM steps JOIN weighted ON src = paper_id WHERE i < 50 GROUP BY i, dst)""",
    f"SELECT paper_id, rank FROM steps WHERE i = 50 AND paper_id NOT IN {HISTORY}",
)

CITATION_LINEAGE = statement(
    PAIRS,
    _SINGLE_HISTORY,
    "arcs AS (SELECT 'source' AS direction, src, dst FROM pairs UNION ALL SELECT 'follower', dst, src FROM pairs)",
    """found(direction, paper_id, hops) USING KEY (direction, paper_id) AS (
        SELECT unnest(['source', 'follower']), paper_id, 0 FROM histories
        UNION ALL
        SELECT DISTINCT a.direction, dst, hops + 1
        FROM found f JOIN arcs a ON a.direction = f.direction AND src = f.paper_id
        WHERE NOT EXISTS (FROM recurring.found seen WHERE seen.direction = a.direction AND seen.paper_id = dst))""",
    "SELECT * FROM found WHERE hops > 0",
)

CONTENT_RECOMMENDATION = statement(
    CORPUS,
    SCORES,
    f"profile AS (SELECT term, sum(score) AS weight FROM scores WHERE paper_id IN {HISTORY} GROUP BY term)",
    f"""cosines AS (
        SELECT 0 AS g, paper_id,
               sum(score * weight) / sqrt(sum(score * score) * (SELECT sum(weight * weight) FROM profile)) AS similarity
        FROM scores LEFT JOIN profile USING (term) WHERE paper_id NOT IN {HISTORY}
        GROUP BY paper_id HAVING sum(score * weight) > 0)""",
    tiers("cosines", "similarity"),
    best(5),
    "SELECT rk, paper_id, similarity FROM best",
)

READER_RECOMMENDATIONS = statement(READER_LISTS, "SELECT * FROM lists")

READER_UNREAD_RECOMMENDATIONS = statement(
    EDGES,
    HISTORIES,
    support(),
    UNREAD,
    "SELECT * FROM unread WHERE referred + support >= 2",
)

_READER_PATTERNS = """SELECT * FROM (
        SELECT reader_id, to_id AS paper_id, sum({0})::BIGINT AS n_patterns
        FROM histories h JOIN patterns ON from_id = h.paper_id WHERE {0} > 0 GROUP BY reader_id, to_id)
    ANTI JOIN histories USING (reader_id, paper_id)"""

TRIANGLE_RECOMMENDATIONS = statement(
    PAIRS, PATTERNS, HISTORIES, _READER_PATTERNS.format("n_triangles")
)

DIAMOND_RECOMMENDATIONS = statement(
    PAIRS, PATTERNS, HISTORIES, _READER_PATTERNS.format("n_diamonds")
)

COLD_START_RECOMMENDATIONS = statement(
    READER_LISTS,
    PAIRS,
    """cold AS (
        SELECT reader_id FROM (SELECT reader_id FROM reading_log UNION SELECT reader_id FROM keyword_requests)
        WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT reader_id FROM lists))""",
    """cited AS (
        SELECT dst AS paper_id, count(*) AS n_citers, row_number() OVER (ORDER BY count(*) DESC, dst) AS place
        FROM pairs GROUP BY dst)""",
    """places AS (
        SELECT reader_id, unnest(range(1, n_read + 6)) AS place
        FROM (SELECT reader_id, count(paper_id) AS n_read
              FROM cold LEFT JOIN histories USING (reader_id) GROUP BY 1))""",
    """SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY place)::INT AS rk, paper_id, n_citers
    FROM places JOIN cited USING (place) ANTI JOIN histories USING (reader_id, paper_id) QUALIFY rk <= 5""",
)
