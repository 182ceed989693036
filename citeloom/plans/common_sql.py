"""Common table expressions (CTEs) shared by the DuckDB reference queries of several plans.

The queries favour readability over scalability, using unpruned joins and full-table window
functions. They expect every input table to be registered as a view with the same name.
"""

SPACE = r"[ \t\n\x0b\f\r]"
HISTORY = "(1, 6)"
CUTOFF = "TIMESTAMPTZ '2024-10-01 00:00:00+00'"

EDGES = "edges AS (SELECT src, dst FROM citations WHERE dst IS NOT NULL)"
PAIRS = "pairs AS (SELECT DISTINCT src, dst FROM citations WHERE src <> dst)"
VERTICES = "vertices AS (SELECT src AS paper_id FROM edges UNION SELECT dst FROM edges)"
HISTORIES = "histories AS (SELECT DISTINCT reader_id, paper_id FROM reading_log WHERE paper_id IS NOT NULL)"

COUNTS = """counts AS (
    SELECT paper_id, cited_count FROM citation_crawls WHERE cited_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY paper_id ORDER BY crawled_at DESC, cited_count DESC) = 1)"""


def statement(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def ranks(iterations: int = 50) -> str:
    """Build the ``ranks(g, paper_id, rank)`` CTE.

    Computes PageRank within each group of ``members(g, paper_id)``, using ``edges`` and ``vertices``.
    """
    return f"""
    ranked_papers AS MATERIALIZED (SELECT DISTINCT g, paper_id FROM members JOIN vertices USING (paper_id)),
    weighted AS MATERIALIZED (
        SELECT a.g, src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY a.g, src) AS weight
        FROM edges JOIN ranked_papers a ON a.paper_id = src JOIN ranked_papers b ON b.paper_id = dst AND b.g = a.g
        UNION ALL SELECT g, paper_id, paper_id, 0 FROM ranked_papers),
    steps(i, g, paper_id, rank) AS (
        SELECT 0, g, paper_id, 0.15::DOUBLE FROM ranked_papers
        UNION ALL
        SELECT i + 1, w.g, dst, 0.15 + 0.85 * sum(rank * weight)
        FROM steps s JOIN weighted w ON w.g = s.g AND src = paper_id WHERE i < {iterations} GROUP BY i, w.g, dst),
    ranks AS (SELECT g, paper_id, rank FROM steps WHERE i = {iterations})"""


def tiers(table: str, score_col: str) -> str:
    """Build the ``tiers`` CTE, which adds a dense rank ``tier`` per ``g``, starting at 0 for the highest score.

    Consecutive scores within 1e-9 of each other are treated as ties.
    """
    return f"""tiers AS (
        SELECT *, count(*) FILTER (gap > 1e-9) OVER (PARTITION BY g ORDER BY {score_col} DESC, paper_id) AS tier
        FROM (SELECT *, lag({score_col}) OVER (PARTITION BY g ORDER BY {score_col} DESC, paper_id) - {score_col} AS gap
              FROM {table}))"""


def best(k: int) -> str:
    """Build the ``best`` CTE with the top ``k`` rows of each group in ``tiers``, ranked in ``rk``."""
    return f"""best AS (
        SELECT *, row_number() OVER (PARTITION BY g ORDER BY tier, paper_id)::INT AS rk FROM tiers QUALIFY rk <= {k})"""


def matches(postings: str) -> str:
    """Build the ``matches(g, paper_id)`` CTE for the queries in ``texts(g)``, ignoring keywords not in ``postings``."""
    return f"""
    known AS (
        SELECT DISTINCT g, term FROM (SELECT g, unnest(string_split(g, ',')) AS term FROM texts WHERE g <> '')
        WHERE term IN (SELECT term FROM {postings})),
    matches AS (
        SELECT g, paper_id
        FROM (SELECT *, count(*) OVER (PARTITION BY g) AS n_known FROM known) JOIN {postings} USING (term)
        GROUP BY g, paper_id, n_known HAVING count(DISTINCT term) = n_known)"""


EXAMPLE_TEXT = "texts AS (SELECT 'deep,learning' AS g)"
MATCHES_AS_MEMBERS = "members AS (SELECT * FROM matches)"


def support(edges: str = "edges") -> str:
    """Build the ``supported(reader_id, paper_id, referred, support)`` CTE for ``histories``, with no threshold."""
    return f"""
    referred_papers AS (SELECT DISTINCT reader_id, dst AS paper_id FROM histories JOIN {edges} ON src = paper_id),
    backing AS (
        SELECT reader_id, dst AS paper_id, count(*) AS n
        FROM referred_papers r JOIN {edges} ON src = r.paper_id GROUP BY reader_id, dst),
    supported AS (
        SELECT reader_id, paper_id, (r.paper_id IS NOT NULL)::DOUBLE AS referred, coalesce(n, 0)::DOUBLE AS support
        FROM referred_papers r FULL JOIN backing USING (reader_id, paper_id))"""


def top_five_per_reader(candidates: str) -> str:
    """Build the ``lists`` CTE with each reader's top five ``candidates`` where ``referred + support > 2``."""
    return f"""lists AS (
        SELECT reader_id, row_number() OVER (PARTITION BY reader_id ORDER BY support DESC, paper_id)::INT AS rk,
               paper_id, referred, support
        FROM {candidates} WHERE referred + support > 2 QUALIFY rk <= 5)"""


UNREAD = "unread AS (SELECT * FROM supported ANTI JOIN histories USING (reader_id, paper_id))"

PATTERNS = """patterns AS (
    SELECT from_id, to_id, CASE WHEN direct.src IS NULL THEN 0 ELSE m END AS n_triangles,
           m * (m - 1) // 2 AS n_diamonds
    FROM (SELECT a.src AS from_id, b.dst AS to_id, count(*) AS m
          FROM pairs a JOIN pairs b ON a.dst = b.src AND a.src <> b.dst GROUP BY ALL)
    LEFT JOIN pairs direct ON direct.src = from_id AND direct.dst = to_id
    WHERE m > 1 OR direct.src IS NOT NULL)"""
