"""DuckDB SQL equivalents of the whole-graph plans."""

from citeloom.plans.common_sql import (
    COUNTS,
    EDGES,
    PAIRS,
    VERTICES,
    best,
    ranks,
    statement,
    tiers,
)

CITATION_RANK = statement(
    EDGES,
    VERTICES,
    "members AS (SELECT 0 AS g, paper_id FROM vertices)",
    ranks(),
    "SELECT paper_id, rank FROM ranks",
)

FIELD_CLASSICS = statement(
    EDGES,
    VERTICES,
    "members AS (SELECT field AS g, paper_id FROM papers WHERE field IS NOT NULL)",
    ranks(),
    tiers("ranks", "rank"),
    best(8),
    "SELECT field, rk, paper_id, rank, title, pub_year FROM best JOIN papers USING (paper_id)",
)

PAPER_DEGREES = statement(
    EDGES,
    VERTICES,
    """SELECT paper_id,
           (SELECT count(*) FROM edges WHERE src = paper_id) AS out_degree,
           (SELECT count(*) FROM edges WHERE dst = paper_id) AS in_degree,
           (SELECT count(DISTINCT src) FROM edges WHERE dst = paper_id AND src <> dst) AS n_citers
    FROM vertices""",
)

CITATION_GRAPH_AUDIT = statement(
    EDGES,
    """SELECT (SELECT count(*) FROM citations) AS n_rows,
           (SELECT count(*) FROM citations WHERE dst IS NULL) AS n_unresolved,
           count(*) AS n_pairs,
           (SELECT count(*) FROM edges) - count(*) AS n_repeats,
           count(*) FILTER (e.src = e.dst) AS n_self,
           count(*) FILTER (e.src <> e.dst AND back.src IS NOT NULL) AS n_mutual,
           count(*) FILTER (citing.paper_id IS NULL OR cited.paper_id IS NULL) AS n_uncatalogued,
           count(*) FILTER (cited.pub_year > citing.pub_year) AS n_future
    FROM (SELECT DISTINCT * FROM edges) e
    LEFT JOIN (SELECT DISTINCT * FROM edges) back ON back.src = e.dst AND back.dst = e.src
    LEFT JOIN papers citing ON citing.paper_id = e.src
    LEFT JOIN papers cited ON cited.paper_id = e.dst""",
)

CITER_MESSAGES = statement(
    EDGES,
    VERTICES,
    COUNTS,
    "own AS (SELECT paper_id, coalesce(cited_count, 0) AS own_count FROM vertices LEFT JOIN counts USING (paper_id))",
    "sent AS (SELECT dst AS paper_id, own_count AS message FROM edges JOIN own ON src = own.paper_id)",
    """SELECT paper_id, own_count, count(message) AS n_messages, coalesce(sum(message), 0)::BIGINT AS message_sum,
           max(message) AS message_max
    FROM own LEFT JOIN sent USING (paper_id) GROUP BY ALL""",
)

COCITED_PAPERS = statement(
    PAIRS,
    """SELECT a.dst AS paper_id, row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst)::INT AS rk,
           b.dst AS other_id, count(*) AS n_citers
    FROM pairs a JOIN pairs b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst QUALIFY rk <= 5""",
)

FREQUENT_REFERENCE_SETS = statement(
    PAIRS,
    "twos AS (SELECT src, a.dst AS low, b.dst AS high FROM pairs a JOIN pairs b USING (src) WHERE a.dst < b.dst)",
    """SELECT [low, high] AS paper_ids, count(*) AS n_citers FROM twos GROUP BY low, high HAVING count(*) >= 10
    UNION ALL
    SELECT [low, high, dst], count(*) FROM twos JOIN pairs USING (src) WHERE high < dst
    GROUP BY low, high, dst HAVING count(*) >= 10""",
)
