"""DuckDB reference queries for the evaluation plans."""

from citeloom.plans.common_sql import (
    COUNTS,
    CUTOFF,
    EDGES,
    PAIRS,
    UNREAD,
    VERTICES,
    best,
    top_five_per_reader,
    ranks,
    statement,
    support,
    tiers,
)
from citeloom.plans.defaults import SEED
from citeloom.plans.history_sql import READER_LISTS
from citeloom.plans.keywords_sql import REQUEST_RANKS

# Computes ranking metrics for each list in entries(list_id, rk, paper_id) by pairwise comparison.
QUALITY = f"""{COUNTS},
    placed AS MATERIALIZED (
        SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY rk)::INT AS list_position, paper_id,
               coalesce(cited_count, 0) AS citations,
               row_number() OVER (PARTITION BY list_id ORDER BY coalesce(cited_count, 0) DESC, rk)::INT
                   AS citation_position
        FROM entries LEFT JOIN counts USING (paper_id)),
    inverted AS (
        SELECT list_id, count(*) AS n FROM placed a JOIN placed b USING (list_id)
        WHERE a.list_position < b.list_position AND a.citations < b.citations GROUP BY list_id),
    quality AS (
        SELECT list_id, count(*)::INT AS n_papers, coalesce(any_value(n), 0) AS inversions,
               avg(abs(list_position - citation_position)) AS rank_distance,
               arg_min(citations, list_position) AS top_citations, arg_min(paper_id, list_position) AS top_paper_id
        FROM placed LEFT JOIN inverted USING (list_id) GROUP BY list_id)"""

_SHOWN_ENTRIES = "entries AS (SELECT DISTINCT * FROM shown_lists)"

LIST_CITATION_RERANK = statement(_SHOWN_ENTRIES, QUALITY, "SELECT * FROM placed")

LIST_RANK_QUALITY = statement(
    _SHOWN_ENTRIES, QUALITY, "SELECT * EXCLUDE (top_paper_id) FROM quality"
)

EVALUATION_SUMMARY = statement(
    _SHOWN_ENTRIES,
    QUALITY,
    """kinds AS (
        SELECT list_id, CASE WHEN arg_min(keywords IS NULL, rk) THEN 'history' ELSE 'keyword' END AS list_kind,
               count(*) FILTER (relevant) AS n_relevant, count(relevant) AS n_judged
        FROM entries GROUP BY list_id)""",
    """SELECT list_kind, count(*) AS n_lists, avg(inversions) AS mean_inversions,
           avg(rank_distance) AS mean_rank_distance, avg(top_citations) AS mean_top_citations,
           sum(n_relevant) / nullif(sum(n_judged), 0) AS relevant_share
    FROM quality JOIN kinds USING (list_id) GROUP BY list_kind""",
)

KEYWORD_EXPERIMENT = statement(
    REQUEST_RANKS,
    best(8),
    "entries AS (SELECT request_id AS list_id, rk, paper_id FROM requests JOIN best USING (g))",
    QUALITY,
    """SELECT list_id AS request_id, n_papers, inversions, rank_distance, title AS top_title, top_citations
    FROM quality LEFT JOIN papers ON paper_id = top_paper_id""",
)

HISTORY_EXPERIMENT = statement(
    READER_LISTS,
    "entries AS (SELECT reader_id AS list_id, rk, paper_id FROM lists)",
    QUALITY,
    """SELECT reader_id, n_papers, inversions, rank_distance, top_citations,
           avg(coalesce(cited_count, 0)) AS mean_history_citations
    FROM quality JOIN histories ON reader_id = list_id LEFT JOIN counts USING (paper_id) GROUP BY ALL""",
)

WHOLE_RANKING_AGREEMENT = statement(
    PAIRS,
    """entries AS (
        SELECT 0 AS list_id, row_number() OVER (ORDER BY count(src) DESC, paper_id) AS rk, paper_id
        FROM papers LEFT JOIN pairs ON dst = paper_id GROUP BY paper_id)""",
    QUALITY,
    """SELECT coalesce(max(n_papers), 0)::BIGINT AS n_papers, coalesce(max(inversions), 0) AS inversions,
           max(rank_distance) AS rank_distance
    FROM quality""",
)

HISTORY_HOLDOUT_ACCURACY = statement(
    EDGES,
    f"""histories AS (
        SELECT DISTINCT reader_id, paper_id FROM reading_log WHERE paper_id IS NOT NULL AND read_at < {CUTOFF})""",
    """targets AS (
        SELECT DISTINCT reader_id, paper_id FROM reading_log ANTI JOIN histories USING (reader_id, paper_id)
        WHERE paper_id IS NOT NULL AND reader_id IN (SELECT reader_id FROM histories))""",
    support(),
    UNREAD,
    top_five_per_reader("unread"),
    """tallies AS (
        SELECT reader_id, (SELECT count(*) FROM lists l WHERE l.reader_id = t.reader_id)::INT AS n_recommended,
               count(*) AS n_targets, count(rk)::INT AS hits
        FROM targets t LEFT JOIN lists USING (reader_id, paper_id) GROUP BY t.reader_id)""",
    """SELECT *, hits / greatest(n_recommended, 1) AS hit_precision, hits / n_targets AS hit_recall,
           2 * hits / (n_recommended + n_targets) AS f_measure
    FROM tallies""",
)

RECOMMENDATION_AGE_PROFILE = statement(
    READER_LISTS,
    """years AS (
        SELECT pub_year, count(*) AS n_papers,
               count(*) FILTER (paper_id NOT IN (SELECT paper_id FROM abstracts WHERE regexp_matches(text, '[A-Za-z]')))
                   AS n_without_abstract,
               sum((SELECT count(*) FROM lists WHERE lists.paper_id = papers.paper_id))::BIGINT AS n_recommendations
        FROM papers WHERE pub_year IS NOT NULL GROUP BY pub_year)""",
    """SELECT *, n_papers / sum(n_papers) OVER () AS paper_share,
           n_recommendations / greatest(sum(n_recommendations) OVER (), 1) AS recommendation_share
    FROM years""",
)

SAMPLE_KEYWORDS = f"""
    SELECT term, count(DISTINCT paper_id) AS n_papers FROM term_postings
    GROUP BY term ORDER BY md5('{SEED}:' || term) LIMIT 100"""

SAMPLE_HISTORIES = f"""
    SELECT * FROM (SELECT field, unnest([1, 2, 3, 4, 5]) AS history_no, paper_id FROM papers WHERE field IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY field, history_no ORDER BY md5(concat_ws(':', {SEED}, history_no, paper_id))) <= 8"""

SAMPLED_KEYWORD_EXPERIMENT = statement(
    EDGES,
    VERTICES,
    f"members AS (SELECT term AS g, paper_id FROM term_postings SEMI JOIN ({SAMPLE_KEYWORDS}) USING (term))",
    ranks(),
    tiers("ranks", "rank"),
    best(8),
    "entries AS (SELECT g AS list_id, rk, paper_id FROM best)",
    QUALITY,
    "SELECT list_id AS term, n_papers, inversions, rank_distance, top_paper_id, top_citations FROM quality",
)

SAMPLED_HISTORY_EXPERIMENT = statement(
    EDGES,
    f"histories AS (SELECT struct_pack(field, history_no) AS reader_id, paper_id FROM ({SAMPLE_HISTORIES}))",
    support(),
    top_five_per_reader("supported"),
    "entries AS (SELECT reader_id AS list_id, rk, paper_id FROM lists)",
    QUALITY,
    "SELECT list_id.*, n_papers, inversions, rank_distance, top_paper_id, top_citations FROM quality",
)
