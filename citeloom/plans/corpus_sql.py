"""DuckDB reference queries for the corpus plans."""

from citeloom.plans.common_sql import statement
from citeloom.plans.imports_sql import ABSTRACT_TOKEN_LISTS

CORPUS = "corpus AS (SELECT * FROM abstracts)"

# DuckDB lowercases a dotted capital I to a plain i; Unicode's full case mapping keeps the dot.
WORDS = r"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, paper_id, text FROM corpus),
    pieces AS (
        SELECT row_no, paper_id,
               unnest(regexp_split_to_array(lower(replace(text, chr(304), 'i' || chr(775))), '[ \t\n\r\f]')) AS piece
        FROM numbered),
    words AS MATERIALIZED (
        SELECT row_no, paper_id, regexp_replace(piece, '^[^a-z]+|[^a-z]+$', '', 'g') AS term
        FROM pieces WHERE term <> '')"""

SCORES = f"""{WORDS},
    frequencies AS (SELECT paper_id, term, count(*) AS tf FROM words GROUP BY ALL),
    vocabulary AS (SELECT term, count(DISTINCT row_no) AS df, count(*) AS total_tf FROM words GROUP BY ALL),
    scores AS (
        SELECT paper_id, term, tf, df, tf * log10((SELECT count(*) FROM corpus) / df) AS score
        FROM frequencies JOIN vocabulary USING (term))"""

_TERM_RANK = (
    "row_number() OVER (PARTITION BY paper_id ORDER BY round(score, 9) DESC, term)::INT"
)

KEYWORDS = f"{SCORES}, keywords AS (SELECT paper_id, {_TERM_RANK} AS rk, term, tf, df, score FROM scores QUALIFY rk <= 10)"

POSTINGS = f"""{KEYWORDS},
    postings AS (SELECT term, paper_id FROM keywords QUALIFY count(*) OVER (PARTITION BY term) > 1)"""

_TOKENS = (
    "[lower(word) FOR word IN regexp_extract_all(coalesce(text, ''), '[A-Za-z0-9_-]+')]"
)

_TOKEN_COUNTS = f"""token_counts AS (
    SELECT paper_id, token, count(*) AS tf FROM (SELECT paper_id, unnest({_TOKENS}) AS token FROM abstracts)
    GROUP BY ALL)"""

PAPER_KEYWORDS = statement(CORPUS, KEYWORDS, "SELECT * FROM keywords")

KEYWORD_INDEX_BUILD = statement(
    CORPUS,
    POSTINGS,
    "SELECT term, count(*) AS n_papers, list(paper_id ORDER BY paper_id) AS paper_ids FROM postings GROUP BY term",
)

KEYWORD_POPULARITY = statement(
    CORPUS,
    KEYWORDS,
    """SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rk, term, count(*) AS n_papers, df,
           avg(tf) AS mean_tf
    FROM keywords GROUP BY term, df ORDER BY 1 LIMIT 20""",
)

OUTSIDE_IDF_KEYWORDS = statement(
    CORPUS,
    SCORES,
    """outside AS (
        SELECT paper_id, term, tf * log10(50000000 / greatest(coalesce(doc_count, 1), 1)) AS score
        FROM frequencies LEFT JOIN outside_terms USING (term))""",
    f"SELECT paper_id, {_TERM_RANK} AS rk, term, score FROM outside QUALIFY rk <= 10",
)

_AUTHOR_TERMS = statement(
    "corpus AS (SELECT paper_id, unnest(author_keywords) AS text FROM papers)",
    WORDS,
    "SELECT DISTINCT term, paper_id, true AS by_author FROM words",
)

AUTHOR_KEYWORD_INDEX = f"""
    SELECT term, paper_id, CASE WHEN rk IS NULL THEN 'author' WHEN by_author THEN 'both' ELSE 'abstract' END AS origin
    FROM ({PAPER_KEYWORDS}) FULL JOIN ({_AUTHOR_TERMS}) USING (term, paper_id)
    QUALIFY count(*) OVER (PARTITION BY term) > 1"""

SMOOTHED_TFIDF = statement(
    _TOKEN_COUNTS,
    """SELECT *, log10(((SELECT count(*) FROM abstracts) + 1) / (df + 1)) AS idf,
           tf * log10(((SELECT count(*) FROM abstracts) + 1) / (df + 1)) AS tf_idf
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM token_counts)""",
)

TERM_STATISTICS = statement(
    _TOKEN_COUNTS,
    "SELECT token, count(*) AS df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf FROM token_counts GROUP BY token",
)

CORPUS_SUMMARY = statement(
    CORPUS,
    SCORES,
    """SELECT count(*) AS n_rows, count(DISTINCT paper_id) AS n_papers,
           count(*) - (SELECT count(DISTINCT row_no) FROM words) AS n_rows_without_terms,
           (SELECT count(*) FROM words) AS n_occurrences,
           (SELECT count(*) FROM vocabulary) AS vocabulary,
           (SELECT count(*) FROM vocabulary WHERE df = 1) AS n_single_row_terms
    FROM corpus""",
)

ABSTRACT_LOOKUP = (
    f"SELECT paper_id, added_at, {_TOKENS} AS tokens FROM abstracts WHERE paper_id = 6"
)

TEXT_CORPUS_EXPLORATION = f"""
    WITH lists AS ({ABSTRACT_TOKEN_LISTS}),
    counts AS (
        SELECT paper_id, token, count(*) AS tf FROM (SELECT paper_id, unnest(tokens) AS token FROM lists) GROUP BY ALL),
    sizes AS (SELECT (SELECT count(*) FROM lists) AS n_rows, count(DISTINCT token) AS vocabulary FROM counts)
    SELECT paper_id, token, tf, df, tf * log10((n_rows + 1) / (df + 1)) AS tf_idf, n_rows, vocabulary
    FROM (SELECT *, count(*) OVER (PARTITION BY token) AS df FROM counts), sizes"""
