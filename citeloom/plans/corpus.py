"""Abstract corpus plans: term statistics, keyword extraction and the inverted keyword index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from citeloom.functions import formats
from citeloom.functions.text import tokens
from citeloom.operators import interchange, keyword_index, tfidf
from citeloom.operators.keyword_index import sort_by_term
from citeloom.plans import defaults
from citeloom.plans.loaders import build_job_paths, load_texts
from citeloom.session import run_concurrently
from citeloom.sources import sinks
from citeloom.sources.inputs import read_abstracts, read_import_lines
from citeloom.sources.scratch import materialize, scratch_path
from citeloom.sources.tables import load_table, repartition_small_input, table_path

PREVIEW_ROWS = 20

# Number of documents in the external corpus used to compute the ``outside_terms`` table.
OUTSIDE_DOCUMENTS = 50_000_000

_TERM_VIEWS = {
    "term_frequencies": """
        SELECT paper_id, token, count(*) AS tf
        FROM {prefix}corpus_tokens LATERAL VIEW explode(tokens) AS token
        GROUP BY paper_id, token""",
    "document_frequencies": "SELECT token, count(*) AS df FROM {prefix}term_frequencies GROUP BY token",
}


def build_keyword_index(
    spark: SparkSession,
    abstracts: str,
    output: str,
    keywords_per_paper: int = tfidf.KEYWORDS_PER_PAPER,
) -> DataFrame:
    """Build an inverted index of each paper's top TF-IDF terms from an abstract table or ``id###text`` files.

    Writes the table ``postings/``, ``term###id,id`` lines to ``index/`` and ``(term,List(id, id))``
    lines to ``index_tuples/``. The keyword recommender accepts any of the three formats.
    """
    postings = keyword_index.build_postings(
        read_abstracts(spark, abstracts, output), keywords_per_paper
    )
    _, posting_lists = run_concurrently(
        spark,
        lambda: sinks.write_table(sort_by_term(postings), f"{output}/postings"),
        lambda: materialize(keyword_index.build_posting_lists(postings)),
    )
    run_concurrently(
        spark,
        lambda: sinks.write_lines(
            posting_lists, formats.format_index_line(), f"{output}/index"
        ),
        lambda: sinks.write_lines(
            posting_lists, formats.format_index_tuple_line(), f"{output}/index_tuples"
        ),
    )
    return posting_lists


def register_token_views(
    token_lists: DataFrame, cache: bool = False, prefix: str = ""
) -> list[DataFrame]:
    """Offer ``corpus_tokens``, ``term_frequencies`` and ``document_frequencies`` to SQL users, and return the three.

    The views are lazy, and their names start with ``prefix``. With ``cache`` each is computed once,
    written to scratch space and held in memory, so that not even a lost executor reads the text again.
    """

    def register_view(name: str, df: DataFrame) -> DataFrame:
        df = materialize(df).cache() if cache else df
        df.createOrReplaceTempView(prefix + name)
        return df

    views = [register_view("corpus_tokens", token_lists)]
    for name, query in _TERM_VIEWS.items():
        views.append(
            register_view(
                name, token_lists.sparkSession.sql(query.format(prefix=prefix))
            )
        )
    return views


def register_term_views(abstracts: DataFrame, cache: bool = False) -> None:
    """Tokenize ``(paper_id, text)`` rows and register their temp views with ``register_token_views``."""
    register_token_views(
        repartition_small_input(abstracts).select(
            "paper_id", tokens("text").alias("tokens")
        ),
        cache,
    )


def _preview(scores: DataFrame) -> dict[str, list[dict]]:
    top_rows = scores.orderBy(desc("tf_idf"), "paper_id", "token").take(PREVIEW_ROWS)
    return {"highest_scores": [row.asDict() for row in top_rows]}


def score_tokens(
    spark: SparkSession, abstracts: str, output: str | None = None
) -> DataFrame:
    """Compute smoothed TF-IDF for every token in a table or ``id###text`` files, and report the top scores."""
    scores = tfidf.smoothed_tf_idf(read_abstracts(spark, abstracts, output))
    sinks.write_supported_papers(spark, output, _preview(scores))
    return scores


def summarise_tokens(
    spark: SparkSession, abstracts: str, cache: bool = False
) -> DataFrame:
    """Register optionally cached temp views over a table or ``id###text`` files, and return per-token statistics."""
    register_term_views(read_abstracts(spark, abstracts), cache)
    return spark.sql(
        "SELECT token, count(*) AS df, sum(tf) AS total_tf, max(tf) AS max_tf FROM term_frequencies GROUP BY token"
    )


def look_up_tokens(spark: SparkSession, abstracts: str, paper_id: int) -> DataFrame:
    """Return one paper's tokenized abstracts from a table or ``id###text`` files."""
    paper_abstracts = read_abstracts(spark, abstracts).filter(
        col("paper_id") == paper_id
    )
    return paper_abstracts.select(
        "paper_id", "added_at", tokens("text").alias("tokens")
    )


def explore_corpus(
    spark: SparkSession, lines: str, output: str, paper_id: str | None = None
) -> DataFrame:
    """Load ``id###text`` lines with arbitrary ids for ad hoc queries, and return every token's smoothed TF-IDF.

    The text is read once. Later queries can use the cached views ``imported_corpus_tokens``,
    ``imported_term_frequencies`` and ``imported_document_frequencies``. The report contains the
    corpus size, the top scores and the token lists for ``paper_id``.
    """
    token_lists = interchange.parse_token_lists(
        repartition_small_input(read_import_lines(spark, lines, "abstracts"))
    )
    corpus_tokens, term_freqs, doc_freqs = register_token_views(
        token_lists, cache=True, prefix="imported_"
    )
    corpus_stats = {"n_rows": corpus_tokens.count(), "vocabulary": doc_freqs.count()}
    term_stats = tfidf.join_vocabulary(
        *(df.withColumnRenamed("token", "term") for df in (term_freqs, doc_freqs))
    )
    score = (col("tf") * tfidf.smoothed_idf(corpus_stats["n_rows"])).alias("tf_idf")
    scores = term_stats.select(
        "paper_id", col("term").alias("token"), "tf", "df", score
    )
    paper_tokens = [
        row.tokens
        for row in corpus_tokens.filter(col("paper_id") == paper_id).take(PREVIEW_ROWS)
    ]
    sinks.write_supported_papers(
        spark, output, {**corpus_stats, **_preview(scores), "tokens": paper_tokens}
    )
    return scores.withColumns(
        {name: lit(value).cast("bigint") for name, value in corpus_stats.items()}
    )


def keyword_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the posting list for every term that is a keyword of at least two papers."""
    return build_keyword_index(spark, *build_job_paths(spark, data_dir, "abstracts"))


def paper_keywords(
    spark: SparkSession, data_dir: str, k: int = tfidf.KEYWORDS_PER_PAPER
) -> DataFrame:
    """Return each paper's top ``k`` TF-IDF terms with their term and document frequencies."""
    return tfidf.keywords(load_texts(spark, data_dir), k)


def keyword_popularity(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the most frequent keywords, with frequency statistics that help identify stop words."""
    return keyword_index.popular_keywords(paper_keywords(spark, data_dir), k)


def outside_idf_keywords(
    spark: SparkSession, data_dir: str, outside_documents: int = OUTSIDE_DOCUMENTS
) -> DataFrame:
    """Extract keywords using document frequencies from a larger external corpus to down-weight stylistic terms."""
    external_terms = load_table(spark, data_dir, "outside_terms")
    scores = tfidf.external_tf_idf(
        load_texts(spark, data_dir), external_terms, outside_documents
    )
    return tfidf.best_terms(scores).select("paper_id", "rk", "term", "score")


def author_keyword_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index extracted and author-supplied keywords, and write ``postings/`` for the keyword recommender."""
    papers = load_table(spark, data_dir, "papers", "paper_id", "author_keywords")
    postings = keyword_index.with_author_terms(paper_keywords(spark, data_dir), papers)
    return sinks.save_table(
        sort_by_term(postings), f"{output or scratch_path(spark)}/postings"
    )


def smoothed_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute smoothed TF-IDF for every token in every abstract, and report the top scores as a preview."""
    return score_tokens(spark, table_path(data_dir, "abstracts"), output)


def term_statistics_sql(
    spark: SparkSession, data_dir: str, cache: bool = False
) -> DataFrame:
    """Register the corpus temp views and return per-token statistics."""
    return summarise_tokens(spark, table_path(data_dir, "abstracts"), cache)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corpus size and vocabulary statistics as a single row."""
    return tfidf.summarise_corpus(load_texts(spark, data_dir))


def abstract_lookup(
    spark: SparkSession, data_dir: str, paper_id: int = defaults.PAPER_ID
) -> DataFrame:
    """Return one paper's tokenized abstracts, for inspecting the input to its scores."""
    return look_up_tokens(spark, table_path(data_dir, "abstracts"), paper_id)


def text_corpus_exploration(
    spark: SparkSession, data_dir: str, paper_id: str = str(defaults.PAPER_ID)
) -> DataFrame:
    """Return token scores and corpus size for the imported abstracts, and register temp views for ad hoc SQL."""
    return explore_corpus(
        spark, *build_job_paths(spark, data_dir, "import_lines"), paper_id
    )
