"""Data quality checks for citation table defects that distort ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from citeloom.operators.graph import as_endpoint

# The contribution of one unordered pair of papers to each metric. ``up`` counts its rows from the
# lower to the higher id (including self-citations), and ``down`` counts the reverse direction.
_METRIC_EXPRS = {
    "n_rows": "n_rows",
    "n_unresolved": "n_rows - up - down",
    "n_pairs": "n_pairs",
    "n_repeats": "up + down - n_pairs",
    "n_self": "IF(low = high, 1, 0)",
    "n_mutual": "IF(n_pairs = 2, 2, 0)",
    "n_uncatalogued": "IF(low_known AND high_known, 0, n_pairs)",
    "n_future": "IF(up > 0 AND high_year > low_year OR down > 0 AND low_year > high_year, 1, 0)",
}


def audit_citations(citations: DataFrame, papers: DataFrame) -> DataFrame:
    """Return one row with counts of unresolved, duplicate, self, mutual, uncatalogued and future citations.

    Grouping by the unordered pair puts both directions in one row, so no self-join is needed.
    """
    pairs = (
        citations.groupBy(
            F.expr("IF(src < dst, src, dst) AS low"),
            F.expr("IF(src > dst, src, dst) AS high"),
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(src <= dst) AS up"),
            F.expr("count_if(src > dst) AS down"),
        )
        .withColumn("n_pairs", F.expr("least(up, 1) + least(down, 1)"))
        .join(
            as_endpoint(papers, "low", low_known="true", low_year="pub_year"),
            "low",
            "left",
        )
        .join(
            as_endpoint(papers, "high", high_known="true", high_year="pub_year"),
            "high",
            "left",
        )
    )
    return pairs.agg(
        *(
            coalesce(F.sum(F.expr(expr)), lit(0)).alias(name)
            for name, expr in _METRIC_EXPRS.items()
        )
    )
