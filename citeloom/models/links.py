"""Link prediction for missing references: generate candidates from the citation graph, then rank by logistic regression."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from citeloom.models.logistic import fit_probability
from citeloom.operators import graph, unread
from citeloom.operators.by_history import find_hubs
from citeloom.operators.ordering import top_k
from citeloom.session import session_for_row_count
from citeloom.sources.scratch import materialize, release, rebind_to_session, tidy
from citeloom.sources.tables import repartition_small_input


class CandidateLimits(NamedTuple):
    """Number of top-cited papers to use as candidates from the whole graph, from each field, and from each hub.

    An ordinary reference contributes everything it cites. A hub cites thousands of papers, so its initial
    candidates, which the model trains on, are computed once for all its citers. Paths through a hub still
    count for every candidate, and its remaining references are also considered for the final suggestions.
    """

    overall: int = 3
    of_field: int = 10
    of_hub: int = 100


DEFAULT_LEADERS = CandidateLimits()

# One in this many known edges is held out of the training graph as a positive example of a missing edge.
_EXAMPLE_EVERY = 10

# Iterative deepening factor: shared rankings are first read to this multiple of k, then this many times deeper each pass.
_DEEPENING = 8

# Candidates come from two views of the graph: without the held-out edges for training, and complete for inference.
# View-specific columns are suffixed with the view name.
_VIEWS = {"training": "NOT is_example", "whole": "true"}

# Number of salt buckets used to spread a hub's candidates across tasks.
_HUB_PARTS = 256

# The features that are the same in both views.
_LIKENESS = ("same_field", "is_newer", "shared_keywords")

_FEATURES = {
    "paths": "ln(1 + n_paths)",
    "has_path": "IF(n_paths > 0, 1, 0)",
    "popularity": "ln(1 + cited.n_citers)",
    "list_length": "ln(1 + citing.n_references)",
    "same_field": "IF(citing.field = cited.field, 1, 0)",
    "is_overall_leader": "overall",
    "is_newer": "IF(cited.pub_year > citing.pub_year, 1, 0)",
    "shared_keywords": "coalesce(array_size(array_intersect(citing.keywords, cited.keywords)), 0)",
}


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _build_paper_profiles(
    known: DataFrame, papers: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Return the per-view degrees, field, year and hashed keywords of every paper in the known edges."""
    endpoints = known.select(
        "is_example", posexplode(array("src", "dst")).alias("is_cited", "paper_id")
    )
    degrees = (
        F.expr(f"count_if(is_cited = {is_cited} AND {edge_filter}) AS {name}_{view}")
        for view, edge_filter in _VIEWS.items()
        for is_cited, name in enumerate(("n_references", "n_citers"))
    )
    hashed_keywords = keywords.groupBy("paper_id").agg(
        collect_list(F.hash("term")).alias("keywords")
    )
    return materialize(
        endpoints.groupBy("paper_id")
        .agg(*degrees)
        .join(papers.select("paper_id", "field", "pub_year"), "paper_id", "left")
        .join(hashed_keywords, "paper_id", "left")
    )


def _generate_raw_candidates(
    known: DataFrame,
    hubs: dict[str, DataFrame],
    profiles: DataFrame,
    leaders: CandidateLimits,
) -> DataFrame:
    """Generate two-hop, top-in-field and top-overall candidates, each with its profile as ``cited``.

    A pair has one row per path or source that produced it. ``n_paths`` is null in a view that lacks that path or source.
    """
    profile_expr = (
        "struct(n_citers_training, n_citers_whole, field, pub_year, keywords)"
    )
    cited = graph.as_endpoint(profiles, "dst", cited=profile_expr)
    citing = graph.as_endpoint(
        profiles.filter("n_references_whole > 0"), "src", field="field"
    )
    first_hops = known.withColumnRenamed("dst", "middle")
    second_hops = known.withColumnRenamed("src", "middle")

    non_hub_hops = second_hops
    top_by_hub = []
    top_by_field = []
    top_overall = []
    for view, edge_filter in _VIEWS.items():
        n_paths_col = f"n_paths_{view}"
        citation_order = [desc(f"cited.n_citers_{view}"), "dst"]
        non_hub_hops = non_hub_hops.join(
            hubs[view].withColumn("is_hub", lit(True)), "middle", "left"
        )
        non_hub_hops = non_hub_hops.withColumn(
            n_paths_col, F.expr(f"IF({edge_filter} AND is_hub IS NULL, 1, NULL)")
        ).drop("is_hub")
        zero_path_cited = cited.withColumn(n_paths_col, lit(0))
        if not hubs[view].isEmpty():
            from_hubs = (
                second_hops.filter(edge_filter)
                .join(hubs[view], "middle")
                .join(zero_path_cited, "dst")
            )
            top_by_hub.append(
                top_k(from_hubs, citation_order, leaders.of_hub, ["middle"])
            )
        with_field = zero_path_cited.withColumn("field", col("cited.field")).filter(
            "field IS NOT NULL"
        )
        top_by_field.append(
            top_k(with_field, citation_order, leaders.of_field, ["field"])
        )
        top_overall.append(
            zero_path_cited.orderBy(*citation_order)
            .limit(leaders.overall)
            .withColumn(f"overall_{view}", lit(1))
        )

    def merge_views(
        dfs: list[DataFrame], group_cols: list[str], *prefixes: str
    ) -> DataFrame:
        agg_exprs = (
            F.max(f"{prefix}_{view}").alias(f"{prefix}_{view}")
            for prefix in prefixes
            for view in _VIEWS
        )
        return materialize(
            _union_by_name(dfs).groupBy(*group_cols, "dst", "cited").agg(*agg_exprs)
        )

    non_hub_hops = non_hub_hops.filter(
        "coalesce(n_paths_training, n_paths_whole) = 1"
    ).join(cited, "dst")
    path_pairs = repartition_small_input(first_hops).join(
        _union_by_name([non_hub_hops, *top_by_hub]).drop("is_example", "rk"), "middle"
    )
    path_pairs = path_pairs.withColumn(
        "n_paths_training", when(~col("is_example"), col("n_paths_training"))
    )
    field_pairs = citing.join(merge_views(top_by_field, ["field"], "n_paths"), "field")
    overall_pairs = citing.crossJoin(
        broadcast(merge_views(top_overall, [], "n_paths", "overall"))
    )
    return (
        _union_by_name([path_pairs, field_pairs, overall_pairs])
        .drop("middle", "field", "is_example")
        .filter("src != dst")
    )


def _aggregate_candidates(
    known: DataFrame,
    hubs: dict[str, DataFrame],
    profiles: DataFrame,
    leaders: CandidateLimits,
) -> DataFrame:
    """Materialize one narrow row for each candidate pair that is not already an edge in its view.

    Raw candidates for both views are shuffled once, by citing paper, then compared with it and aggregated.
    """
    flagged_profiles = profiles.join(
        hubs["whole"].selectExpr("middle AS paper_id", "true AS is_hub"),
        "paper_id",
        "left",
    )
    fan_out = f"IF(is_hub, {leaders.of_hub}, n_references_whole)"
    row_estimate = flagged_profiles.selectExpr(
        f"sum(n_citers_whole * (1 + {fan_out}) + {leaders.overall + leaders.of_field})"
    )
    known = rebind_to_session(
        known, session_for_row_count(known.sparkSession, row_estimate.first()[0] or 0)
    )

    salt_counts = broadcast(
        hubs["whole"].selectExpr("middle AS src", f"{_HUB_PARTS} AS n_parts")
    )
    salt_expr = f"explode(sequence(0, IF(is_hub, {_HUB_PARTS - 1}, 0)))"
    citing = graph.as_endpoint(
        flagged_profiles, "src", part=salt_expr, citing="struct(*)"
    )
    agg_exprs = [f"max({_FEATURES[name]}) AS {name}" for name in _LIKENESS] + [
        "max(is_example) AS is_example"
    ]
    for view in _VIEWS:
        agg_exprs += [
            f"int(sum(n_paths_{view})) AS n_paths_{view}",
            f"max(overall_{view}) AS overall_{view}",
            f"int(max(cited.n_citers_{view})) AS n_citers_{view}",
            f"int(max(citing.n_references_{view})) AS n_references_{view}",
        ]
    return materialize(
        _union_by_name(
            [known, _generate_raw_candidates(known, hubs, profiles, leaders)]
        )
        .join(salt_counts, "src", "left")
        .withColumn("part", F.expr("pmod(hash(dst), coalesce(n_parts, 1))"))
        .repartition("src", "part")
        .join(citing.repartition("src", "part").hint("shuffle_hash"), ["src", "part"])
        .groupBy("src", "part", "dst")
        .agg(*map(F.expr, agg_exprs))
        .filter("is_example IS NOT false")
        .drop("part")
    )


def _candidates_for_view(
    candidates: DataFrame, known: DataFrame, hubs: DataFrame, view: str
) -> DataFrame:
    """Select the candidates for one view and add the paths through its hubs to ``n_paths``."""
    view_candidates = candidates.filter(f"n_paths_{view} IS NOT NULL").selectExpr(
        "src",
        "dst",
        *_LIKENESS,
        "is_example IS true AS is_withheld",
        f"n_paths_{view} AS n_paths",
        f"zeroifnull(overall_{view}) AS overall",
        f"struct(n_citers_{view} AS n_citers) AS cited",
        f"struct(n_references_{view} AS n_references) AS citing",
    )
    if hubs.isEmpty():
        return view_candidates
    edges = known.filter(_VIEWS[view]).select("src", "dst")
    to_hubs, from_hubs = (
        edges.toDF(*cols).join(hubs, "middle")
        for cols in (("src", "middle"), ("middle", "dst"))
    )
    hub_paths = view_candidates.join(to_hubs, "src").join(
        from_hubs, ["middle", "dst"], "left_semi"
    )
    with_counts = view_candidates.join(
        materialize(hub_paths.groupBy("src", "dst").count()), ["src", "dst"], "left"
    )
    return with_counts.withColumn(
        "n_paths", F.expr("n_paths + zeroifnull(count)")
    ).drop("count")


def _select_features(pairs: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and all features, reusing any feature columns already in ``pairs``."""
    feature_exprs = {
        name: name if name in pairs.columns else expr
        for name, expr in _FEATURES.items()
    }
    return pairs.selectExpr(
        *keep_cols,
        *(f"CAST({expr} AS float) AS {name}" for name, expr in feature_exprs.items()),
    )


def _featurize_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return ``src``, ``dst`` and the features of each candidate."""
    profile_structs = profiles.select("paper_id", struct("*").alias("profile"))
    citing = graph.as_endpoint(profile_structs, "src", citing="profile")
    cited = graph.as_endpoint(profile_structs, "dst", cited="profile")
    return _select_features(
        candidates.join(citing, "src").join(cited, "dst"), "src", "dst"
    )


def _expand_hub_candidates(
    candidates: DataFrame,
    known: DataFrame,
    hubs: DataFrame,
    profiles: DataFrame,
    score: Column,
    k: int,
) -> DataFrame:
    """Find the remaining hub references that could rank in a citer's top ``k``, avoiding an all-pairs join.

    References that share a keyword with the citer are found by a join. The rest rank identically for
    all citers with the same hubs, field and year, so each citer needs only the first ``k`` that it lacks.
    """
    to_hubs = materialize(known.toDF("src", "middle").join(hubs, "middle"))
    from_hubs = materialize(known.toDF("middle", "dst").join(hubs, "middle"))

    def with_keywords(edges: DataFrame, endpoint: str) -> DataFrame:
        return materialize(
            edges.join(
                graph.as_endpoint(profiles, endpoint, keyword="explode(keywords)"),
                endpoint,
            )
        )

    seen_pairs = materialize(
        candidates.select("src", "dst").union(known).join(to_hubs, "src", "left_semi")
    )
    seen_pairs = seen_pairs.union(to_hubs.selectExpr("src", "src AS dst"))
    keyword_matches = repartition_small_input(with_keywords(to_hubs, "src")).join(
        with_keywords(from_hubs, "dst"), ["middle", "keyword"]
    )
    keyword_pairs = keyword_matches.groupBy("src", "dst").agg(
        count_distinct("middle").alias("n_paths"), lit(0).alias("overall")
    )
    extra_candidates = materialize(
        keyword_pairs.join(seen_pairs, ["src", "dst"], "left_anti")
    )

    digest_halves = (
        bit_xor(xxhash64(lit(half), "middle")).alias(half) for half in ("high", "low")
    )
    digests = materialize(
        to_hubs.groupBy("src").agg(struct(*digest_halves).alias("hubs"))
    )
    paths = (
        to_hubs.join(digests, "src")
        .select("hubs", "middle")
        .distinct()
        .join(from_hubs, "middle")
    )
    profile_cols = "field, pub_year, CAST(NULL AS array<int>) AS keywords"
    cited = graph.as_endpoint(
        profiles, "dst", cited=f"struct(n_citers, {profile_cols})"
    )
    citing = graph.as_endpoint(
        profiles, "src", citing=f"struct(0 AS n_references, {profile_cols})"
    )
    hub_references = materialize(
        paths.groupBy("hubs", "dst").agg(count("*").alias("n_paths")).join(cited, "dst")
    )

    pending = materialize(digests.join(citing, "src"))
    excluded = seen_pairs.union(extra_candidates.select("src", "dst"))
    depth = k
    while not pending.isEmpty():
        depth *= _DEEPENING
        rankings = unread.TopRankings(
            _rank_by_hub_group(pending, hub_references, score, depth),
            ["hubs", "citing"],
            depth,
        )
        eligible = rankings.offered_to(pending).join(
            excluded, ["src", "dst"], "left_anti"
        )
        top_candidates = materialize(
            top_k(eligible, ["place"], k, ["src"]).select("src", "rk", "dst", "n_paths")
        )
        incomplete = pending.join(
            top_candidates.filter(col("rk") == k), "src", "left_anti"
        )
        pending = materialize(
            incomplete.join(
                rankings.rows.filter(col("place") == depth), rankings.by, "left_semi"
            )
        )
        extra_candidates = extra_candidates.union(
            top_candidates.join(pending, "src", "left_anti").selectExpr(
                "src", "dst", "n_paths", "0"
            )
        )
        release(rankings.rows)
    return extra_candidates


def _rank_by_hub_group(
    citers: DataFrame, hub_references: DataFrame, score: Column, depth: int
) -> DataFrame:
    """Return the top ``depth`` hub references for each ``(hubs, citing)`` group in ``citers``, with the rank as ``place``.

    A citer's year does not affect the order within a publication year, so each year's top papers are computed once per field.
    """

    def rank_pairs(pairs: DataFrame, *group_cols: str) -> DataFrame:
        keep_cols = ["hubs", "citing", "cited", "dst", "n_paths"]
        scored = _select_features(
            pairs.withColumn("overall", lit(0)), *keep_cols
        ).select(*keep_cols, score)
        return materialize(
            top_k(
                scored,
                [desc("score"), "dst"],
                depth,
                ["hubs", "citing", *group_cols],
                "place",
            )
        )

    citing_without_year = col("citing").withField("pub_year", lit(None).cast("int"))
    citer_groups = materialize(
        citers.select("hubs", "citing")
        .distinct()
        .withColumn("undated", citing_without_year)
    )
    field_groups = citer_groups.selectExpr("hubs", "undated AS citing").distinct()
    top_by_year = rank_pairs(
        repartition_small_input(hub_references).join(field_groups, "hubs"),
        "cited.pub_year",
    )
    rankings = rank_pairs(
        repartition_small_input(top_by_year)
        .withColumnRenamed("citing", "undated")
        .join(citer_groups, ["hubs", "undated"])
    )
    release(citer_groups, top_by_year)
    return rankings


@tidy
def suggest_references(
    known: DataFrame,
    papers: DataFrame,
    keywords: DataFrame,
    k: int,
    seed: int,
    leaders: CandidateLimits = DEFAULT_LEADERS,
) -> DataFrame:
    """Suggest up to ``k`` missing references per citing paper in ``known``, materialized as ``(src, rk, dst, score)``.

    For training, a tenth of the known edges is held out of the graph, and the model learns to
    distinguish them from the other candidates. Suggestions are then generated from all known edges.
    """
    is_example = pmod(xxhash64(lit(seed), "src", "dst"), lit(_EXAMPLE_EVERY)) == 0
    known = materialize(known.select("src", "dst", is_example.alias("is_example")))
    profiles = _build_paper_profiles(known, papers, keywords)
    hubs = {
        view: graph.as_endpoint(find_hubs(known.filter(edge_filter)), "middle")
        for view, edge_filter in _VIEWS.items()
    }
    candidates = _aggregate_candidates(known, hubs, profiles, leaders)

    examples = _select_features(
        _candidates_for_view(candidates, known, hubs["training"], "training"),
        "is_withheld",
    )
    score = fit_probability(examples, list(_FEATURES), "is_withheld").alias("score")
    inference_candidates = _candidates_for_view(
        candidates, known, hubs["whole"], "whole"
    ).filter("NOT is_withheld")
    features = _select_features(inference_candidates, "src", "dst")
    if not hubs["whole"].isEmpty():
        inference_profiles = profiles.withColumnsRenamed(
            {"n_citers_whole": "n_citers", "n_references_whole": "n_references"}
        )
        extra_candidates = _expand_hub_candidates(
            inference_candidates,
            known.select("src", "dst"),
            hubs["whole"],
            inference_profiles,
            score,
            k,
        )
        features = features.unionByName(
            _featurize_candidates(extra_candidates, inference_profiles)
        )
    suggestions = top_k(
        features.select("src", "dst", score), [desc("score"), "dst"], k, ["src"]
    )
    return materialize(
        suggestions.select("src", "rk", "dst", "score"), known.sparkSession
    )
