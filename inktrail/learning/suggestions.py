"""Article recommendations for accounts and link prediction for pages.

Both models use the link graph's communities as subjects. Within a subject, pages are ranked by
popularity alone, so the best candidates come from the top of a few ranked lists. This avoids
scoring each account or source page against all pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.times import utc_year
from inktrail.graph.clustering import detect_communities
from inktrail.graph.structure import Edges, Graph
from inktrail.learning.models import SPLIT_YEAR, Predictions, fit_classifier
from inktrail.operators.ranking import with_row_number, top_per_group
from inktrail.operators.revisions import explode_timestamped_revisions
from inktrail.operators.skew import (
    SaltedPartitioning,
    find_hot_keys,
    salted_join,
    with_group_aggregates,
)
from inktrail.plans.links import link_graph
from inktrail.scratch import materialize, materialize_for_join, stage

_GLOBAL_SUBJECT = "all"
# Smoothing prior that prevents inflated scores for subjects with very few editors.
_PRIOR_EDITORS = 20
# One in this many edges is held out as a positive training example of a missing link.
_HOLDOUT_MODULUS = 10
_RANKS_PER_BUCKET = 16

_LINK_FEATURES = {
    "links_back": "double(is_reverse)",
    "same_subject": "double(subject = own_subject)",
    "links_back_within": "double(is_reverse AND subject = own_subject)",
    "fame": "ln(popularity)",
    "standing": "IF(subject = own_subject, ln(popularity / subject_popularity), 0)",
    "room": "ln(degree)",
}


def recommend_articles(
    pages: DataFrame, links: DataFrame, top_n: int = 10, split_year: int = SPLIT_YEAR
) -> Predictions:
    """Recommend ``top_n`` new articles to each account, based on edits before ``split_year``.

    The model assumes that an account picks a subject in proportion to its past activity, then an
    article in proportion to its editor count, and occasionally picks from the whole wiki. The
    result is the exact top N under that model. The metrics compare the number of recommendations
    edited later (``hits``) with a baseline of the most-edited articles (``baseline_hits``).
    """
    edits = explode_timestamped_revisions(
        pages.filter("p_namespace = 0"), "name", "p_id"
    ).dropna(subset="name")
    is_past = (utc_year(F.min("edited_at")) < split_year).alias("is_past")
    interactions = stage(
        edits.groupBy("name", "p_id").agg(is_past), past=F.count_if("is_past")
    )
    history = interactions.rows.filter("is_past").selectExpr("name", "p_id AS node")

    communities = detect_communities(link_graph(pages, links))
    page_subjects = communities.selectExpr(
        "node", f"stack(2, string(first), '{_GLOBAL_SUBJECT}') AS subject"
    )
    page_popularity = page_subjects.join(
        history.groupBy("node").agg(F.count("*").alias("popularity")), "node"
    )
    interests = salted_join(history, page_subjects, ["node"]).groupBy("name", "subject")
    interests = interests.agg(F.count("*").alias("seen"))
    top_pages = _top_pages_by_subject(
        page_popularity, interests.withColumn("depth", F.col("seen") + top_n)
    )

    is_global = F.col("subject") == _GLOBAL_SUBJECT
    affinity = F.when(is_global, 0).otherwise(
        F.expr(f"seen / (total + {_PRIOR_EDITORS})")
    )
    score = F.col("popularity") * (affinity + 1 / max(interactions.figures["past"], 1))
    scored = top_pages.select("name", "node", score.alias("score"), "popularity")
    candidates = materialize(_article_candidates(scored, history, top_n))

    def select_top_n(score_col: str) -> DataFrame:
        ranked = top_per_group(candidates, ["name"], [F.desc(score_col), "node"], top_n)
        return ranked.selectExpr("name", "rank", "node AS p_id")

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(interactions.rows, ["name", "p_id"], "semi").count()

    recommendations = materialize(select_top_n("score"))
    metrics = {
        "hits": count_hits(recommendations),
        "baseline_hits": count_hits(select_top_n("popularity")),
    }
    return Predictions(recommendations, metrics)


def _article_candidates(scored: DataFrame, history: DataFrame, top_n: int) -> DataFrame:
    """Return articles not in ``history`` that may be in an account's top N by score or popularity."""
    score_cols = ("score", "popularity")
    partitioning = SaltedPartitioning("name", "node", find_hot_keys(history, ["name"]))
    combined = partitioning.gather(
        scored.unionByName(history, allowMissingColumns=True)
    )
    candidates = combined.groupBy(*partitioning.keys, "node").agg(
        F.expr("every(score IS NOT NULL) AS is_new"),
        *(F.max(col).alias(col) for col in score_cols),
    )
    window = Window.partitionBy(*partitioning.keys)
    ranks = (
        F.row_number().over(window.orderBy(F.desc(col), "node")) for col in score_cols
    )
    ranked = candidates.filter("is_new").withColumn("rank", F.least(*ranks))
    return ranked.filter(F.col("rank") <= top_n).select("name", "node", *score_cols)


def recommend_links(
    pages: DataFrame, links: DataFrame, link_feed: DataFrame, top_n: int = 10
) -> Predictions:
    """Recommend ``top_n`` new link targets (or all, if fewer exist) for each page that has links.

    Some edges are held out, communities are detected without them, and a classifier is trained to
    identify them among a page's candidates. It then ranks the remaining candidates. ``link_feed``
    is used only to measure recall: the fraction of edges added later that were recommended.
    """
    graph = link_graph(pages, links)
    edges = Edges(graph.edges)
    candidates = materialize(_link_candidates(graph.nodes, edges, top_n))
    probability = fit_classifier(candidates, list(_LINK_FEATURES), "is_hidden")
    scored = candidates.filter("NOT is_hidden").select(
        "src", "dst", probability.alias("chance")
    )
    recommendations = materialize(
        top_per_group(scored, ["src"], [F.desc("chance"), "dst"], top_n)
    )

    added_edges = link_graph(pages, link_feed.filter("change_kind = 'add'")).edges
    future_edges = materialize_for_join(
        added_edges.join(edges.rows, ["src", "dst"], "anti")
    )
    future_edges = salted_join(
        future_edges, edges.degrees().toDF("src", "degree"), ["src"], "semi"
    )
    metrics = future_edges.join(recommendations, ["src", "dst"], "left").selectExpr(
        "count(*) AS future_edges", "try_divide(count(rank), count(*)) AS share_found"
    )
    result = recommendations.selectExpr("src AS src_id", "rank", "dst AS dst_id")
    return Predictions(result, metrics.first().asDict())


def _link_candidates(nodes: DataFrame, edges: Edges, top_n: int) -> DataFrame:
    """Generate candidates from a source's backlinks and the top pages of its subject and the wiki.

    Existing visible targets are excluded. A held-out target is included only if these rules
    generate it. Candidates carry their own attributes, so they only need shuffling by source.
    """
    is_holdout = f"pmod(xxhash64(src, dst), {_HOLDOUT_MODULUS}) = 0"
    visible_graph = Graph(nodes, edges.rows.filter(f"NOT {is_holdout}"))
    page_subjects = detect_communities(visible_graph).selectExpr(
        "node", "first AS subject"
    )
    in_degrees = visible_graph.edges.groupBy("dst").count().toDF("node", "cited")
    page_popularity = page_subjects.join(in_degrees, "node", "left")
    page_popularity = materialize(
        page_popularity.selectExpr(
            "node", "subject", "coalesce(cited, 0) + 1 AS popularity"
        )
    )
    targets = with_group_aggregates(
        page_popularity, ["subject"], F.sum("popularity").alias("subject_popularity")
    )
    targets = materialize(targets).withColumn("home", F.col("subject"))
    target_cols = ("home", "popularity", "subject_popularity")
    sources = (
        edges.degrees()
        .join(page_popularity, "node")
        .selectExpr("node AS src", "degree", "subject")
    )
    sources = materialize(sources)
    subject_keys = F.explode(
        F.array(F.col("subject").cast("string"), F.lit(_GLOBAL_SUBJECT))
    )
    requests = sources.withColumn("subject", subject_keys).withColumn(
        "depth", F.col("degree") + top_n + 1
    )
    top_pages = _top_pages_by_subject(
        targets.withColumn("subject", subject_keys), requests
    )
    relations = top_pages.selectExpr(
        "src", "node", "IF(src = node, 'taken', 'leading') AS tie", *target_cols
    )
    relations = relations.union(
        edges.attach(targets).selectExpr("dst", "src", "'reverse'", *target_cols)
    )
    existing_links = edges.rows.selectExpr(
        "src", "dst AS node", f"IF({is_holdout}, 'hidden', 'taken') tie"
    )
    endpoints = edges.rows.selectExpr("stack(2, src, dst) AS src")
    partitioning = SaltedPartitioning("src", "node", find_hot_keys(endpoints, ["src"]))
    relations = partitioning.gather(
        relations.unionByName(existing_links, allowMissingColumns=True)
    )
    relation_types = ("leading", "reverse", "hidden", "taken")
    flags = [
        F.expr(f"any(tie = '{relation}') AS is_{relation}")
        for relation in relation_types
    ]
    pairs = relations.groupBy(*partitioning.keys, "node").agg(
        *flags, *(F.max(col).alias(col) for col in target_cols)
    )
    candidates = pairs.filter("(is_leading OR is_reverse) AND NOT is_taken")
    enriched = partitioning.join(
        candidates, sources.withColumnRenamed("subject", "own_subject")
    )
    enriched = enriched.withColumnRenamed("home", "subject")
    feature_exprs = (f"{expr} AS {name}" for name, expr in _LINK_FEATURES.items())
    return enriched.selectExpr("src", "node AS dst", "is_hidden", *feature_exprs)


def _top_pages_by_subject(page_popularity: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request (``subject``, ``depth``) to the subject's ``depth`` most popular pages.

    ``page_popularity`` has ``subject``, ``node`` and ``popularity``. Its columns and the subject's
    ``total`` popularity are added to the request. One distributed sort numbers the pages of all
    subjects, so each request maps to a range of row numbers. Rows are joined in buckets, which are
    exploded only after the join.
    """
    ranked = with_row_number(
        page_popularity, ["subject", F.desc("popularity"), "node"], "place"
    )
    subject_ranges = ranked.groupBy("subject").agg(
        F.min("place").alias("head"),
        F.max("place").alias("tail"),
        F.sum("popularity").alias("total"),
    )
    entries = F.collect_list(F.struct(*ranked.drop("subject").columns)).alias("entries")
    buckets = ranked.groupBy(F.expr(f"place DIV {_RANKS_PER_BUCKET} AS box")).agg(
        entries
    )
    bucket_ids_expr = (
        f"explode(sequence(head DIV {_RANKS_PER_BUCKET}, tail DIV {_RANKS_PER_BUCKET}))"
    )
    bucket_requests = materialize(
        salted_join(materialize_for_join(requests), subject_ranges, ["subject"])
        .withColumn("tail", F.expr("least(tail, head + depth - 1)"))
        .withColumn("box", F.expr(bucket_ids_expr))
    )
    hot_keys = find_hot_keys(
        bucket_requests.withColumn("places", F.lit(_RANKS_PER_BUCKET)),
        ["box"],
        weight="places",
    )
    joined = salted_join(bucket_requests, buckets.hint("merge"), ["box"], hot=hot_keys)
    exploded = joined.select(
        *requests.columns, "total", "head", "tail", F.inline("entries")
    )
    return exploded.filter("place BETWEEN head AND tail").drop("place", "head", "tail")
