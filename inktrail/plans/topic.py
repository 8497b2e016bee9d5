"""Find a topic's distinct pages and rank their contributors.

A topic's pages are its *seeds*, whose title contains it, the pages that their links resolve to
(*outbound*), and the pages with a link whose target title contains it (*inbound*).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, ranking_order
from inktrail.functions.times import utc_year
from inktrail.functions.titles import contains_topic
from inktrail.graph.paths import distances
from inktrail.graph.walks import personalised_page_rank
from inktrail.operators.ranking import (
    with_row_number,
    top_per_group,
    with_competition_rank,
)
from inktrail.operators.revisions import (
    explode_timestamped_revisions,
    revision_count,
    explode_revisions,
)
from inktrail.operators.selective import filter_by_keys, selective_join
from inktrail.operators.skew import salted_join
from inktrail.plans.histories import reverts_and_reverted_revisions
from inktrail.plans.links import TARGET_KEY, link_graph, link_targets, page_targets
from inktrail.plans.weighted_topic import WeightedTopic
from inktrail.scratch import materialize, materialize_for_join, stage

ROUTES = ("seed", "outbound", "inbound")

# Filters to rows where the given column matches a topic. May add columns identifying the topic.
Matcher = Callable[[DataFrame, str], DataFrame]


def find_routes(
    pages: DataFrame, links: DataFrame, matcher: Matcher, *keys: str
) -> DataFrame:
    """Return ``keys``, ``p_id`` and ``route`` for each seed, outbound and inbound match.

    Page ids may be duplicated or missing from ``pages``. Only ids and titles are read. Targets are
    deduplicated before the join to pages, so a heavily linked title is a single row.
    """
    normalized_links = link_targets(links)
    seeds = matcher(pages.select("p_id", "p_title"), "p_title").select(*keys, "p_id")
    seed_links = selective_join(
        normalized_links, seeds.withColumnRenamed("p_id", "src"), ["src"]
    )
    distinct_targets = seed_links.select(*keys, *TARGET_KEY).distinct()
    outbound = selective_join(page_targets(pages), distinct_targets, TARGET_KEY)
    return (
        seeds.withColumn("route", F.lit("seed"))
        .union(outbound.select(*keys, "dst", F.lit("outbound")))
        .union(
            matcher(normalized_links, "title").select(*keys, "src", F.lit("inbound"))
        )
    )


def _find_topic_routes(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    return find_routes(
        pages, links, lambda df, title_col: df.filter(contains_topic(title_col, topic))
    )


def reachable_page_ids(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Return the topic's distinct ``p_id`` values, including link sources not in ``pages``."""
    return _find_topic_routes(pages, links, topic).select("p_id").distinct()


def topic_pages(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Filter ``pages`` to those that belong to the topic, which is matched as literal text."""
    return filter_by_keys(pages, _find_topic_routes(pages, links, topic), "p_id")


def page_set(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Return the topic's pages with ``is_seed``, ``is_outbound`` and ``is_inbound`` flags."""
    flags = [
        F.bool_or(F.col("route") == route).alias(f"is_{route}") for route in ROUTES
    ]
    page_flags = _find_topic_routes(pages, links, topic).groupBy("p_id").agg(*flags)
    return selective_join(pages.select("p_id", "p_title"), page_flags, ["p_id"])


def rank_contributors(counts: DataFrame) -> DataFrame:
    """Prepend a 1-based ``rank`` column to the contributor counts."""
    ranked = with_row_number(counts, ranking_order(), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def experts(
    pages: DataFrame, links: DataFrame, topic: str, without: DataFrame | None = None
) -> DataFrame:
    """Rank the topic's contributors by revision ``count``, with their distinct ``pages`` count.

    Accounts whose ``name`` is in ``without`` are excluded before ranking.
    """
    revisions = explode_revisions(
        topic_pages(pages, links, topic), *CONTRIBUTOR_FIELDS, "p_id"
    )
    counts = revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
        F.count("*").alias("count"), F.count_distinct("p_id").alias("pages")
    )
    if without is not None:
        counts = salted_join(materialize_for_join(counts), without, ["name"], "anti")
    return rank_contributors(counts)


def experts_by_surviving_revisions(
    pages: DataFrame, links: DataFrame, topic: str
) -> DataFrame:
    """Rank the topic's contributors by their ``count`` of surviving revisions.

    Reverts and reverted revisions are counted separately in ``fleeting``.
    """
    matched_pages = topic_pages(pages, links, topic)
    revision_key = ["p_id", "position"]
    revert_flags = reverts_and_reverted_revisions(matched_pages).withColumn(
        "is_fleeting", F.lit(True)
    )
    revisions = explode_revisions(
        matched_pages, *revision_key, *CONTRIBUTOR_FIELDS
    ).join(revert_flags, revision_key, "left")
    counts = revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
        F.count_if(F.isnull("is_fleeting")).alias("count"),
        F.count("is_fleeting").alias("fleeting"),
    )
    return rank_contributors(counts)


def experts_from_revisions(
    pages: DataFrame, revisions: DataFrame, links: DataFrame, topic: str
) -> DataFrame:
    """Like ``experts`` for a flat revision table, counting each (``p_id``, ``r_id``) once."""
    topic_revisions = filter_by_keys(
        revisions, _find_topic_routes(pages, links, topic), "p_id"
    )
    count = F.count_distinct("p_id", "r_id").alias("count")
    return rank_contributors(topic_revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(count))


def experts_by_year(
    pages: DataFrame, links: DataFrame, topic: str, rows: int = 3
) -> DataFrame:
    """Return each year's top contributors, with their ``share`` of that year's topic revisions."""
    revisions = explode_timestamped_revisions(
        topic_pages(pages, links, topic), *CONTRIBUTOR_FIELDS
    )
    counts = materialize_for_join(
        revisions.groupBy(
            utc_year("edited_at").alias("year"), *CONTRIBUTOR_FIELDS
        ).count()
    )
    totals = counts.groupBy("year").agg(F.sum("count").alias("total"))
    top_contributors = top_per_group(counts, ["year"], ranking_order(), rows).join(
        totals, "year"
    )
    return top_contributors.withColumn("share", F.col("count") / F.col("total")).drop(
        "total"
    )


def experts_by_bytes(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Sum the bytes each contributor added to and removed from the topic's pages."""
    size_change = F.col("size_change")
    revisions = explode_revisions(
        topic_pages(pages, links, topic), *CONTRIBUTOR_FIELDS, "size_change"
    )
    return revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
        F.sum(F.greatest(size_change, F.lit(0))).alias("bytes_added"),
        F.sum(F.greatest(-size_change, F.lit(0))).alias("bytes_removed"),
        F.count_if(size_change.isNull()).alias("unknown_changes"),
    )


def specialists(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Compute each account's share of edits that are on the topic (``focus``).

    ``lift`` is the ratio of that share to the wiki-wide share.
    """
    topic_flags = materialize_for_join(
        reachable_page_ids(pages, links, topic)
    ).withColumn("on_topic", F.lit(True))
    revisions = explode_revisions(
        pages.join(topic_flags, "p_id", "left"), "name", "on_topic"
    )
    accounts = stage(
        revisions.groupBy("name").agg(
            F.count("on_topic").alias("topic_revisions"),
            F.count("*").alias("all_revisions"),
        ),
        usual_focus=F.try_divide(F.sum("topic_revisions"), F.sum("all_revisions")),
    )
    focus = F.col("topic_revisions") / F.col("all_revisions")
    lift = F.try_divide(focus, F.lit(accounts.figures["usual_focus"]))
    topic_accounts = accounts.rows.filter("name IS NOT NULL AND topic_revisions > 0")
    return topic_accounts.withColumns({"focus": focus, "lift": lift})


def compare_rankings(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Compare weighted (``original_*``) and deduplicated (``repaired_*``) counts and ranks.

    Both are computed in a single pass over the page histories.
    """
    weighted = (
        WeightedTopic(pages, links, topic)
        .weights()
        .selectExpr("p_id", "weight", "0L once")
    )
    page_weights = weighted.union(
        _find_topic_routes(pages, links, topic).selectExpr("p_id", "0L", "1L")
    )
    page_weights = page_weights.groupBy("p_id").agg(
        F.max("weight").alias("weight"), F.max("once").alias("once")
    )
    revisions = explode_revisions(
        selective_join(pages, page_weights, ["p_id"]),
        *CONTRIBUTOR_FIELDS,
        "weight",
        "once",
    )
    counts = materialize(
        revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
            F.sum("weight").alias("original_count"),
            F.sum("once").alias("repaired_count"),
        )
    )
    ranked = with_competition_rank(counts, "original_count", "original_rank")
    return with_competition_rank(ranked, "repaired_count", "repaired_rank")


def seed_nodes(pages: DataFrame, topic: str) -> DataFrame:
    """Return the topic's seed pages as graph nodes."""
    return (
        pages.filter(contains_topic("p_title", topic))
        .selectExpr("p_id AS node")
        .distinct()
    )


def random_walk_experts(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Score contributors by personalised PageRank from the topic's seeds.

    Each page's score is split evenly across its revisions, then summed per contributor.
    """
    scores = personalised_page_rank(link_graph(pages, links), seed_nodes(pages, topic))
    scored_pages = pages.join(scores.withColumnRenamed("node", "p_id"), "p_id")
    scored_pages = scored_pages.withColumn(
        "credit", F.try_divide("score", revision_count())
    )
    revisions = explode_revisions(scored_pages, *CONTRIBUTOR_FIELDS, "credit")
    return revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(F.sum("credit").alias("score"))


def link_distance(pages: DataFrame, links: DataFrame, topic: str) -> DataFrame:
    """Return ``p_id``, ``hops`` and ``nearest_seed`` for every page reachable from the seeds."""
    seed_distances = distances(link_graph(pages, links), seed_nodes(pages, topic))
    return seed_distances.selectExpr("node AS p_id", "hops", "seed AS nearest_seed")
