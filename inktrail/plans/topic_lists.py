"""Plans that each process a whole list of topics (``topic_id``, ``keyword``) in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, ranking_order
from inktrail.operators.keywords import MARK, KeywordMatcher
from inktrail.operators.ranking import top_per_group
from inktrail.operators.revisions import explode_revisions
from inktrail.operators.selective import selective_join
from inktrail.operators.skew import repartition_for_fanout
from inktrail.plans.topic import find_routes
from inktrail.scratch import materialize


def collect_keywords(topics: DataFrame) -> KeywordMatcher:
    """Build a literal-text matcher for the topics, skipping null and empty keywords."""
    return KeywordMatcher(topics.select("topic_id", "keyword").filter("keyword <> ''"))


def tag_revisions_with_topics(
    matcher: KeywordMatcher, pages: DataFrame, links: DataFrame | None
) -> DataFrame:
    """Return the revisions of all topic pages, with their contributor and topic bitmask.

    Each revision appears once per matching bitmask ``block``, rather than once per topic.
    If ``links`` is None, a topic's pages are only those whose title contains it.
    """
    if links is None:
        matches = matcher.mark(pages.select("p_id", "p_title"), "p_title")
    else:
        matches = find_routes(pages, links, matcher.mark, *MARK)
    page_masks = matches.groupBy("p_id", "block").agg(F.bit_or("mask").alias("mask"))
    return explode_revisions(
        selective_join(pages, page_masks, ["p_id"]), *MARK, *CONTRIBUTOR_FIELDS
    )


def contributor_counts(
    topics: DataFrame, pages: DataFrame, links: DataFrame | None = None
) -> DataFrame:
    """Return each contributor's revision ``count`` per ``topic_id``.

    Revisions are pre-aggregated per combination of topics, so a long history that belongs to every
    topic is exploded only once.
    """
    matcher = collect_keywords(topics)
    counts = (
        tag_revisions_with_topics(matcher, pages, links)
        .groupBy(*MARK, *CONTRIBUTOR_FIELDS)
        .count()
    )
    by_topic = matcher.by_topic(counts).groupBy("topic_id", *CONTRIBUTOR_FIELDS)
    return by_topic.agg(F.sum("count").alias("count"))


def experts(
    topics: DataFrame, pages: DataFrame, links: DataFrame, rows: int = 20
) -> DataFrame:
    """Return the top contributors for each topic. Null and empty keywords are skipped."""
    counts = contributor_counts(topics, pages, links)
    return top_per_group(counts, ["topic_id"], ranking_order(), rows)


def wildcard_matches(
    topics: DataFrame, pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Count the page and link titles each keyword matches, literally and as a LIKE pattern.

    Titles are never shuffled: they are counted map-side per combination of matches.
    """
    keyword_variants = topics.selectExpr(
        "topic_id", "keyword", "explode(array(false, true)) AS is_pattern"
    )
    matcher = KeywordMatcher(keyword_variants, wildcards=F.col("is_pattern"))
    titles = pages.selectExpr("p_title AS title", "true AS is_page")
    titles = titles.union(links.selectExpr("pl_title", "false"))
    matches = matcher.by_topic(
        matcher.mark(titles, "title").groupBy(*MARK, "is_page").count()
    )
    counts = matches.groupBy("topic_id").agg(
        F.expr("sum(count) FILTER (WHERE is_page AND NOT is_pattern) AS literal_pages"),
        F.expr("sum(count) FILTER (WHERE is_page AND is_pattern) AS pattern_pages"),
        F.expr(
            "sum(count) FILTER (WHERE NOT is_page AND NOT is_pattern) AS literal_links"
        ),
        F.expr("sum(count) FILTER (WHERE NOT is_page AND is_pattern) AS pattern_links"),
    )
    return topics.select("topic_id").join(counts, "topic_id", "left").fillna(0)


def contributor_concentration(topics: DataFrame, pages: DataFrame) -> DataFrame:
    """Measure contributor concentration on each topic's seed pages.

    ``top_share`` is the top contributor's share of revisions, ``half_count`` is the minimum number
    of contributors who account for half of them, and ``gini`` is the Gini coefficient. All are
    derived from a histogram of revisions per contributor, so a topic's window partition has fewer
    than sqrt(2 * revisions) rows.
    """
    counts = contributor_counts(topics, pages).withColumnRenamed("count", "each")
    histogram = counts.groupBy("topic_id", "each").agg(F.count("*").alias("people"))
    topic_window = Window.partitionBy("topic_id")
    cumulative_window = topic_window.orderBy(F.desc("each"))
    bin_revisions = F.col("each") * F.col("people")
    histogram = histogram.withColumns(
        {
            "revisions": F.sum(bin_revisions).over(topic_window),
            "contributors": F.sum("people").over(topic_window),
            "made_above": F.sum(bin_revisions).over(cumulative_window) - bin_revisions,
            "people_above": F.sum("people").over(cumulative_window) - F.col("people"),
        }
    )
    contributors_needed = F.ceil(F.expr("(revisions / 2 - made_above) / each"))
    reaches_half = contributors_needed.between(1, F.col("people"))
    gini_weight = F.expr("double(contributors - people - 2 * people_above)")
    return histogram.groupBy("topic_id", "revisions", "contributors").agg(
        (F.max("each") / F.col("revisions")).alias("top_share"),
        F.min(F.when(reaches_half, F.col("people_above") + contributors_needed)).alias(
            "half_count"
        ),
        (
            F.sum(bin_revisions * gini_weight)
            / F.expr("double(contributors) * revisions")
        ).alias("gini"),
    )


def contributor_overlap(topics: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the shared account count and Jaccard similarity for each pair of topics.

    Only seed pages are considered. To avoid a self-join on accounts, they are first counted per
    distinct topic set, which is bounded by the topic list. Each set then adds its count to every
    topic pair it contains.
    """
    matcher = collect_keywords(topics)
    edits = tag_revisions_with_topics(matcher, pages, None).filter("name IS NOT NULL")
    edits = matcher.by_topic(
        edits.groupBy("name", "block").agg(F.bit_or("mask").alias("mask"))
    )
    topic_sets = edits.groupBy("name").agg(
        F.sort_array(F.collect_list("topic_id")).alias("topics")
    )
    topic_sets = repartition_for_fanout(
        topic_sets.groupBy("topics").agg(F.count("*").alias("accounts")), "topics"
    )
    pairs = materialize(
        topic_sets.selectExpr("*", "posexplode(topics) AS (place, topic_a)")
        .selectExpr("*", "explode(slice(topics, place + 1, size(topics))) AS topic_b")
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("accounts").alias("shared"))
    )
    topic_sizes = pairs.filter("topic_a = topic_b").select("topic_a", "shared")
    return (
        pairs.filter("topic_a < topic_b")
        .join(topic_sizes.toDF("topic_a", "size_a"), "topic_a")
        .join(topic_sizes.toDF("topic_b", "size_b"), "topic_b")
        .selectExpr(
            "topic_a",
            "topic_b",
            "shared",
            "shared / (size_a + size_b - shared) jaccard",
        )
    )
