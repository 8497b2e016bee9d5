"""Estimates from mergeable sketches, whose size doesn't grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS
from inktrail.functions.times import format_month, month_index
from inktrail.operators.keywords import MARK
from inktrail.operators.revisions import (
    explode_timestamped_revisions,
    explode_revisions,
)
from inktrail.plans.topic_lists import collect_keywords, tag_revisions_with_topics

# 2 ** 14 HyperLogLog registers: at most 8 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2000
# Counters per possible heavy hitter. About one in this many infrequent targets is a false positive.
_COUNTERS_PER_HEAVY_HITTER = 32


def _contributor_sketch() -> Column:
    # xxhash64 skips nulls, so null flags distinguish a username from an identical IP address.
    contributor_hash = F.xxhash64(
        *CONTRIBUTOR_FIELDS, *map(F.isnull, CONTRIBUTOR_FIELDS)
    )
    return F.hll_sketch_agg(contributor_hash, _HLL_LG_CONFIG_K)


def topic_contributor_counts(
    topics: DataFrame, pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each topic's exact number of ``revisions`` and estimated distinct ``contributors``."""
    keywords = collect_keywords(topics)
    by_tag = tag_revisions_with_topics(keywords, pages, links).groupBy(*MARK)
    sketches = by_tag.agg(
        F.count("*").alias("revisions"), _contributor_sketch().alias("sketch")
    )
    by_topic = keywords.by_topic(sketches).groupBy("topic_id")
    return by_topic.agg(
        F.sum("revisions").alias("revisions"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contributors"),
    )


def monthly_sketches(pages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of contributors per namespace and ``month`` index."""
    revisions = explode_timestamped_revisions(pages, "p_namespace", *CONTRIBUTOR_FIELDS)
    by_month = revisions.groupBy("p_namespace", month_index("edited_at").alias("month"))
    return by_month.agg(_contributor_sketch().alias("sketch"))


def rolling_contributors(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct contributors from ``monthly_sketches``."""
    is_current_month = F.col("age") == 0
    exploded = sketches.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("age")
    )
    merged = exploded.groupBy(
        "p_namespace", (F.col("month") + F.col("age")).alias("month")
    ).agg(
        F.max(F.when(is_current_month, F.hll_sketch_estimate("sketch"))).alias(
            "month_contributors"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("year_contributors"),
    )
    active_months = merged.filter("month_contributors IS NOT NULL")
    return active_months.withColumn("month", format_month(F.col("month")))


def edit_size_quantiles(pages: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of edit sizes by namespace and anonymity."""
    edits = explode_revisions(pages, "p_namespace", "ip", "size_change").dropna(
        subset="size_change"
    )
    quantiles = F.percentile_approx(
        F.abs("size_change"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        edits.groupBy("p_namespace", F.col("ip").isNotNull().alias("is_anonymous"))
        .agg(F.count("*").alias("edits"), quantiles.alias("q"))
        .selectExpr(
            "p_namespace", "is_anonymous", "edits", "q[0] p50", "q[1] p90", "q[2] p99"
        )
    )


def frequent_link_targets(links: DataFrame, one_in: int = 2000) -> DataFrame:
    """Find the targets of at least ``1 / one_in`` of all link rows, with exact ``links`` counts.

    The first scan counts rows in a fixed number of hash buckets. A heavy hitter's bucket must
    also meet the threshold, and at most ``one_in`` buckets can. The second scan counts only the
    titles in those buckets, so few other titles are shuffled.
    """
    bucket = F.pmod(F.xxhash64("*"), F.lit(one_in * _COUNTERS_PER_HEAVY_HITTER))
    targets = links.select("pl_namespace", "pl_title").withColumn("counter", bucket)
    link_count = F.count("*").alias("links")
    is_frequent = F.col("links") * one_in >= links.count()
    frequent_buckets = targets.groupBy("counter").agg(link_count).filter(is_frequent)
    candidates = targets.join(F.broadcast(frequent_buckets), "counter", "semi")
    return (
        candidates.groupBy("pl_namespace", "pl_title")
        .agg(link_count)
        .filter(is_frequent)
    )
