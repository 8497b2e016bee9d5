"""Idempotent merges of change feeds into the master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import (
    CONTRIBUTOR_FIELDS,
    contributor_columns,
    contributor_key,
)
from inktrail.operators.revisions import explode_revisions
from inktrail.operators.selective import filter_by_keys
from inktrail.scratch import materialize_for_join
from inktrail.sources.schemas import PAGE_LINK, REVISION

LINK_KEY = ("pl_from", "pl_namespace", "pl_title")
CHANGE_KINDS = ("add", "remove")


def merged_pages(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed revisions into the nested page histories.

    Existing revisions are updated in place. New ones are appended in ``r_id`` order, and the last
    of these sets the page's title and namespace. Stored histories are never exploded: feed rows
    are collected per page and merged into its revision array, which must fit in one row anyway.
    Histories are read once. Extra columns of ``pages`` are preserved, and are null for new pages.
    """
    feed_entry = F.struct(
        "r_id", "p_title", "p_namespace", F.struct(*REVISION.names).alias("new")
    )
    by_page = feed.dropDuplicates(["r_id"]).groupBy("p_id")
    page_changes = by_page.agg(
        F.sort_array(F.collect_list(feed_entry)).alias("deliveries")
    )
    page_changes = materialize_for_join(page_changes)
    new_pages = page_changes.join(pages.select("p_id"), "p_id", "anti")
    combined = pages.join(page_changes, "p_id", "left").unionByName(
        new_pages, allowMissingColumns=True
    )

    existing = F.coalesce("p_revisions", F.array())
    last_added = F.try_element_at("added", F.lit(-1))
    added = F.transform(
        F.array_except("deliveries.r_id", existing["r_id"]), _find_feed_revision
    )
    updated = F.transform(
        existing,
        lambda revision: F.coalesce(
            _find_feed_revision(revision["r_id"])["new"], revision
        ),
    )
    revisions = F.when(F.isnull("deliveries"), F.col("p_revisions"))
    updated_cols = {
        "p_title": F.coalesce(last_added["p_title"], "p_title"),
        "p_namespace": F.coalesce(last_added["p_namespace"], "p_namespace"),
        "p_revisions": revisions.otherwise(F.concat(updated, "added.new")),
    }
    return (
        combined.withColumn("added", added)
        .withColumns(updated_cols)
        .select(*pages.columns)
    )


def _find_feed_revision(r_id: Column) -> Column:
    """Return the element of the sorted ``deliveries`` array that matches ``r_id``, or null.

    A binary search keeps this fast on a page with both a long history and many new revisions.
    """

    def advance_index(index: Column, exponent: Column) -> Column:
        next_index = index + F.pow(2, exponent).cast("int")
        return F.when(
            F.get("deliveries", next_index)["r_id"] <= r_id, next_index
        ).otherwise(index)

    exponents = F.expr("sequence(ceil(log2(size(deliveries))), 0, -1)")
    candidate = F.get("deliveries", F.aggregate(exponents, F.lit(0), advance_index))
    return F.when(candidate["r_id"] == r_id, candidate)


def updated_page_headers(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``p_id``, ``p_title`` and ``p_namespace`` of the pages ``merged_pages`` appends to."""
    edited_pages = filter_by_keys(pages, feed, "p_id")
    new_revisions = feed.join(
        explode_revisions(edited_pages, "p_id", "r_id"), ["p_id", "r_id"], "anti"
    )
    latest_header = F.max_by(F.struct("p_title", "p_namespace"), "r_id").alias("head")
    return new_revisions.groupBy("p_id").agg(latest_header).select("p_id", "head.*")


def merged_contributor_counts(pages: DataFrame, feed: DataFrame) -> DataFrame:
    """Count ``merged_pages`` revisions per page and contributor without rebuilding histories."""
    join_keys = ["p_id", "r_id"]
    existing = explode_revisions(pages, *join_keys, *CONTRIBUTOR_FIELDS).select(
        *join_keys, contributor_key()
    )
    incoming = feed.select(
        *join_keys, F.struct(*contributor_columns(F.col("r_contributor"))).alias("new")
    )
    joined = existing.join(incoming.distinct(), join_keys, "full")
    merged = joined.withColumn("contributor", F.coalesce("new", "contributor"))
    return (
        merged.select("p_id", "contributor.*")
        .groupBy("p_id", *CONTRIBUTOR_FIELDS)
        .count()
    )


def merged_links(links: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the latest addition or removal for each link and deduplicate the result."""
    latest = F.max(
        F.struct("changed_at", "change_id", "change_kind", "pl_from_namespace")
    )
    changes = feed.filter(F.col("change_kind").isin(*CHANGE_KINDS)).groupBy(*LINK_KEY)
    latest_changes = changes.agg(latest.alias("latest")).selectExpr(
        *LINK_KEY,
        "latest.change_kind = 'add' AS is_added",
        "latest.pl_from_namespace AS renewed",
    )
    merged = links.unionByName(latest_changes, allowMissingColumns=True).groupBy(
        *LINK_KEY
    )
    merged = merged.agg(
        F.coalesce(F.max("renewed"), F.min("pl_from_namespace")).alias(
            "pl_from_namespace"
        ),
        F.max("is_added").alias("is_added"),
    )
    return merged.filter("is_added IS NOT FALSE").select(*PAGE_LINK.names)
