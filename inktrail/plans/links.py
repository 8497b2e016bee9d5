"""Resolve link titles to edges between pages and report unresolved links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.titles import (
    strip_namespace_prefix,
    repaired_title,
    normalize_link_title,
)
from inktrail.graph.structure import Graph
from inktrail.operators.overlap import similar_members
from inktrail.operators.skew import find_hot_keys, salted_join
from inktrail.scratch import materialize_for_join

TARGET_KEY = ("pl_namespace", "title")


def page_targets(pages: DataFrame) -> DataFrame:
    """Return each page ID (``dst``) with the namespace and title that links reference it by."""
    title = strip_namespace_prefix(F.col("p_title"), F.col("p_namespace"))
    return pages.select("p_namespace", title, "p_id").toDF(*TARGET_KEY, "dst")


def link_targets(links: DataFrame) -> DataFrame:
    """Return each link row's source (``src``), target namespace and normalized target title."""
    return links.select(
        "pl_from", "pl_namespace", normalize_link_title("pl_title")
    ).toDF("src", *TARGET_KEY)


def _resolve_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return edges between existing pages as ``src``, ``dst`` and the number of link ``rows``.

    Self-loops are excluded. Links are deduplicated before the joins, and a page loaded under two
    titles keeps only one, so every edge is unique.
    """
    normalized_links = link_targets(links)
    link_counts = normalized_links.groupBy("src", *TARGET_KEY).agg(
        F.count("*").alias("rows")
    )
    targets = (
        page_targets(pages)
        .groupBy("dst")
        .agg(F.min(F.struct(*TARGET_KEY)).alias("name"))
    )
    targets = targets.select("name.*", "dst")
    sources = pages.selectExpr("p_id AS src").distinct()
    resolved = salted_join(
        link_counts,
        targets,
        TARGET_KEY,
        hot=find_hot_keys(normalized_links, TARGET_KEY),
    )
    edges = resolved.filter("src <> dst").select("src", "dst", "rows")
    return salted_join(
        edges, sources, ["src"], hot=find_hot_keys(normalized_links, ["src"])
    )


def link_graph(pages: DataFrame, links: DataFrame) -> Graph:
    """Build the graph of all pages, with one edge wherever a link resolves to another page.

    A link resolves to every page in its target namespace whose title, without the namespace
    prefix, equals the link's title with underscores replaced by spaces.
    """
    return Graph(
        pages.selectExpr("p_id AS node").distinct(),
        _resolve_links(pages, links).drop("rows"),
    )


def edge_table(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the edges of ``link_graph``: ``src_id``, ``dst_id``, ``link_rows``, ``is_mutual``.

    Both directions of a pair are counted in one aggregation to avoid a self-join.
    """
    pairs = _resolve_links(pages, links).groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    )
    pairs = pairs.agg(
        F.expr("sum(IF(src < dst, rows, 0)) AS up"),
        F.expr("sum(IF(src > dst, rows, 0)) AS down"),
    )
    return pairs.selectExpr(
        "stack(2, low, high, up, high, low, down) AS (src_id, dst_id, link_rows)",
        "up > 0 AND down > 0 AS is_mutual",
    ).filter("link_rows > 0")


def wanted_pages(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Find missing link targets and count the existing pages and articles that link to each."""
    # Materialize to deduplicate links before the join; the optimizer would otherwise join first.
    distinct_links = materialize_for_join(link_targets(links).distinct())
    unresolved = salted_join(distinct_links, page_targets(pages), TARGET_KEY, "anti")
    sources = pages.selectExpr(
        "p_id AS src", "p_namespace = 0 AS is_article"
    ).distinct()
    return (
        salted_join(
            unresolved, sources, ["src"], hot=find_hot_keys(distinct_links, ["src"])
        )
        .groupBy(*TARGET_KEY)
        .agg(
            F.count("*").alias("sources"),
            F.count_if("is_article").alias("article_sources"),
        )
    )


def similar_sources(
    links: DataFrame, threshold: float = 0.6, min_targets: int = 5
) -> DataFrame:
    """Find all page pairs whose link targets have a Jaccard similarity of at least ``threshold``."""
    targets = links.select("pl_from", F.concat_ws(":", "pl_namespace", "pl_title"))
    pairs = similar_members(
        targets.toDF("member", "group").distinct(), threshold, min_targets
    )
    return pairs.toDF("page_a", "page_b", "shared", "jaccard")


def with_repaired_titles(links: DataFrame) -> DataFrame:
    """Repair mojibake and SQL escapes in ``pl_title``, leaving other columns unchanged."""
    return links.withColumn("pl_title", repaired_title(F.col("pl_title")))


def title_repairs(links: DataFrame) -> DataFrame:
    """Return each ``pl_title`` needing repair, its ``repaired_title`` and number of ``links``."""
    repaired = links.select(
        "pl_title", repaired_title(F.col("pl_title")).alias("repaired_title")
    )
    changed = repaired.filter("pl_title <> repaired_title")
    return changed.groupBy("pl_title", "repaired_title").agg(
        F.count("*").alias("links")
    )
