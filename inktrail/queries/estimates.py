"""Queries that reduce cost through bounded-error approximation or candidate filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.graph.paths import estimate_reach
from inktrail.plans import estimates, links
from inktrail.queries.defaults import output_folder
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.table import Table


def approx_topic_contributor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct contributors for each requested topic."""
    data = DataFolder(spark, folder)
    return estimates.topic_contributor_counts(data.topics, data.pages, data.links)


def approx_rolling_contributors(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store a sketch per namespace and month, then estimate rolling 12-month contributor counts."""
    sketch_table = Table(spark, f"{output_folder(spark, out)}/contributor_sketches")
    sketches = sketch_table.store(
        estimates.monthly_sketches(DataFolder(spark, folder).pages)
    )
    return estimates.rolling_contributors(sketches)


def approx_edit_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate edit size quantiles per namespace, for anonymous and non-anonymous edits."""
    return estimates.edit_size_quantiles(DataFolder(spark, folder).pages)


def approx_heavy_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most-linked titles (heavy hitters) without counting every title."""
    return estimates.frequent_link_targets(DataFolder(spark, folder).links)


def approx_similar_link_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pairs of pages with nearly the same outgoing links."""
    return links.similar_sources(DataFolder(spark, folder).links)


def approx_link_reach(spark: SparkSession, folder: str, hops: int = 3) -> DataFrame:
    """Estimate the number of pages reachable from each page within ``hops`` links."""
    data = DataFolder(spark, folder)
    return estimate_reach(links.link_graph(data.pages, data.links), hops).toDF(
        "p_id", "reach"
    )
