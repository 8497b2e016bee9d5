"""Queries for the weighted topic ranking and its intermediate stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, ranking_order
from inktrail.operators.ranking import top_rows
from inktrail.operators.revisions import (
    revision_count,
    revision_field_arrays,
    explode_revisions,
)
from inktrail.plans.weighted_topic import WeightedTopic, project_links
from inktrail.queries.defaults import BROAD_TOPIC, NARROW_TOPIC
from inktrail.sources.data_folder import DataFolder


def load_topic(
    spark: SparkSession, folder: str, topic: str, wildcards: bool = False
) -> WeightedTopic:
    """Build a ``WeightedTopic`` from the master tables in ``folder``, validating their schemas."""
    return WeightedTopic(*DataFolder(spark, folder).master_tables(), topic, wildcards)


def topic_top_contributors(
    spark: SparkSession,
    folder: str,
    topic: str = BROAD_TOPIC,
    rows: int = 20,
    wildcards: bool = False,
) -> DataFrame:
    """Rank contributors by revisions on a topic's pages and on pages linked to or from them.

    With ``wildcards``, ``%`` in the topic matches any string and ``_`` any single character.
    """
    return load_topic(spark, folder, topic, wildcards).top_contributors(rows)


def topic_podium_from_views(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, rows: int = 3
) -> DataFrame:
    """Register the tables and a topic's stages as SQL views, then query the top contributors."""
    load_topic(spark, folder, topic).register_views()
    return top_rows(spark.table("topic_contributors"), ranking_order(), rows)


def topic_seed_pages(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List the pages whose title contains the topic, with their revision histories."""
    return (
        load_topic(spark, folder, topic)
        .seeds()
        .select("p_id", "p_title", *revision_field_arrays())
    )


def topic_outbound_pages(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List the pages that a topic's seed pages link to, one row per link."""
    outbound_pages = load_topic(spark, folder, topic).outbound(
        revision_count().alias("revisions")
    )
    return outbound_pages.select("seed_id", "p_id", "p_title", "revisions")


def topic_inbound_pages(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List the pages that link to a title containing the topic, one row per link."""
    return load_topic(spark, folder, topic).inbound(revision_count().alias("revisions"))


def topic_page_bag(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """Return each topic page's seed, outbound and inbound counts, weight and contributors."""
    contributors = F.col("p_revisions.r_contributor").alias("contributors")
    pages = load_topic(spark, folder, topic).weighted_pages()
    return pages.select("p_id", "seed", "outbound", "inbound", "weight", contributors)


def topic_contributor_counts(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """Return every contributor's weighted revision count for a topic, with no row limit."""
    return load_topic(spark, folder, topic).contributor_counts()


def topic_weighted_revisions(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List the revisions used in the weighted ranking, each with its contributor and weight."""
    pages = load_topic(spark, folder, topic).weighted_pages()
    return explode_revisions(pages, "p_id", "position", *CONTRIBUTOR_FIELDS, "weight")


def topic_outbound_links(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List outbound links from a topic's seed pages, whether or not the target page exists."""
    return load_topic(spark, folder, topic).outbound_links()


def topic_inbound_links(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """List the links whose target title contains the topic."""
    return load_topic(spark, folder, topic).inbound_links()


def links_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project all links to the columns exposed to SQL users: source page and target title."""
    return project_links(DataFolder(spark, folder).links)
