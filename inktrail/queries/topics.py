"""Topic queries that use fully resolved links and deduplicated pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.lake.derived import MaterializedRanking, WordIndex
from inktrail.plans import title_words, topic_lists
from inktrail.plans import topic as one_topic
from inktrail.queries.defaults import BROAD_TOPIC, NARROW_TOPIC, output_folder
from inktrail.sources.data_folder import DataFolder


def topic_page_set(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """List a topic's pages with seed, outbound and inbound membership flags."""
    data = DataFolder(spark, folder)
    return one_topic.page_set(data.pages, data.links, topic)


def topic_experts(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Rank all contributors on a topic, counting every revision of its pages once."""
    data = DataFolder(spark, folder)
    return one_topic.experts(data.pages, data.links, topic)


def topic_lasting_experts(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Rank a topic's contributors, excluding reverts and reverted edits."""
    data = DataFolder(spark, folder)
    return one_topic.experts_by_surviving_revisions(data.pages, data.links, topic)


def topic_ranking_shift(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC
) -> DataFrame:
    """Compare each contributor's count and rank in the weighted and deduplicated rankings."""
    data = DataFolder(spark, folder)
    return one_topic.compare_rankings(data.pages, data.links, topic)


def topic_ranking_refresh(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, out: str | None = None
) -> DataFrame:
    """Materialize a topic's ranking, refresh it from both feeds and return old and new counts."""
    data = DataFolder(spark, folder)
    ranking = MaterializedRanking(spark, output_folder(spark, out), topic)
    ranking.build(data.pages, data.links)
    ranking.refresh(
        data.pages, data.links, data.table("revision_feed"), data.table("link_feed")
    )
    return ranking.changes()


def topic_experts_by_year(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, rows: int = 3
) -> DataFrame:
    """Return a topic's top contributors for each year."""
    data = DataFolder(spark, folder)
    return one_topic.experts_by_year(data.pages, data.links, topic, rows)


def topic_experts_by_bytes(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Sum the bytes each contributor added to and removed from a topic's pages."""
    data = DataFolder(spark, folder)
    return one_topic.experts_by_bytes(data.pages, data.links, topic)


def topic_specialists(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Compute the on-topic share of each account's edits and its lift over the wiki-wide share."""
    data = DataFolder(spark, folder)
    return one_topic.specialists(data.pages, data.links, topic)


def topic_walk_experts(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Score contributors by their pages' random-walk proximity to a topic, at any distance."""
    data = DataFolder(spark, folder)
    return one_topic.random_walk_experts(data.pages, data.links, topic)


def topic_link_distance(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC
) -> DataFrame:
    """Compute the hop distance from a topic's seed pages to every reachable page."""
    data = DataFolder(spark, folder)
    return one_topic.link_distance(data.pages, data.links, topic)


def all_topics_experts(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """Return the top contributors for every requested topic in one run."""
    data = DataFolder(spark, folder)
    return topic_lists.experts(data.topics, data.pages, data.links, rows)


def topic_wildcard_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Count literal and wildcard title matches for each requested topic."""
    data = DataFolder(spark, folder)
    return topic_lists.wildcard_matches(data.topics, data.pages, data.links)


def topic_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute contributor concentration metrics for each requested topic."""
    data = DataFolder(spark, folder)
    return topic_lists.contributor_concentration(data.topics, data.pages)


def topic_contributor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap in contributing accounts between pairs of requested topics."""
    data = DataFolder(spark, folder)
    return topic_lists.contributor_overlap(data.topics, data.pages)


def title_word_index(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write an inverted index of the words in page titles and read it back."""
    index = WordIndex(spark, f"{output_folder(spark, out)}/title_words")
    return index.build(DataFolder(spark, folder).pages)


def title_word_experts(spark: SparkSession, folder: str, rows: int = 3) -> DataFrame:
    """Return the top contributors for each word that recurs in page titles."""
    return title_words.word_experts(DataFolder(spark, folder).pages, rows)
