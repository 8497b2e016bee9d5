"""Queries that read the feeds as streams.

Each query processes all available input and returns its stored result. Rerunning with the same
``out`` resumes from the previous run and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.queries.defaults import NARROW_TOPIC, output_folder
from inktrail.sources.data_folder import DataFolder
from inktrail.streaming.attribution import LinkAttribution
from inktrail.streaming.landing import LinkDumpLoad, RevisionLanding
from inktrail.streaming.totals import LatestPageRevisions, TopicLeaderboard
from inktrail.streaming.windows import ContributorSessions, EditBursts


def stream_revisions_to_lake(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest typed, validated revisions from the stream into the lake exactly once."""
    job = RevisionLanding(spark, output_folder(spark, out))
    return job.catch_up(DataFolder(spark, folder).stream("revision_feed"))


def stream_link_dump_load(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load link dump lines incrementally, counting the pages that link to each title."""
    job = LinkDumpLoad(spark, output_folder(spark, out))
    return job.catch_up(DataFolder(spark, folder).stream("link_dump"))


def stream_topic_leaderboard(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, out: str | None = None
) -> DataFrame:
    """Maintain a running edit count per contributor for a topic."""
    data = DataFolder(spark, folder)
    job = TopicLeaderboard(
        spark, output_folder(spark, out), data.pages, data.links, topic
    )
    return job.catch_up(data.stream("revision_feed"))


def stream_edit_bursts(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Flag pages with a burst of edits by several contributors in a one-hour sliding window."""
    job = EditBursts(spark, output_folder(spark, out))
    return job.catch_up(DataFolder(spark, folder).stream("revision_feed"))


def stream_contributor_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sessionize streaming edits, merging two sessions when a late edit bridges the gap."""
    job = ContributorSessions(spark, output_folder(spark, out))
    return job.catch_up(DataFolder(spark, folder).stream("revision_feed"))


def stream_page_latest(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain each edited page's current title and size."""
    job = LatestPageRevisions(spark, output_folder(spark, out))
    return job.catch_up(DataFolder(spark, folder).stream("revision_feed"))


def stream_link_attribution(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Attribute each link change in the stream to the edit that caused it."""
    data = DataFolder(spark, folder)
    job = LinkAttribution(spark, output_folder(spark, out))
    return job.catch_up(data.stream("link_feed"), data.stream("revision_feed"))
