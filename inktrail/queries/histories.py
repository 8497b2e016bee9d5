"""Queries on page histories and wiki-wide contributor activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.lake.derived import RevisionsByYear
from inktrail.plans import activity, histories
from inktrail.queries.defaults import DUMP_DATE, output_folder
from inktrail.sources.data_folder import DataFolder


def flatten_revisions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write one typed row per revision, partitioned by year, and read the table back."""
    revisions = RevisionsByYear(spark, f"{output_folder(spark, out)}/revisions")
    return revisions.build(DataFolder(spark, folder).pages)


def revision_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find revisions whose parent ID does not match the previous revision."""
    return histories.chain_breaks(DataFolder(spark, folder).pages)


def page_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each page's revision history."""
    return histories.page_summaries(DataFolder(spark, folder).pages)


def page_top_contributors(spark: SparkSession, folder: str, rows: int = 3) -> DataFrame:
    """Return each page's top contributors by revision count."""
    return histories.page_top_contributors(DataFolder(spark, folder).pages, rows)


def pages_at_year_ends(
    spark: SparkSession, folder: str, dump_date: str = DUMP_DATE
) -> DataFrame:
    """Build year-end snapshots of each page, up to and including the dump year."""
    return histories.year_end_snapshots(
        DataFolder(spark, folder).pages, int(dump_date[:4])
    )


def identity_reverts(spark: SparkSession, folder: str) -> DataFrame:
    """Find revisions that restore the exact text of an earlier revision."""
    return histories.identity_reverts(DataFolder(spark, folder).pages)


def edit_war_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts that revert each other on the same page."""
    return histories.edit_wars(DataFolder(spark, folder).pages)


def monthly_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate editing activity by namespace and month, with subtotals."""
    return activity.monthly_rollup(DataFolder(spark, folder).pages)


def contributor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all contributors by revision count, with page counts and first and last edit times."""
    return activity.contributor_totals(DataFolder(spark, folder).pages)


def contributor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each contributor's edits."""
    return activity.contributor_sessions(DataFolder(spark, folder).pages)


def account_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly account retention, with cohorts defined by month of first edit."""
    return activity.cohort_retention(DataFolder(spark, folder).pages)


def coeditor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of accounts that edit the same articles."""
    return activity.coeditor_pairs(DataFolder(spark, folder).pages)
