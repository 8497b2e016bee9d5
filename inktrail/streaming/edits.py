"""Parse the revision feed into typed edits, and open the edit log used to reconcile late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import contributor_columns
from inktrail.functions.times import utc_instant
from inktrail.streaming.sinks import DailyTable

CONTRIBUTOR_SCHEMA = "name string, id bigint, ip string"


def parse_feed_edits(feed: DataFrame) -> DataFrame:
    """Convert feed revisions to the edit log schema, dropping those without a valid timestamp."""
    edited_at = utc_instant(F.col("r_timestamp")).alias("edited_at")
    edits = feed.select(
        "r_id", "p_id", edited_at, *contributor_columns(F.col("r_contributor"))
    )
    return edits.filter("edited_at IS NOT NULL")


def open_edit_log(spark: SparkSession, folder: str) -> DailyTable:
    """Open the deduplicated log of all edits seen so far, partitioned by edit date."""
    schema = f"r_id bigint, p_id bigint, edited_at timestamp_ltz, {CONTRIBUTOR_SCHEMA}"
    return DailyTable(spark, f"{folder}/edits", schema, "edited_at")
