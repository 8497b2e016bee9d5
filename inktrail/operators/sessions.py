"""Sessionization of edits that avoids skew from very active contributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.times import time_bucket
from inktrail.scratch import materialize_for_join

# Maximum inactivity gap within a session.
SESSION_GAP_SECONDS = 1800


def sessions(edits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Group edits (``contributor``, ``edited_at``, ``p_id``) into sessions.

    Returns ``contributor``, ``started_at``, ``ended_at``, ``revisions`` and distinct ``pages``.

    A contributor's edits in the same ``gap_seconds`` time bucket always share a session. They are
    pre-aggregated by bucket, so each contributor's window partition has one row per bucket (at
    most 17,520 a year for a 30-minute gap), regardless of the number of edits.
    """
    edits = edits.withColumn("slot", time_bucket("edited_at", gap_seconds))
    first_edit = F.min("edited_at").alias("first")
    last_edit = F.max("edited_at").alias("last")
    by_page = edits.groupBy("contributor", "slot", "p_id")
    page_activity = materialize_for_join(
        by_page.agg(first_edit, last_edit, F.count("*").alias("revisions"))
    )
    by_bucket = page_activity.groupBy("contributor", "slot")
    buckets = by_bucket.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    window = Window.partitionBy("contributor").orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    start_time = F.when(
        gap_micros.isNull() | (gap_micros > gap_seconds * 1_000_000), F.col("first")
    )
    session_starts = buckets.withColumn("opening", start_time).select(
        "contributor", "slot", F.max("opening").over(window).alias("started_at")
    )
    return (
        page_activity.join(session_starts, ["contributor", "slot"])
        .groupBy("contributor", "started_at")
        .agg(
            F.max("last").alias("ended_at"),
            F.sum("revisions").alias("revisions"),
            F.count_distinct("p_id").alias("pages"),
        )
    )
