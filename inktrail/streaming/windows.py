"""Windowed aggregations that late-arriving edits can still update.

Spark's built-in window state needs a watermark to stay bounded, which drops late data. These jobs
log the edits by day instead, and recompute from the log only the windows that a batch affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import (
    CONTRIBUTOR_FIELDS,
    contributor_key,
    is_hidden,
)
from inktrail.functions.times import add_seconds, time_bucket, utc_date
from inktrail.operators.sessions import SESSION_GAP_SECONDS, sessions
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize
from inktrail.streaming.edits import CONTRIBUTOR_SCHEMA, parse_feed_edits, open_edit_log
from inktrail.streaming.job import StreamJob
from inktrail.streaming.sinks import DailyUpsertTable

_WINDOW_SECONDS = 3600
_SLIDE_SECONDS = 900
_BURST_KEY = ["p_id", "window_start"]


class EditBursts(StreamJob):
    """Detect multi-contributor edit bursts per page, in one-hour windows sliding by 15 minutes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_revisions: int = 5,
        min_contributors: int = 3,
    ):
        super().__init__(spark, folder)
        schema = "p_id bigint, window_start timestamp_ltz, revisions bigint, contributors bigint"
        self.table = DailyUpsertTable(
            spark, f"{self.folder}/bursts", schema, "window_start", _BURST_KEY
        )
        self._log = open_edit_log(spark, self.folder)
        self._is_burst = (F.col("revisions") >= min_revisions) & (
            F.col("contributors") >= min_contributors
        )

    def transform(self, revisions: DataFrame) -> DataFrame:
        return parse_feed_edits(revisions)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._log.insert_new(batch, "r_id")
        bounds = (
            add_seconds("edited_at", -_WINDOW_SECONDS),
            add_seconds("edited_at", _WINDOW_SECONDS),
        )
        counts = _count_edits_by_window(
            self._log.read(self._log.days_spanned(batch, *bounds))
        )
        affected = counts.join(
            _count_edits_by_window(batch).select(*_BURST_KEY).distinct(),
            _BURST_KEY,
            "semi",
        )
        windows = affected.groupBy(*_BURST_KEY).agg(
            F.sum("count").alias("revisions"),
            F.count_distinct("contributor").alias("contributors"),
        )
        # Counts only increase, so a stored burst never has to be deleted.
        self.table.revise(windows.filter(self._is_burst), batch_id)


def _count_edits_by_window(edits: DataFrame) -> DataFrame:
    """Count edits per page, contributor and 15-minute bucket, then expand to sliding windows."""
    bucket_start = F.timestamp_seconds(
        time_bucket("edited_at", _SLIDE_SECONDS) * _SLIDE_SECONDS
    )
    counts = edits.groupBy(
        "p_id", contributor_key(), bucket_start.alias("quarter")
    ).count()
    window = F.window(
        "quarter", f"{_WINDOW_SECONDS} seconds", f"{_SLIDE_SECONDS} seconds"
    )
    return counts.withColumn("window_start", window["start"])


class ContributorSessions(StreamJob):
    """Track contributor sessions, including open ones. Late edits extend or merge stored sessions."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        schema = f"""
            {CONTRIBUTOR_SCHEMA}, started_at timestamp_ltz, ended_at timestamp_ltz,
            revisions bigint, pages bigint
        """
        keys = [*CONTRIBUTOR_FIELDS, "ended_at"]
        self.table = DailyUpsertTable(
            spark, f"{self.folder}/sessions", schema, "ended_at", keys
        )
        self._log = open_edit_log(spark, self.folder)
        self._gap = gap_seconds

    def transform(self, revisions: DataFrame) -> DataFrame:
        return parse_feed_edits(revisions).filter(~is_hidden())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._log.insert_new(batch, "r_id")
        start = F.min("edited_at").alias("started_at")
        end = F.max("edited_at").alias("ended_at")
        new_intervals = batch.groupBy(
            *CONTRIBUTOR_FIELDS, time_bucket("edited_at", self._gap)
        ).agg(start, end)
        new_intervals = new_intervals.select(
            *CONTRIBUTOR_FIELDS, "started_at", "ended_at"
        )

        first_day_expr = utc_date(add_seconds(F.min("edited_at"), -self._gap)).cast(
            "string"
        )
        first_day = batch.agg(first_day_expr).first()[0]
        stored_sessions = self.table.read(
            [day for day in self.table.days() if day >= first_day]
        )
        bounds = add_seconds("started_at", -self._gap), add_seconds(
            "ended_at", self._gap
        )
        affected_sessions = materialize(
            _filter_overlapping(stored_sessions, *bounds, new_intervals)
        )

        intervals = new_intervals.union(
            affected_sessions.select(*new_intervals.columns)
        )
        logged_edits = self._log.read(
            self._log.days_spanned(intervals, "started_at", "ended_at")
        )
        edits = _filter_overlapping(
            logged_edits, F.col("edited_at"), F.col("edited_at"), intervals
        )
        recomputed = sessions(edits.select("*", contributor_key()), self._gap)
        self.table.revise(
            recomputed.select("contributor.*", "*").drop("contributor"),
            batch_id,
            affected_sessions,
        )


def _filter_overlapping(
    df: DataFrame, start: Column, end: Column, intervals: DataFrame
) -> DataFrame:
    """Return rows overlapping any of their contributor's intervals (only a few per session gap)."""
    interval_list = F.collect_list(F.struct("started_at", "ended_at")).alias("spans")
    contributor_intervals = intervals.groupBy(contributor_key()).agg(interval_list)
    overlaps = F.exists(
        "spans", lambda span: (start <= span.ended_at) & (end >= span.started_at)
    )
    joined = salted_join(
        df.select("*", contributor_key()), contributor_intervals, ["contributor"]
    )
    return joined.filter(overlaps).select(*df.columns)
