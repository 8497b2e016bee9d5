"""Attribute link changes to revisions, regardless of which feed arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS
from inktrail.functions.times import add_seconds, time_bucket
from inktrail.operators.as_of import as_of_join
from inktrail.plans.feeds import CHANGE_KINDS
from inktrail.scratch import materialize
from inktrail.streaming.edits import CONTRIBUTOR_SCHEMA, parse_feed_edits, open_edit_log
from inktrail.streaming.job import StreamJob
from inktrail.streaming.sinks import DailyUpsertTable

# Maximum delay between an edit and a link change attributed to it.
ATTRIBUTION_WINDOW_SECONDS = 300

_CHANGE_COLUMNS = ("change_id", "change_kind", "pl_from", "pl_title", "changed_at")


class LinkAttribution(StreamJob):
    """Attribute each link change to its page's latest edit within the lookback window, if any.

    A stream-stream outer join would need watermarks and could never update its output. Instead, a
    change is written immediately with its best match so far, and rematched when a nearby edit arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    ):
        super().__init__(spark, folder)
        schema = f"""
            change_id bigint, change_kind string, pl_from bigint, pl_title string,
            changed_at timestamp_ltz, r_id bigint, {CONTRIBUTOR_SCHEMA}
        """
        path = f"{self.folder}/attributions"
        self.table = DailyUpsertTable(spark, path, schema, "changed_at", ["change_id"])
        self._log = open_edit_log(spark, self.folder)
        self._seconds = window_seconds

    def transform(self, link_changes: DataFrame, revisions: DataFrame) -> DataFrame:
        changes = link_changes.filter(F.col("change_kind").isin(*CHANGE_KINDS)).select(
            *_CHANGE_COLUMNS
        )
        return changes.unionByName(
            parse_feed_edits(revisions), allowMissingColumns=True
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        edits = batch.filter("r_id IS NOT NULL").drop(*_CHANGE_COLUMNS)
        self._log.insert_new(edits, "r_id")
        new_changes = batch.filter("change_id IS NOT NULL").select(*_CHANGE_COLUMNS)
        changes = materialize(
            new_changes.unionByName(self._stored_changes_after(edits)).distinct()
        )
        days = self._log.days_spanned(
            changes, add_seconds("changed_at", -self._seconds), "changed_at"
        )
        candidate_edits = self._log.read(days).select(
            F.col("p_id").alias("pl_from"),
            F.col("edited_at").alias("changed_at"),
            F.struct("r_id", *CONTRIBUTOR_FIELDS).alias("cause"),
        )
        matched = as_of_join(
            changes, candidate_edits, "pl_from", "changed_at", "cause", self._seconds
        )
        self.table.revise(matched.select(*_CHANGE_COLUMNS, "cause.*"), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("changed_at")

    def _stored_changes_after(self, edits: DataFrame) -> DataFrame:
        """Return stored changes in the same time bucket as a new edit of their page, or the next."""
        days = self.table.days_spanned(
            edits, "edited_at", add_seconds("edited_at", self._seconds)
        )
        bucket = time_bucket("edited_at", self._seconds)
        buckets = edits.select("p_id", F.explode(F.array(bucket, bucket + 1))).toDF(
            "pl_from", "slot"
        )
        stored = self.table.read(days).withColumn(
            "slot", time_bucket("changed_at", self._seconds)
        )
        return stored.join(buckets.distinct(), ["pl_from", "slot"], "semi").select(
            *_CHANGE_COLUMNS
        )
