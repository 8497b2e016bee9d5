"""Streaming jobs that ingest new revisions and link dumps into the data lake exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import contributor_columns
from inktrail.functions.times import add_seconds, utc_instant
from inktrail.operators.revisions import known_size
from inktrail.plans.feeds import LINK_KEY
from inktrail.scratch import with_pushdown_barrier
from inktrail.sources.link_sql import filter_valid_links, parse_clean_tuples
from inktrail.sources.schemas import PAGE_LINK, REVISION_FEED
from inktrail.streaming.edits import CONTRIBUTOR_SCHEMA
from inktrail.streaming.job import StreamJob
from inktrail.streaming.sinks import DailyTable, KeyedTable

# A revision published more than this long after it was made is flagged as late.
LATE_AFTER_SECONDS = 3600

_TARGET_KEY = ("pl_namespace", "pl_title")


class RevisionLanding(StreamJob):
    """Ingest typed revisions partitioned by edit date; quarantine rows without a valid timestamp.

    Redelivered rows are deduplicated against their date partition, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"""
            r_id bigint, p_id bigint, p_title string, edited_at timestamp_ltz,
            {CONTRIBUTOR_SCHEMA}, size bigint, is_late boolean
        """
        self.table = DailyTable(spark, f"{self.folder}/revisions", schema, "edited_at")
        self.quarantine = DailyTable(
            spark, f"{self.folder}/quarantine", REVISION_FEED.toDDL(), "published_at"
        )

    def transform(self, revisions: DataFrame) -> DataFrame:
        return revisions.withColumn("edited_at", utc_instant(F.col("r_timestamp")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        valid_revisions = batch.filter("edited_at IS NOT NULL").select(
            "r_id",
            "p_id",
            "p_title",
            "edited_at",
            *contributor_columns(F.col("r_contributor")),
            known_size(F.col("r_text.r_text_bytes")).alias("size"),
            (
                F.col("published_at") > add_seconds("edited_at", LATE_AFTER_SECONDS)
            ).alias("is_late"),
        )
        self.quarantine.insert_new(
            batch.filter("edited_at IS NULL").drop("edited_at"), "r_id"
        )
        self.table.insert_new(valid_revisions, "r_id")

    def day(self, day: str) -> DataFrame:
        """Read the revisions for one UTC date, formatted like ``2020-02-01``."""
        return self.table.read([day])


class LinkDumpLoad(StreamJob):
    """Load incoming dump lines into ``links`` and count the ``sources`` linking to each title.

    Stateful deduplication emits each link only once, so counts can be summed incrementally. Each
    table commits the batch ID with its rows and skips a batch that it has already committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "pl_namespace bigint, pl_title string, sources bigint"
        ingested_at = F.now()
        self.table = KeyedTable(
            spark, f"{self.folder}/sources", schema, _TARGET_KEY, merge=F.sum
        )
        self.links = DailyTable(
            spark, f"{self.folder}/links", PAGE_LINK.toDDL(), ingested_at
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return filter_valid_links(
            with_pushdown_barrier(parse_clean_tuples(lines))
        ).dropDuplicates(list(LINK_KEY))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.links.append_batch(batch, batch_id)
        self.table.upsert(
            batch.groupBy(*_TARGET_KEY).agg(F.count("*").alias("sources")), batch_id
        )
