"""Running totals, kept in Spark's state and upserted into a table after each batch.

Totals are combined within each task first, so a page or bot with most edits is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, contributor_columns
from inktrail.functions.titles import contains_topic
from inktrail.operators.revisions import known_size
from inktrail.plans.topic import topic_pages
from inktrail.sources.table import Table
from inktrail.streaming.edits import CONTRIBUTOR_SCHEMA
from inktrail.streaming.job import StreamJob
from inktrail.streaming.sinks import KeyedTable

# The tasks over which one page's revisions are dealt if the topic is too big to broadcast.
_NUM_SALTS = 16


class LatestPageRevisions(StreamJob):
    """Each edited page's revision with the highest id, its number of edits, and any renaming."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """
            p_id bigint, r_id bigint, p_title string, p_namespace bigint, size bigint,
            revisions bigint, was_renamed boolean
        """
        self.table = KeyedTable(spark, f"{self.folder}/pages", schema, ["p_id"])

    def transform(self, revisions: DataFrame) -> DataFrame:
        size = known_size(F.col("r_text.r_text_bytes")).alias("size")
        edits = revisions.select("p_id", "r_id", "p_title", "p_namespace", size)
        pages = edits.dropDuplicates(["r_id"]).groupBy("p_id")
        return pages.agg(
            F.max(F.struct("r_id", "p_title", "p_namespace", "size")).alias("latest"),
            F.count("*").alias("revisions"),
            (F.min("p_title") != F.max("p_title")).alias("was_renamed"),
        ).select("p_id", "latest.*", "revisions", "was_renamed")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class TopicLeaderboard(StreamJob):
    """How many feed revisions each contributor has made on a topic.

    A revision counts if its page belongs to the topic in ``pages`` and ``links``, or its own title
    carries the topic. The topic's pages are stored on first use, so restarts agree on them.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pages: DataFrame,
        links: DataFrame,
        topic: str,
    ):
        super().__init__(spark, folder)
        self.topic = topic
        schema = f"{CONTRIBUTOR_SCHEMA}, count bigint"
        self.table = KeyedTable(
            spark, f"{self.folder}/counts", schema, CONTRIBUTOR_FIELDS
        )
        self._pages = Table(spark, f"{self.folder}/topic_pages")
        if not self._pages.exists():
            members = topic_pages(pages, links, topic).select("p_id").distinct()
            self._pages.replace(members, notes={"topic": topic})
        if self._pages.current().notes["topic"] != topic:
            raise ValueError(f"{self.folder} holds the leaderboard of another topic")

    def transform(self, revisions: DataFrame) -> DataFrame:
        contributor = contributor_columns(F.col("r_contributor"))
        edits = self.on_topic(revisions).select("r_id", *contributor)
        return edits.dropDuplicates(["r_id"]).groupBy(*CONTRIBUTOR_FIELDS).count()

    def on_topic(self, revisions: DataFrame) -> DataFrame:
        """The revisions that count. Any page may turn hot in a later batch, so all are salted."""
        by_title = contains_topic("p_title", self.topic).eqNullSafe(True)
        salt = F.pmod(F.hash("r_id"), F.lit(_NUM_SALTS))
        members = self._pages.read().withColumn(
            "salt", F.explode(F.lit(list(range(_NUM_SALTS))))
        )
        others = revisions.filter(~by_title).withColumn("salt", salt)
        by_page = others.join(members, ["p_id", "salt"])
        return revisions.filter(by_title).unionByName(by_page.drop("salt"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)
