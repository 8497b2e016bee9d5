"""Weighted topic ranking: a page counts once per seed, outbound or inbound match.

Titles are compared as stored. Namespaces are ignored, underscores aren't converted to spaces, and
links and pages aren't deduplicated. See ``plans.topic`` for the ranking that counts each page once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, ranking_order
from inktrail.functions.titles import contains_topic
from inktrail.operators.ranking import top_rows
from inktrail.operators.revisions import explode_revisions
from inktrail.operators.selective import selective_join
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize_for_join

PAGE_COLUMNS = ("p_id", "p_title", "p_revisions")


def project_links(links: DataFrame) -> DataFrame:
    """Project links to ``src`` and ``dest_title``, dropping the namespace columns."""
    return links.selectExpr("pl_from AS src", "pl_title AS dest_title")


@dataclass(frozen=True)
class WeightedTopic:
    """The stages of one topic's ranking, each a DataFrame that can be previewed.

    If ``wildcards`` is set, ``%`` and ``_`` in the topic are treated as SQL LIKE wildcards.
    """

    pages: DataFrame
    links: DataFrame
    topic: str
    wildcards: bool = False

    def seeds(self) -> DataFrame:
        """Return the pages whose title contains the topic."""
        return self.pages.filter(self._carries("p_title")).select(*PAGE_COLUMNS)

    def outbound_links(self) -> DataFrame:
        """Return the links from seed pages, repeated for each duplicate of the seed."""
        repeated_links = self._leaving.withColumn(
            "copies", F.expr("explode(sequence(1, copies))")
        )
        return repeated_links.drop("copies")

    def inbound_links(self) -> DataFrame:
        """Return links whose target title contains the topic, whether or not that page exists."""
        return project_links(self.links).filter(self._carries("dest_title"))

    def outbound(self, detail_col: Column | str = "p_revisions") -> DataFrame:
        """Return the pages that seeds link to, once per link, with the linking ``seed_id``.

        ``detail_col`` replaces the history column and is evaluated before the join fans out pages.
        """
        links = self.outbound_links().toDF("seed_id", "p_title")
        pages = self.pages.select("p_id", "p_title", detail_col)
        return salted_join(links, pages, ["p_title"]).select(*pages.columns, "seed_id")

    def inbound(self, detail_col: Column | str = "p_revisions") -> DataFrame:
        """Return pages that link to the topic, once per link, with the link's ``dest_title``."""
        links = self._arriving.withColumnRenamed("src", "p_id")
        pages = self.pages.select("p_id", "p_title", detail_col)
        return salted_join(links, pages, ["p_id"]).select(*pages.columns, "dest_title")

    def combined(self) -> DataFrame:
        """Union the seed, outbound and inbound pages, keeping duplicates."""
        seeds_and_outbound = self.seeds().unionByName(
            self.outbound().select(*PAGE_COLUMNS)
        )
        return seeds_and_outbound.unionByName(self.inbound().select(*PAGE_COLUMNS))

    def weights(self) -> DataFrame:
        """Count each (``p_id``, ``p_title``) in ``combined``, by route and in total.

        Links are pre-aggregated by title and by source before the join to pages, so a heavily
        linked title is a single row. Revision histories are not read.
        """
        by_title = (
            self._leaving.groupBy("dest_title")
            .sum("copies")
            .toDF("p_title", "outbound")
        )
        by_source = self._arriving.groupBy("src").count().toDF("p_id", "inbound")
        return (
            self.pages.select("p_id", "p_title")
            .join(by_title, "p_title", "left")
            .join(by_source, "p_id", "left")
            .fillna(0, ["outbound", "inbound"])
            .withColumn("seed", self._carries("p_title").cast("bigint"))
            .withColumn("weight", F.expr("seed + outbound + inbound"))
            .filter("weight > 0")
            .distinct()
        )

    def weighted_pages(self) -> DataFrame:
        """Return the pages and histories in ``combined``, with ``weights`` replacing duplicates."""
        return selective_join(self.pages, self.weights(), ["p_id", "p_title"])

    def contributor_counts(self) -> DataFrame:
        """Return each contributor's revision ``count`` in ``combined``."""
        revisions = explode_revisions(
            self.weighted_pages(), *CONTRIBUTOR_FIELDS, "weight"
        )
        return revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
            F.sum("weight").alias("count")
        )

    def top_contributors(self, rows: int = 20) -> DataFrame:
        """Return the top contributors: ``rank``, ``name``, ``id``, ``ip``, ``count``."""
        return top_rows(self.contributor_counts(), ranking_order(), rows)

    def register_views(self) -> None:
        """Register the tables and stages as temp views, replacing those of an earlier topic."""
        views = {
            "wiki_pages": self.pages,
            "wiki_links": project_links(self.links),
            "topic_seeds": self.seeds(),
            "topic_outbound": self.outbound().select(*PAGE_COLUMNS),
            "topic_inbound": self.inbound().select(*PAGE_COLUMNS),
            "topic_contributors": self.contributor_counts(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    @cached_property
    def _leaving(self) -> DataFrame:
        """Outbound links with their seed's row count (``copies``), cached to avoid a rescan."""
        seed_counts = self.seeds().groupBy("p_id").count().toDF("src", "copies")
        return materialize_for_join(
            selective_join(project_links(self.links), seed_counts, ["src"])
        )

    @cached_property
    def _arriving(self) -> DataFrame:
        return materialize_for_join(self.inbound_links())

    def _carries(self, title_col: str) -> Column:
        return contains_topic(title_col, self.topic, self.wildcards)
