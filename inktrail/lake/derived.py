"""Derived tables that downstream jobs read selectively or refresh incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS
from inktrail.functions.times import utc_year
from inktrail.functions.titles import contains_topic, normalize_link_title, title_words
from inktrail.operators.selective import filter_by_keys
from inktrail.plans.feeds import (
    merged_contributor_counts,
    merged_links,
    updated_page_headers,
)
from inktrail.plans.histories import flatten_revisions, page_contributor_counts
from inktrail.plans.title_words import word_index
from inktrail.plans.topic import topic_pages
from inktrail.scratch import materialize, scratch_scope, stage
from inktrail.sources.table import PARTITION_COLUMN, Table, TableVersion


class RevisionsByYear:
    """The flat revision table, partitioned by the UTC year of each edit."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def build(self, pages: DataFrame) -> DataFrame:
        """Overwrite the table with the revisions of ``pages`` and return it.

        There are few distinct years, so each task writes its own files without a shuffle.
        """
        year = F.coalesce(utc_year("edited_at").cast("string"), F.lit("undated"))
        return self.table.store(
            flatten_revisions(pages).withColumn(PARTITION_COLUMN, year)
        )

    def year(self, year: int) -> DataFrame:
        """Read only the partition for ``year``."""
        return self.table.read([str(year)])


class WordIndex:
    """An inverted index from title words to pages."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def build(self, pages: DataFrame) -> DataFrame:
        """Rebuild the index and return it.

        Rows are globally sorted by word, so a lookup skips row groups that don't contain the word.
        The secondary sort by page lets a very common word span many files.
        """
        return self.table.store(word_index(pages).orderBy("word", "p_id"))

    def lookup(self, text: str) -> DataFrame:
        """Return the ``p_id`` of each page whose title contains every word of ``text``."""
        words = set(
            self.table.spark.range(1).select(title_words(F.lit(text))).first()[0]
        )
        matches = (
            self.table.read()
            .filter(F.col("word").isin(sorted(words)))
            .groupBy("p_id")
            .count()
        )
        return matches.filter(F.col("count") == len(words)).select("p_id")


class MaterializedRanking:
    """A topic's ``pages`` and its ``counts`` per page and contributor, refreshed from feeds."""

    def __init__(self, spark: SparkSession, folder: str, topic: str):
        self.topic = topic
        self.pages = Table(spark, f"{folder}/pages")
        self.counts = Table(spark, f"{folder}/counts")
        self._seeds = Table(spark, f"{folder}/seeds")
        self._routes = Table(spark, f"{folder}/routes")

    def build(self, pages: DataFrame, links: DataFrame) -> None:
        """Build the topic's tables from a dump, including its seed pages and relevant links."""
        topic_links = self._routes.store(
            self._relevant(links, self._seeds.store(self._seeds_in(pages)))
        )
        page_ids = self.pages.store(
            topic_pages(pages, topic_links, self.topic).select("p_id")
        )
        base = self.counts.writable()
        counts = page_contributor_counts(filter_by_keys(pages, page_ids, "p_id"))
        self.counts.replace(counts, notes={"built": base.number + 1}, base=base)

    def refresh(
        self,
        pages: DataFrame,
        links: DataFrame,
        revision_feed: DataFrame,
        link_feed: DataFrame,
    ) -> None:
        """Refresh the topic to reflect the tables it was built from, with both feeds applied.

        The stored links are merged with the feed, and ``links`` is read only if a page has become
        a seed. Counts are recomputed only for pages that were edited or are new to the topic.
        """
        with scratch_scope():
            updated_headers = materialize(updated_page_headers(pages, revision_feed))
            page_ids = self.pages.store(
                self._members(pages, updated_headers, links, link_feed)
            )
            base = self.counts.writable()
            counts = self.counts.read(version=base)
            unedited_ids = page_ids.join(
                revision_feed.select("p_id").distinct(), "p_id", "anti"
            )
            up_to_date_ids = unedited_ids.join(
                counts.select("p_id").distinct(), "p_id", "semi"
            )
            stale_ids = materialize(page_ids.join(up_to_date_ids, "p_id", "anti"))
            recomputed_counts = merged_contributor_counts(
                filter_by_keys(pages, stale_ids, "p_id"),
                filter_by_keys(revision_feed, stale_ids, "p_id"),
            )
            unchanged_counts = filter_by_keys(counts, unedited_ids, "p_id")
            self.counts.replace(
                unchanged_counts.unionByName(recomputed_counts), base=base
            )

    def changes(self) -> DataFrame:
        """Compare each contributor's revision count between the dump and the current version.

        The counts are returned as ``count_before`` and ``count_after``.
        """

        def read_counts(version: TableVersion, alias: str) -> DataFrame:
            return self.counts.read(version=version).withColumnRenamed("count", alias)

        current_version = self.counts.current()
        combined = read_counts(
            self.counts.version(current_version.notes["built"]), "count_before"
        ).unionByName(
            read_counts(current_version, "count_after"), allowMissingColumns=True
        )
        count_columns = ["count_before", "count_after"]
        totals = combined.groupBy(*CONTRIBUTOR_FIELDS).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        return totals.fillna(0, count_columns)

    def _members(
        self,
        pages: DataFrame,
        updated_headers: DataFrame,
        links: DataFrame,
        link_feed: DataFrame,
    ) -> DataFrame:
        stored_seeds = self._seeds.read()
        topic_links = self._routes.read()
        new_seeds = stage(self._seeds_in(updated_headers).subtract(stored_seeds))
        if new_seeds.count:
            topic_links = topic_links.unionByName(
                filter_by_keys(links, new_seeds.rows, "pl_from")
            )
        link_changes = self._relevant(link_feed, stored_seeds.union(new_seeds.rows))
        headers = (
            pages.select(*updated_headers.columns)
            .join(updated_headers, "p_id", "anti")
            .unionByName(updated_headers)
        )
        current_links = materialize(merged_links(topic_links, link_changes))
        return topic_pages(headers, current_links, self.topic).select("p_id")

    def _seeds_in(self, headers: DataFrame) -> DataFrame:
        return headers.filter(contains_topic("p_title", self.topic)).selectExpr(
            "p_id AS pl_from"
        )

    def _relevant(self, links: DataFrame, seeds: DataFrame) -> DataFrame:
        outgoing = filter_by_keys(links, seeds, "pl_from")
        return outgoing.unionByName(
            links.filter(contains_topic(normalize_link_title("pl_title"), self.topic))
        )
