"""The directory layout of a wiki's dumps and tables, and the pipelines from raw files to rankings.

::

    <root>/<wiki>/raw/                          immutable dump files
    <root>/<wiki>/<wiki>-<date>/master/         Avro schemas
    <root>/<wiki>/<wiki>-<date>/master/full/    nested pages and links, verbatim parsing
    <root>/<wiki>/<wiki>-<date>/master/test/    a sample of the full master
    <root>/<wiki>/<wiki>-<date>/clean/          flat pages, revisions and links, clean parsing
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from inktrail.lake import loads
from inktrail.lake.clean import CleanTables
from inktrail.lake.master import Master
from inktrail.plans.weighted_topic import WeightedTopic
from inktrail.sources.raw import RawFolder


class Lake:
    """The files and tables of one wiki dump under ``root``. ``dump_date`` is ``YYYYMMDD``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        wiki: str,
        dump_date: str,
        file_format: str | None = None,
    ):
        if not re.fullmatch(r"\w[\w-]*", wiki) or not re.fullmatch(r"\d{8}", dump_date):
            raise ValueError(
                f"not a wiki name and a dump date: {wiki!r}, {dump_date!r}"
            )
        wiki_root = f"{root.rstrip('/')}/{wiki}"
        self.folder = f"{wiki_root}/{wiki}-{dump_date}"
        # All dump dates share the raw folder, so ignore files named for another date.
        self.raw = RawFolder(
            spark, f"{wiki_root}/raw", ignore=rf"{wiki}-(?!{dump_date})\d{{8}}-"
        )
        self.full = Master(spark, f"{self.folder}/master/full", file_format)
        self.test = Master(spark, f"{self.folder}/master/test", file_format)
        self.clean = CleanTables(spark, f"{self.folder}/clean")

    def load_master(self, strict: bool = False) -> None:
        """Incrementally load raw dumps into the master tables, resuming any interrupted load."""
        loads.resume_history_load(self.raw, self.full, strict)
        loads.load_links(self.raw, self.full, strict, only_new=True)
        self.full.store_schemas(f"{self.folder}/master")

    def import_master(self, page_files: str, link_files: str) -> None:
        """Import the master tables from existing Avro files, given as path patterns."""
        self.full.import_avro(page_files, link_files)
        self.full.store_schemas(f"{self.folder}/master")

    def load_clean(self) -> None:
        """Incrementally load raw dumps into the clean tables."""
        self.clean.load_history(self.raw, only_new=True)
        self.clean.load_links(self.raw, only_new=True)

    def extract_test(self, fraction: float = 0.1) -> None:
        """Write a deterministic sample of the full master to the test folder."""
        self.full.extract_sample(self.test, fraction)

    def weighted_topic(self, topic: str, wildcards: bool = False) -> WeightedTopic:
        """Return a topic's weighted ranking pipeline, loading the master tables if needed."""
        self.load_master()
        return WeightedTopic(
            self.full.pages.read(), self.full.links.read(), topic, wildcards
        )

    def top_contributors(self, topic: str, rows: int = 20) -> DataFrame:
        """Return the top contributors in a topic's weighted ranking."""
        return self.weighted_topic(topic).top_contributors(rows)

    def experts(self, topic: str) -> DataFrame:
        """Rank a topic's contributors, counting each page once. Load the clean tables if needed."""
        self.load_clean()
        return self.clean.experts(topic)
