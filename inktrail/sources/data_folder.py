"""Load a wiki's input tables by name from a single directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from inktrail.sources.avro import read_avro
from inktrail.sources.files import HadoopFiles, escape_glob
from inktrail.sources.schemas import TABLES, enforce_schema
from inktrail.sources.table import Table

# Globs for the master tables' Avro files or directories, named after the table or its source dump.
AVRO_PATTERNS = {
    "page_history": "*history*.avro",
    "page_link": "*page{_link,link}*.avro",
}


class DataFolder:
    """A directory that stores each table as ``<name>.parquet`` or as a versioned table ``<name>``.

    A lake's master directory has this layout, so every query also runs on a lake. Pages and links
    may also be Avro files that match ``AVRO_PATTERNS``, which are read in place.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str, check: bool = False) -> DataFrame:
        """Read a table with its declared schema; ``check`` validates the Parquet schema first."""
        versioned_table = Table(self.spark, f"{self.path}/{name}")
        if versioned_table.exists():
            return enforce_schema(
                versioned_table.read(), TABLES[name], versioned_table.path
            )
        path = escape_glob(f"{self.path}/{name}.parquet")
        if name in AVRO_PATTERNS and not HadoopFiles(self.spark).any_match(path):
            pattern = f"{escape_glob(self.path)}/{AVRO_PATTERNS[name]}"
            if HadoopFiles(self.spark).any_match(pattern):
                return read_avro(self.spark, pattern, TABLES[name])
        if check:
            return enforce_schema(self.spark.read.parquet(path), TABLES[name], path)
        return self.spark.read.schema(TABLES[name]).parquet(path)

    def master_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the page and link tables, validated against their declared schemas."""
        return self.table("page_history", check=True), self.table(
            "page_link", check=True
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read ``<name>.parquet`` as a stream that picks up each new file once."""
        reader = self.spark.readStream.schema(TABLES[name])
        # The streaming file source requires a directory unless the path is a glob pattern.
        pattern = f"{escape_glob(self.path)}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @cached_property
    def pages(self) -> DataFrame:
        """One row per page, with its revisions as a nested array."""
        return self.table("page_history")

    @cached_property
    def links(self) -> DataFrame:
        """One row per link from a page id to a title."""
        return self.table("page_link")

    @cached_property
    def topics(self) -> DataFrame:
        """One row per requested topic."""
        return self.table("topic_list")
