"""A directory of master tables with support for locking, snapshots and incremental merges."""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.selective import filter_by_keys
from inktrail.plans.audits import integrity_report
from inktrail.plans.feeds import merged_links, merged_pages
from inktrail.plans.sample import sample_pages
from inktrail.sources.avro import to_avro_schema, read_avro, write_avro
from inktrail.sources.files import REPLACED_DIR, HadoopFiles, escape_glob
from inktrail.sources.schemas import PAGE_HISTORY, PAGE_LINK
from inktrail.sources.table import (
    PARTITION_COLUMN,
    Table,
    TableVersion,
    stored_partition,
)

# Metadata key listing the dump files a table was loaded from. Cleared on publish.
FINISHED_FILES = "finished_files"
# Number of consecutive tasks whose output forms one partition of the pages table.
TASKS_PER_BLOCK = 16


def assign_page_blocks(pages: DataFrame) -> DataFrame:
    """Add a partition column based on input order (id ranges for a dump), without a shuffle."""
    block_id = F.floor(F.spark_partition_id() / TASKS_PER_BLOCK)
    return pages.withColumn(PARTITION_COLUMN, block_id.cast("string"))


class SnapshotDamaged(RuntimeError):
    """Raised when a snapshot's data no longer matches its recorded checksum."""


class Master:
    """The nested ``pages`` table and the ``links`` table of one dump, stored as Parquet or Avro."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.pages = Table(
            spark, f"{self.folder}/page_history", PAGE_HISTORY, file_format
        )
        self.links = Table(spark, f"{self.folder}/page_link", PAGE_LINK, file_format)
        self.bad_pages = Table(spark, f"{self.folder}/quarantine/pages")
        self.bad_tuples = Table(spark, f"{self.folder}/quarantine/tuples")
        self.report = Table(spark, f"{self.folder}/integrity_report")
        self._tables = (self.pages, self.links)
        self._files = HadoopFiles(spark)

    def publish(self, pages: DataFrame, links: DataFrame) -> None:
        """Overwrite both tables, committing only after both writes succeed."""
        for table in self._tables:
            table.writable()
        metadata = {FINISHED_FILES: None}
        writes = zip(self._tables, (assign_page_blocks(pages), links))
        for commit in [table.prepare(df, notes=metadata) for table, df in writes]:
            commit()

    def export_avro(
        self, pages: DataFrame, links: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Store pages and links as ``<table>.avro/*.avro`` for any tool, and load them back."""
        exported_dfs = []
        for table, df in zip(self._tables, (pages, links)):
            folder = f"{table.path}.avro"
            write_avro(df, folder, table.schema, table.name)
            exported_dfs.append(
                read_avro(self.spark, f"{escape_glob(folder)}/*.avro", table.schema)
            )
        self.store_schemas()
        return tuple(exported_dfs)

    def import_avro(self, pages_glob: str, links_glob: str) -> None:
        """Publish the Avro files matching the glob patterns, whichever tool wrote them."""
        pages = read_avro(self.spark, pages_glob, PAGE_HISTORY)
        self.publish(pages, read_avro(self.spark, links_glob, PAGE_LINK))

    def store_schemas(self, folder: str | None = None) -> None:
        """Write any missing ``<table>.avsc`` Avro schema files, by default next to the tables."""
        for table in self._tables:
            path = f"{folder or self.folder}/{table.name}.avsc"
            if not self._files.exists(path):
                schema = to_avro_schema(table.schema, table.name)
                self._files.write_new(path, json.dumps(schema, indent=2))

    def check(self) -> DataFrame:
        """Write the integrity report next to the tables and return it."""
        return self.report.store(integrity_report(self.pages.read(), self.links.read()))

    def merge_revisions(self, feed: DataFrame) -> None:
        """Upsert a revision feed, rewriting only the partitions that contain an edited page.

        Readers see the previous table version until the merge commits.
        """
        base_version = self.pages.writable()
        partition_col = stored_partition().alias(PARTITION_COLUMN)
        page_partitions = self.pages.read(version=base_version).select(
            "p_id", partition_col
        )
        affected_partitions = (
            filter_by_keys(page_partitions, feed, "p_id")
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        )
        affected_partitions = [name for (name,) in affected_partitions]
        merged = merged_pages(
            self.pages.read(affected_partitions, base_version).select(
                "*", partition_col
            ),
            feed,
        )
        target_partition = F.coalesce(
            F.nullif(PARTITION_COLUMN, F.lit("")), F.lit(f"feed-{base_version.number}")
        )
        self.pages.replace(
            merged.withColumn(PARTITION_COLUMN, target_partition),
            affected_partitions,
            base=base_version,
        )

    def merge_links(self, feed: DataFrame) -> None:
        """Apply a link feed. Readers see the previous table version until the merge commits."""
        self.links.rewrite(lambda existing_links: merged_links(existing_links, feed))

    def extract_sample(
        self, target: Master, fraction: float = 0.1, seed: int = 0
    ) -> None:
        """Publish a deterministic sample of whole pages, with all their links, to ``target``."""
        target.publish(
            *sample_pages(self.pages.read(), self.links.read(), fraction, seed)
        )

    def lock(self) -> None:
        """Make both tables read-only until ``unlock`` is called."""
        for table in self._tables:
            table.set_locked(True)

    def unlock(self) -> None:
        """Allow writes again."""
        for table in self._tables:
            table.set_locked(False)

    def snapshot(self, name: str) -> None:
        """Create a new named snapshot recording each table's current version and checksum."""
        manifest = {}
        for table in self._tables:
            version = table.current()
            manifest[table.name] = {
                "version": version.number,
                "checksum": _checksum(table, version),
            }
        self._files.write_new(self._snapshot_file(name), json.dumps(manifest, indent=2))

    def restore(self, name: str) -> None:
        """Restore both tables to a snapshot after verifying its checksums."""
        manifest = self._snapshot_record(name)
        versions = {
            table: table.version(manifest[table.name]["version"])
            for table in self._tables
        }
        for table, version in versions.items():
            table.writable()
            if _checksum(table, version) != manifest[table.name]["checksum"]:
                raise SnapshotDamaged(f"{table.path} differs from snapshot {name!r}")
        for table, version in versions.items():
            table.restore(version)

    def snapshots(self) -> list[str]:
        """Return the names of all snapshots."""
        folder = f"{self.folder}/_snapshots"
        entries = self._files.children(folder) if self._files.exists(folder) else []
        return [entry.name.removesuffix(".json") for entry in entries]

    def unused_folders(self) -> list[str]:
        """Return directories of superseded versions and failed writes that no snapshot references.

        The library never deletes them. The lake's owner may do so while no job is running on it.
        """
        manifests = [self._snapshot_record(name) for name in self.snapshots()]
        replaced_dir = f"{self.folder}/{REPLACED_DIR}"
        replaced_exports = (
            self._files.children(replaced_dir)
            if self._files.exists(replaced_dir)
            else []
        )
        unused_paths = [f"{replaced_dir}/{entry.name}" for entry in replaced_exports]
        for table in filter(Table.exists, self._tables):
            retained_versions = (
                table.version(manifest[table.name]["version"]) for manifest in manifests
            )
            unused_paths += table.unused_folders(*retained_versions)
        return unused_paths

    def _snapshot_record(self, name: str) -> dict[str, dict]:
        path = self._snapshot_file(name)
        if not self._files.exists(path):
            raise FileNotFoundError(f"{self.folder} has no snapshot {name!r}")
        return json.loads(self._files.read_text(path))

    def _snapshot_file(self, name: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(
                f"a snapshot name takes letters, digits, dots and hyphens: {name!r}"
            )
        return f"{self.folder}/_snapshots/{name}.json"


def _checksum(table: Table, version: TableVersion) -> str:
    """Return the row count and sum of row hashes: order-independent but sensitive to duplicates."""
    row_hash = F.xxhash64("*").cast("decimal(38, 0)")
    row_count, hash_sum = (
        table.read(version=version).agg(F.count("*"), F.sum(row_hash)).first()
    )
    return f"{row_count}:{hash_sum}"
