"""A versioned table of Parquet or Avro files with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and can't replace a table
that the same job reads. Here every write goes to a new folder under ``data/`` and becomes visible
once a small manifest under ``_versions/`` references it. Nothing is modified in place or deleted,
so an interrupted job leaves the previous version intact and snapshots are zero-copy.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inktrail.sources.avro import AVRO_FORMAT, configure_avro_writer
from inktrail.sources.files import HadoopFiles, escape_glob
from inktrail.sources.schemas import enforce_schema

# Writes are partitioned by this column if present. Values may contain letters, digits and hyphens.
PARTITION_COLUMN = "part"
# Partition value for side output: rows that are written with the others but never committed.
ASIDE = "aside"

_READERS = {"parquet": "parquet", "avro": AVRO_FORMAT}


class TableLockedError(PermissionError):
    """A write was rejected because the table is locked."""


class ConcurrentWrite(RuntimeError):
    """Another writer committed first. Nothing was changed, and the job can be retried."""


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot: each partition's data folders and the commit metadata."""

    number: int = 0
    schema: dict[str, Any] | None = None
    file_format: str = "parquet"
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    locked: bool = False

    def writes(self) -> set[str]:
        """Return the top-level data folders that this version references, one per write."""
        folders = (
            folder for partition in self.folders.values() for folder in partition
        )
        return {folder.partition(f"/{PARTITION_COLUMN}=")[0] for folder in folders}


def stored_partition() -> Column:
    """Extract the partition value from the file path of a row returned by ``Table.read``."""
    return F.regexp_extract(
        "_metadata.file_path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1
    )


class Table:
    """A versioned table at ``path``.

    Writes are validated against ``schema`` if one is declared. Rows are partitioned by
    ``PARTITION_COLUMN`` if present, so reads and updates can target specific partitions.
    ``file_format`` defaults to the table's existing format, or to Parquet for a new table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str | None = None,
    ):
        if file_format not in (None, *_READERS):
            raise ValueError(
                f"file_format must be one of {sorted(_READERS)}, not {file_format!r}"
            )
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._file_format = file_format
        self._files = HadoopFiles(spark)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.exists(self._version_file(1))

    def version(self, number: int) -> TableVersion:
        """Return a committed version; version 0 is the table before its first write."""
        if number == 0:
            return TableVersion()
        return TableVersion(
            **json.loads(self._files.read_text(self._version_file(number)))
        )

    def current(self) -> TableVersion:
        """Return the latest version, using exponential search to avoid a directory listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return self.version(number)

    def folders(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> list[str]:
        """Return the table's data folders, readable by any tool that supports the file format."""
        return [
            f"{self.path}/{folder}"
            for partition, folders in (version or self.current()).folders.items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def unused_folders(self, *retained: TableVersion) -> list[str]:
        """Return the data folders not referenced by the current or any ``retained`` version."""
        referenced = (
            self.current().writes().union(*(version.writes() for version in retained))
        )
        all_folders = (
            f"data/{entry.name}" for entry in self._files.children(f"{self.path}/data")
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes don't affect it."""
        version = version or self.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = StructType.fromJson(version.schema)
        paths = [escape_glob(folder) for folder in self.folders(partitions, version)]
        reader = self.spark.read.format(_READERS[version.file_format]).schema(schema)
        return reader.load(paths) if paths else reader.load([]).limit(0)

    def replace(self, rows: DataFrame, *args: Any, **options: Any) -> TableVersion:
        """Write and commit ``rows``. Other arguments are passed to ``prepare``."""
        return self.prepare(rows, *args, **options)()

    def prepare(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
        rows_per_file: int = 0,
        base: TableVersion | None = None,
        on_side_output: Callable[[DataFrame], None] | None = None,
    ) -> Callable[[], TableVersion]:
        """Stage ``rows`` to overwrite ``partitions`` (default: all) and return a commit function.

        The metadata in ``notes`` is committed atomically with the rows, which lets a job record its
        progress exactly. The commit fails if the table has changed since ``base``.
        ``on_side_output`` is called with the rows in the ``ASIDE`` partition.
        """
        base = self.writable(base)
        schema = self.schema or rows.drop(PARTITION_COLUMN).schema
        enforce_schema(rows.drop(PARTITION_COLUMN), schema, self.path)
        file_format = self._file_format or base.file_format
        folders = {
            partition: existing_folders
            for partition, existing_folders in base.folders.items()
            if partitions is not None and partition not in partitions
        }
        if folders and file_format != base.file_format:
            raise ValueError(
                f"can't add {file_format} files to the {base.file_format} {self.path}"
            )
        new_folder = self._new_folder()
        side_path = on_side_output and self._files.claim(
            f"{self.path}/{new_folder}/{PARTITION_COLUMN}={ASIDE}"
        )
        written = self._write(rows, new_folder, schema, file_format, rows_per_file)
        if on_side_output:
            side_folders = {ASIDE: [written.pop(ASIDE)] if ASIDE in written else []}
            on_side_output(
                self.read(
                    version=TableVersion(
                        0, schema.jsonValue(), file_format, side_folders
                    )
                )
            )
            self._files.remove_own(side_path)
        for partition, folder in written.items():
            folders[partition] = [*folders.get(partition, ()), folder]
        notes = {**base.notes, **(notes or {})}
        snapshot = TableVersion(0, schema.jsonValue(), file_format, folders, notes)
        return lambda: self._commit(base, snapshot)

    def store(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read back the committed version."""
        return self.read(version=self.replace(rows))

    def append(self, rows: DataFrame, **options: Any) -> TableVersion:
        """Append ``rows`` to the table. ``options`` are passed to ``prepare``."""
        return self.replace(rows, partitions=(), **options)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        **options: Any,
    ) -> TableVersion:
        """Apply ``transform`` to ``partitions`` (default: all) and overwrite them with the result."""
        base = self.writable()
        return self.replace(
            transform(self.read(partitions, base)), partitions, base=base, **options
        )

    def restore(self, version: TableVersion) -> TableVersion:
        """Restore an earlier version by committing its content as a new version."""
        return self._commit(self.writable(), dataclasses.replace(version, locked=False))

    def set_locked(self, locked: bool) -> None:
        """Lock or unlock the table for writes. Locking also makes in-flight writes fail."""
        base = self.current()
        if not base.number:
            raise FileNotFoundError(f"no table at {self.path}")
        if base.locked != locked:
            self._commit(base, dataclasses.replace(base, locked=locked))

    def writable(self, version: TableVersion | None = None) -> TableVersion:
        """Return the given or current version, or raise if it is locked."""
        version = version or self.current()
        if version.locked:
            raise TableLockedError(f"{self.path} is locked")
        return version

    def _new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        schema: StructType,
        file_format: str,
        rows_per_file: int,
    ) -> dict[str, str]:
        """Write uncommitted data files and return the new folder of each partition."""
        partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in rows.columns else []
        writer = rows.select(*schema.names, *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer = writer.format("parquet").option("maxRecordsPerFile", rows_per_file)
        if file_format == "avro":
            writer = configure_avro_writer(writer, schema, self.name)
        writer.save(f"{self.path}/{folder}")
        if not partition_cols:
            return {"": folder}
        return {
            entry.name.removeprefix(f"{PARTITION_COLUMN}="): f"{folder}/{entry.name}"
            for entry in self._files.children(f"{self.path}/{folder}")
        }

    def _commit(self, base: TableVersion, snapshot: TableVersion) -> TableVersion:
        version = dataclasses.replace(snapshot, number=base.number + 1)
        try:
            manifest = json.dumps(dataclasses.asdict(version))
            self._files.write_new(self._version_file(version.number), manifest)
        except FileExistsError as error:
            raise ConcurrentWrite(
                f"{self.path} changed after version {base.number}"
            ) from error
        return version

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"
