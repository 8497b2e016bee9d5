"""Load raw dumps into the master tables using the verbatim parsers.

Each dump is parsed and written once. Invalid pages and tuples are quarantined with a reason. Valid
rows are committed atomically, so a failed or interrupted load leaves the table unchanged.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from inktrail.functions.literals import create_literal_df
from inktrail.lake.master import FINISHED_FILES, Master
from inktrail.sources import link_sql
from inktrail.sources.history_xml import HISTORY_EXTENSION, parse_verbatim_pages
from inktrail.sources.raw import Dump, RawFolder
from inktrail.sources.table import (
    ASIDE,
    PARTITION_COLUMN,
    Table,
    TableVersion,
    stored_partition,
)

# The nested master only accepts dumps of this export version; the clean tables accept any version.
EXPORT_VERSION = "export-0.10/"
PAGES_PER_FILE = 751
LINKS_PER_FILE = 1_000_001

_log = logging.getLogger(__name__)


class MalformedDumpError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


@dataclass(frozen=True)
class LoadReport:
    """The files that a load read, and how many pages or tuples it accepted and quarantined."""

    files: tuple[str, ...] = ()
    accepted: int = 0
    quarantined: int = 0

    def __add__(self, other: LoadReport) -> LoadReport:
        return LoadReport(
            self.files + other.files,
            self.accepted + other.accepted,
            self.quarantined + other.quarantined,
        )


def get_rejected_rows(parsed: DataFrame, text_column: str) -> DataFrame:
    """Return the invalid rows in the quarantine schema: file name, original text and reason."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_name", text_column, "reason"
    )


def pending_dumps(raw: RawFolder, extension: str, table: Table) -> list[Dump]:
    """Return the dumps not yet loaded into ``table``.

    An existing table that wasn't loaded from dumps has no pending dumps.
    """
    version = table.current()
    loaded_files = version.notes.get(FINISHED_FILES)
    if version.number and loaded_files is None:
        return []
    loaded_files = set(loaded_files or ())
    return [dump for dump in raw.dumps(extension) if dump.name not in loaded_files]


@dataclass(frozen=True)
class LoadBatch:
    """A batch of dumps, loaded incrementally if ``adding`` and as a full overwrite otherwise."""

    dumps: Sequence[Dump]
    adding: bool

    @classmethod
    def plan(
        cls, raw: RawFolder, extension: str, table: Table, only_new: bool
    ) -> LoadBatch:
        """Select all dumps with ``extension``, or pending ones if ``only_new`` and the table exists."""
        adding = only_new and table.exists()
        return cls(
            pending_dumps(raw, extension, table) if adding else raw.dumps(extension),
            adding,
        )

    def is_needless(self) -> bool:
        """Return whether this is an incremental load with no new dumps."""
        return self.adding and not self.dumps

    def partitions(self) -> set[str] | None:
        """Return the per-dump partitions to overwrite, or ``None`` to overwrite the whole table.

        Overwriting by dump keeps the load idempotent.
        """
        return (
            {_hash_file_name(dump.name) for dump in self.dumps} if self.adding else None
        )

    def notes(self, base: TableVersion) -> dict[str, list[str]]:
        """Return the metadata listing the loaded dumps, which must be committed with the rows."""
        loaded_files = base.notes.get(FINISHED_FILES, []) if self.adding else []
        return {
            FINISHED_FILES: sorted(
                {dump.name for dump in self.dumps}.union(loaded_files)
            )
        }

    def quarantine(self, rejected_rows: DataFrame, table: Table) -> None:
        """Write this batch's rejected rows (see ``get_rejected_rows``) to a quarantine table."""
        table.replace(_with_file_partition(rejected_rows), self.partitions())


def load_history(
    raw: RawFolder,
    master: Master,
    strict: bool = False,
    pages_per_file: int = PAGES_PER_FILE,
) -> LoadReport:
    """Overwrite the master's pages from all XML dumps. If ``strict``, fail on an invalid page."""
    dumps = raw.dumps(HISTORY_EXTENSION)
    return _load_pages(raw, dumps, master, strict, pages_per_file, adding=False)


def resume_history_load(
    raw: RawFolder,
    master: Master,
    strict: bool = False,
    pages_per_file: int = PAGES_PER_FILE,
    files_per_commit: int = 16,
    max_files: int | None = None,
) -> LoadReport:
    """Incrementally load up to ``max_files`` pending XML dumps into the master.

    The names of loaded files are committed together with their pages, so an interrupted run can
    be restarted without losing or duplicating pages. A master that was published or imported
    rather than loaded is treated as complete.
    """
    pending = pending_dumps(raw, HISTORY_EXTENSION, master.pages)
    if not pending and not master.pages.exists():
        return load_history(raw, master)
    report = LoadReport()
    for dumps in batched(pending[:max_files], files_per_commit):
        report += _load_pages(raw, dumps, master, strict, pages_per_file, adding=True)
    return report


def finished_files(master: Master) -> list[str]:
    """Return the names of the fully loaded XML dumps."""
    return master.pages.current().notes.get(FINISHED_FILES) or []


def count_pages_by_file(master: Master) -> DataFrame:
    """Count a loaded master's ``pages`` and ``revisions`` per source ``file_name``."""
    by_partition = master.pages.read().groupBy(
        stored_partition().alias(PARTITION_COLUMN)
    )
    counts = by_partition.agg(
        F.expr("count(*) pages"), F.expr("sum(size(p_revisions.r_id)) revisions")
    )
    file_rows = [{"file_name": name} for name in finished_files(master)]
    files = _with_file_partition(
        create_literal_df(master.spark, file_rows, "file_name string")
    )
    return files.join(counts, PARTITION_COLUMN, "left").drop(PARTITION_COLUMN).fillna(0)


def load_links(
    raw: RawFolder,
    master: Master,
    strict: bool = False,
    links_per_file: int = LINKS_PER_FILE,
    only_new: bool = False,
) -> LoadReport:
    """Overwrite the master's links from all SQL dumps, or append new dumps if ``only_new``.

    If ``strict``, fail on a non-integer value in an integer field.
    """
    load = LoadBatch.plan(raw, link_sql.LINK_EXTENSION, master.links, only_new)
    if load.is_needless():
        return LoadReport()
    parsed = link_sql.parse_verbatim_tuples(raw.link_lines(load.dumps))
    fail_condition = F.col("reason") == link_sql.NOT_AN_INTEGER if strict else None
    target = _LoadTarget(
        master.links, "pl_title", master.bad_tuples, "tuple", links_per_file
    )
    return target.store(parsed, load, fail_condition)


def build_load_report(
    dumps: Sequence[Dump], parsed_count: int, rejected_count: int
) -> LoadReport:
    """Build, log and return a load report from the parsed and rejected row counts."""
    report = LoadReport(
        tuple(dump.name for dump in dumps),
        parsed_count - rejected_count,
        rejected_count,
    )
    _log.info("%s", report)
    return report


def _load_pages(
    raw: RawFolder,
    dumps: Sequence[Dump],
    master: Master,
    strict: bool,
    pages_per_file: int,
    adding: bool,
) -> LoadReport:
    """Commit the pages of ``dumps``, appending if ``adding`` and overwriting otherwise."""
    supported_dumps = []
    for dump, namespace in raw.xml_namespaces(dumps).items():
        if namespace.endswith(EXPORT_VERSION):
            supported_dumps.append(dump)
        else:
            _log.warning(
                "%s is not of version %s and gives no pages", dump.name, EXPORT_VERSION
            )
    parsed = parse_verbatim_pages(raw.page_elements(supported_dumps))
    target = _LoadTarget(
        master.pages, "p_title", master.bad_pages, "page_xml", pages_per_file
    )
    return target.store(
        parsed, LoadBatch(dumps, adding), F.lit(True) if strict else None
    )


@dataclass(frozen=True)
class _LoadTarget:
    """A master table and its ``title`` column, plus a quarantine table and its ``text`` column."""

    table: Table
    title: str
    quarantine: Table
    text: str
    rows_per_file: int

    def store(
        self, parsed: DataFrame, load: LoadBatch, fail_condition: Column | None
    ) -> LoadReport:
        """Parse and write in one pass, and commit unless a rejected row matches ``fail_condition``.

        A write supports only one schema, so rejected rows go to the ``ASIDE`` partition as
        placeholder rows, with their file name, reason and text encoded in the title column. Only
        these few rows are then copied to the quarantine table.
        """
        is_rejected = F.col("reason").isNotNull()
        observation = Observation()
        error_payload = F.concat_ws(
            "\n", F.url_encode("file_name"), "reason", self.text
        )
        placeholders = {
            self.title: error_payload,
            "p_revisions": F.array(),
            PARTITION_COLUMN: F.lit(ASIDE),
        }
        columns = (
            F.when(is_rejected, placeholders.get(name, 0))
            .otherwise(F.col(name))
            .alias(name)
            for name in (*self.table.schema.names, PARTITION_COLUMN)
        )
        observed = parsed.observe(
            observation, F.count("*").alias("all"), F.count("reason").alias("bad")
        )

        def quarantine_rows(rows: DataFrame) -> None:
            header = F.substring_index(self.title, "\n", 2)
            rejected_rows = rows.select(
                F.url_decode(F.substring_index(header, "\n", 1)).alias("file_name"),
                F.substr(self.title, F.length(header) + 2).alias(self.text),
                F.substring_index(header, "\n", -1).alias("reason"),
            )
            if fail_condition is not None and (
                error := rejected_rows.filter(fail_condition).drop(self.text).first()
            ):
                raise MalformedDumpError(f"{error.file_name}: {error.reason}")
            load.quarantine(rejected_rows, self.quarantine)

        base = self.table.writable()
        rows = _with_file_partition(observed).select(*columns)
        notes = load.notes(base)
        self.table.replace(
            rows, load.partitions(), notes, self.rows_per_file, base, quarantine_rows
        )
        return build_load_report(
            load.dumps, observation.get["all"], observation.get["bad"]
        )


def _with_file_partition(rows: DataFrame) -> DataFrame:
    """Add the partition column as a hash of ``file_name``, so its value is always path-safe."""
    return rows.withColumn(PARTITION_COLUMN, F.sha1("file_name"))


def _hash_file_name(name: str) -> str:
    return hashlib.sha1(name.encode(), usedforsecurity=False).hexdigest()
