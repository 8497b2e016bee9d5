"""Load raw dumps into flat, typed tables using the clean parsers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.lake.loads import (
    LoadBatch,
    LoadReport,
    get_rejected_rows,
    build_load_report,
)
from inktrail.plans.topic import experts_from_revisions
from inktrail.scratch import scratch_scope, stage
from inktrail.sources import link_sql
from inktrail.sources.history_xml import HISTORY_EXTENSION, parse_clean_pages
from inktrail.sources.raw import RawFolder
from inktrail.sources.schemas import PAGE_LINK
from inktrail.sources.table import Table

PAGE_SCHEMA = "p_id bigint, p_title string, p_namespace bigint"
REVISION_SCHEMA = f"""
    {PAGE_SCHEMA}, r_id bigint, parent_id bigint, edited_at timestamp_ltz, name string, id bigint,
    ip string, is_minor boolean, comment string, size bigint, sha1 string
"""

_UNATTRIBUTED = "revisions_without_contributor"
_log = logging.getLogger(__name__)


class CleanTables:
    """The deduplicated ``pages``, ``revisions`` and ``links`` of a dump, plus quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.pages = Table(spark, f"{folder}/page", PAGE_SCHEMA)
        self.revisions = Table(spark, f"{folder}/revision", REVISION_SCHEMA)
        self.links = Table(spark, f"{folder}/link", PAGE_LINK)
        self.bad_pages = Table(spark, f"{folder}/quarantine/pages")
        self.bad_tuples = Table(spark, f"{folder}/quarantine/tuples")

    def load_history(self, raw: RawFolder, only_new: bool = False) -> LoadReport:
        """Overwrite pages and revisions from all XML dumps, or append new dumps if ``only_new``."""
        load = LoadBatch.plan(raw, HISTORY_EXTENSION, self.revisions, only_new)
        if load.is_needless():
            return LoadReport()
        page_columns = self.pages.schema.names
        unattributed_per_page = F.array_size(
            F.array_remove("p_revisions.lacks_contributor", False)
        )
        unattributed_count = self.revisions_without_contributor() if load.adding else 0
        with scratch_scope():
            pages = parse_clean_pages(raw.page_elements(load.dumps))
            parsed = stage(
                pages, bad=F.count("reason"), unattributed=F.sum(unattributed_per_page)
            )
            unattributed_count += parsed.figures["unattributed"] or 0
            valid_pages = parsed.rows.filter("reason IS NULL")
            revisions = valid_pages.select(*page_columns, F.inline("p_revisions")).drop(
                "lacks_contributor"
            )
            load.quarantine(get_rejected_rows(parsed.rows, "page_xml"), self.bad_pages)
            _write_deduplicated(valid_pages.select(*page_columns), self.pages, load)
            _write_deduplicated(
                revisions, self.revisions, load, **{_UNATTRIBUTED: unattributed_count}
            )
        _log.info("%d revisions have no contributor element", unattributed_count)
        return build_load_report(load.dumps, parsed.count, parsed.figures["bad"])

    def load_links(self, raw: RawFolder, only_new: bool = False) -> LoadReport:
        """Overwrite links from all SQL dumps, or append new dumps if ``only_new``.

        Duplicate links are dropped.
        """
        load = LoadBatch.plan(raw, link_sql.LINK_EXTENSION, self.links, only_new)
        if load.is_needless():
            return LoadReport()
        with scratch_scope():
            parsed = stage(
                link_sql.parse_clean_tuples(raw.link_lines(load.dumps)),
                bad=F.count("reason"),
            )
            load.quarantine(get_rejected_rows(parsed.rows, "tuple"), self.bad_tuples)
            _write_deduplicated(
                link_sql.filter_valid_links(parsed.rows), self.links, load
            )
        return build_load_report(load.dumps, parsed.count, parsed.figures["bad"])

    def revisions_without_contributor(self) -> int:
        """Return the number of loaded revision elements that had no contributor element."""
        return self.revisions.current().notes[_UNATTRIBUTED]

    def experts(self, topic: str) -> DataFrame:
        """Rank all contributors on a topic from the stored tables."""
        pages = self.pages.read()
        revisions = self.revisions.read()
        links = self.links.read()
        return experts_from_revisions(pages, revisions, links, topic)


def _write_deduplicated(
    rows: DataFrame, table: Table, load: LoadBatch, **notes: int
) -> None:
    base = table.writable()
    new_rows = (
        rows.subtract(table.read(version=base)) if load.adding else rows.distinct()
    )
    table.replace(new_rows, load.partitions(), load.notes(base) | notes, base=base)
