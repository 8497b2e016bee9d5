"""Queries over raw dumps, provided as the tables ``history_dump`` and ``link_dump``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.lake import loads
from inktrail.lake.layout import Lake
from inktrail.operators.revisions import revision_field_arrays
from inktrail.plans.audits import audit_link_parsing
from inktrail.plans.redirects import resolve_redirect_edges, redirect_targets
from inktrail.queries.defaults import (
    BROAD_TOPIC,
    NARROW_TOPIC,
    output_folder,
    output_lake,
)
from inktrail.scratch import with_pushdown_barrier, materialize, new_scratch_path
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.history_xml import (
    page_elements,
    parse_page_headers,
    parse_verbatim_pages,
)
from inktrail.sources.link_sql import filter_valid_links, parse_clean_tuples
from inktrail.sources.raw import RawFolder
from inktrail.sources.table import Table


def _ingest_dumps(
    folder: str, raw: RawFolder, history: bool = False, links: bool = False
) -> RawFolder:
    """Ingest the selected dumps into a raw folder."""
    data = DataFolder(raw.spark, folder)
    if history:
        raw.land_history(data.table("history_dump"))
    if links:
        raw.land_links(data.table("link_dump"))
    return raw


def _create_raw_folder(
    spark: SparkSession, folder: str, **dump_flags: bool
) -> RawFolder:
    """Ingest the selected dumps into a new raw folder, so a rerun loads only the current input."""
    return _ingest_dumps(
        folder, RawFolder(spark, new_scratch_path(spark, "raw")), **dump_flags
    )


def _prepare_lake(
    spark: SparkSession, folder: str, out: str | None, **dump_flags: bool
) -> Lake:
    """Return a lake with the selected dumps added to its raw folder, keeping any earlier dumps."""
    lake = output_lake(spark, out)
    _ingest_dumps(folder, lake.raw, **dump_flags)
    return lake


def history_dump_to_master(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the XML dumps into the nested master table and read it back."""
    master = output_lake(spark, out).full
    loads.load_history(_create_raw_folder(spark, folder, history=True), master)
    return master.pages.read().select(
        "p_title", "p_namespace", "p_id", *revision_field_arrays()
    )


def link_dump_to_master(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the SQL dumps into the master link table and read it back."""
    master = output_lake(spark, out).full
    loads.load_links(_create_raw_folder(spark, folder, links=True), master)
    return master.links.read()


def history_ingest_resume(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the XML dumps incrementally and count the master table's pages per source file.

    The first run stops after one file, the second loads the rest, and the third is a no-op.
    """
    lake = _prepare_lake(spark, folder, out, history=True)
    for max_files in (1, None, None):
        loads.resume_history_load(lake.raw, lake.full, max_files=max_files)
    return loads.count_pages_by_file(lake.full)


def history_dump_to_revisions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the XML dumps into the flat, typed revision table and read it back."""
    clean = output_lake(spark, out).clean
    clean.load_history(_create_raw_folder(spark, folder, history=True))
    return clean.revisions.read()


def link_dump_to_clean_links(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the SQL dumps with their titles intact and read the link table back."""
    clean = output_lake(spark, out).clean
    clean.load_links(_create_raw_folder(spark, folder, links=True))
    return clean.links.read()


def dumps_to_top_contributors(
    spark: SparkSession, folder: str, topic: str = BROAD_TOPIC, out: str | None = None
) -> DataFrame:
    """Load raw dumps into the master tables and compute a topic's weighted ranking."""
    return _prepare_lake(spark, folder, out, history=True, links=True).top_contributors(
        topic
    )


def dumps_to_topic_experts(
    spark: SparkSession, folder: str, topic: str = NARROW_TOPIC, out: str | None = None
) -> DataFrame:
    """Load raw dumps into the clean tables and rank contributors, counting each page once."""
    return _prepare_lake(spark, folder, out, history=True, links=True).experts(topic)


def history_dump_quarantine(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine every page that would fail a strict load, with its rejection reason."""
    parsed = parse_verbatim_pages(
        page_elements(DataFolder(spark, folder).table("history_dump"))
    )
    validation_results = with_pushdown_barrier(
        parsed.select("file_name", "page_xml", "reason")
    )
    quarantine = Table(spark, f"{output_folder(spark, out)}/quarantine")
    return quarantine.store(loads.get_rejected_rows(validation_results, "page_xml"))


def link_dump_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the links lost by the verbatim parser compared with the clean parser, per SQL dump."""
    return audit_link_parsing(DataFolder(spark, folder).table("link_dump"))


def redirect_final_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve every redirect in the XML dumps to its final target page."""
    dump_chunks = DataFolder(spark, folder).table("history_dump")
    return redirect_targets(parse_page_headers(page_elements(dump_chunks)))


def links_through_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Build the page graph from the dumps, resolving links to redirects to their final targets."""
    data = DataFolder(spark, folder)
    links = filter_valid_links(materialize(parse_clean_tuples(data.table("link_dump"))))
    return resolve_redirect_edges(
        parse_page_headers(page_elements(data.table("history_dump"))), links
    )
