"""Queries that write, validate, sample and update the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.lake.master import assign_page_blocks
from inktrail.operators.revisions import revision_count, revision_field_arrays
from inktrail.plans.audits import integrity_report
from inktrail.plans.links import title_repairs, with_repaired_titles
from inktrail.plans.sample import sample_pages
from inktrail.queries.defaults import output_lake
from inktrail.sources.data_folder import DataFolder


def _with_link_counts(pages: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy(F.col("pl_from").alias("p_id")).agg(
        F.count("*").alias("links")
    )
    return pages.join(link_counts, "p_id", "left").fillna(0, ["links"])


def avro_master_round_trip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Round-trip both master tables through Avro and return each page with its link count."""
    master = output_lake(spark, out).full
    pages, links = master.export_avro(*DataFolder(spark, folder).master_tables())
    histories = pages.select("p_id", "p_title", "p_namespace", *revision_field_arrays())
    return _with_link_counts(histories, links)


def lake_test_extract(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Sample 10% of pages into the lake's test folder and return their revision and link counts."""
    test_master = output_lake(spark, out).test
    test_master.publish(*sample_pages(*DataFolder(spark, folder).master_tables()))
    pages = test_master.pages.read().select(
        "p_id", "p_title", revision_count().alias("revisions")
    )
    return _with_link_counts(pages, test_master.links.read())


def master_integrity_report(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run integrity checks before publishing and write the report to the master folder."""
    report = integrity_report(*DataFolder(spark, folder).master_tables())
    return output_lake(spark, out).full.report.store(report)


def repair_stored_link_titles(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Repair corrupted link titles, write the link table and return the titles that changed."""
    links = DataFolder(spark, folder).links
    output_lake(spark, out).full.links.replace(with_repaired_titles(links))
    return title_repairs(links)


def merge_revision_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the page history table, upsert the revision feed and return the merged table."""
    data = DataFolder(spark, folder)
    master = output_lake(spark, out).full
    master.pages.replace(assign_page_blocks(data.pages))
    master.merge_revisions(data.table("revision_feed"))
    return master.pages.read().select(
        "p_id", "p_title", "p_namespace", *revision_field_arrays()
    )


def merge_link_feed(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the link table, apply the link change feed and return the merged table."""
    data = DataFolder(spark, folder)
    master = output_lake(spark, out).full
    master.links.replace(data.links)
    master.merge_links(data.table("link_feed"))
    return master.links.read()
