"""Data quality checks for dumps and master tables, to review before loading or publishing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, is_hidden
from inktrail.operators.revisions import revision_count, explode_revisions
from inktrail.sources import link_sql
from inktrail.sources.schemas import PAGE_HISTORY, PAGE_LINK, SENTINEL, enforce_schema


def audit_link_parsing(lines: DataFrame) -> DataFrame:
    """Count the lines and statements in each SQL dump, and the links that each parser accepts.

    ``original_links`` comes from the verbatim parser and ``clean_links`` from the clean parser.
    """

    def count_valid_links(tuples: DataFrame, output_col: str) -> DataFrame:
        return tuples.groupBy("file_name").agg(
            F.count_if(F.isnull("reason")).alias(output_col)
        )

    statements = link_sql.statements(lines).groupBy("file_name")
    return (
        statements.agg(
            F.count("*").alias("lines"),
            F.count("values").alias("statements"),
            F.count_if(~F.col("values").endswith(";")).alias("cut_off"),
        )
        .join(
            count_valid_links(link_sql.parse_verbatim_tuples(lines), "original_links"),
            "file_name",
            "left",
        )
        .join(
            count_valid_links(link_sql.parse_clean_tuples(lines), "clean_links"),
            "file_name",
            "left",
        )
        .fillna(0)
        .withColumn("difference", F.col("clean_links") - F.col("original_links"))
    )


def table_sizes(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return each master table's ``row_count`` and the page table's number of ``revisions``."""
    row_count = F.count("*").alias("row_count")
    total_revisions = F.coalesce(F.sum(revision_count()), F.lit(0)).alias("revisions")
    return pages.agg(
        F.lit("page_history").alias("table_name"), row_count, total_revisions
    ).unionByName(
        links.agg(F.lit("page_link").alias("table_name"), row_count),
        allowMissingColumns=True,
    )


def integrity_report(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Run eight integrity checks on the master tables.

    Returns ``check_name``, the number of rows ``checked`` and ``failures`` for each check.
    Raises ``SchemaMismatchError`` if a table doesn't match its declared schema.
    """
    pages = enforce_schema(pages, PAGE_HISTORY, "page_history")
    links = enforce_schema(links, PAGE_LINK, "page_link")
    row_count = F.count("*").alias("rows")

    titles = pages.groupBy("p_namespace", "p_title")
    titles = titles.agg(row_count, F.count_if(revision_count() == 0).alias("empty"))
    numeric_cols = ("stored_parent", "text_id", "stored_size")
    revisions = explode_revisions(
        pages, "edited_at", *CONTRIBUTOR_FIELDS, *numeric_cols
    )
    link_counts = links.groupBy("pl_from", "pl_namespace", "pl_title").agg(row_count)
    sources = links.groupBy("pl_from", "pl_from_namespace").agg(row_count)
    sources = sources.join(
        pages.selectExpr("p_id AS pl_from", "p_namespace"), "pl_from", "left"
    )

    reports = [
        _summarize_checks(
            titles,
            empty_history=F.col("empty"),
            repeated_title=_row_count_if(F.col("rows") > 1),
        ),
        _summarize_checks(
            revisions.withColumn("rows", F.lit(1)),
            invalid_timestamp=_row_count_if(F.isnull("edited_at")),
            hidden_contributor=_row_count_if(is_hidden()),
            sentinel_value=_row_count_if(
                F.lit(SENTINEL).isin(*map(F.col, numeric_cols))
            ),
        ),
        _summarize_checks(link_counts, repeated_link=F.col("rows") - 1),
        _summarize_checks(
            sources,
            missing_source=_row_count_if(F.isnull("p_namespace")),
            source_namespace=_row_count_if(
                F.col("p_namespace") != F.col("pl_from_namespace")
            ),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _row_count_if(condition: Column) -> Column:
    return F.when(condition, F.col("rows"))


def _summarize_checks(groups: DataFrame, **failure_counts: Column) -> DataFrame:
    """Build one report row per check from pre-aggregated groups, whose sizes are in ``rows``."""

    def sum_or_zero(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    checks = [
        F.struct(
            F.lit(check_name).alias("check_name"),
            sum_or_zero("rows").alias("checked"),
            sum_or_zero(failure_count).alias("failures"),
        )
        for check_name, failure_count in failure_counts.items()
    ]
    return groups.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
