"""Editing activity across the whole wiki, by contributor and by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.contributors import (
    CONTRIBUTOR_FIELDS,
    contributor_key,
    is_hidden,
)
from inktrail.functions.times import format_month, month_index
from inktrail.operators.overlap import overlapping_pairs
from inktrail.operators.ranking import with_competition_rank
from inktrail.operators.revisions import (
    explode_timestamped_revisions,
    explode_revisions,
)
from inktrail.operators.sessions import SESSION_GAP_SECONDS, sessions
from inktrail.operators.skew import salted_join, join_lookups
from inktrail.scratch import materialize, materialize_for_join


def contributor_totals(pages: DataFrame) -> DataFrame:
    """Return each contributor's revisions, pages, pages created, active period and ``rank``.

    Contributors with equal revision counts share a rank.
    """
    revisions = explode_revisions(
        pages, *CONTRIBUTOR_FIELDS, "p_id", "position", "edited_at"
    )
    totals = revisions.groupBy(*CONTRIBUTOR_FIELDS).agg(
        F.count("*").alias("count"),
        F.count_distinct("p_id").alias("pages"),
        F.count_if(F.col("position") == 1).alias("pages_created"),
        F.min("edited_at").alias("first_edit"),
        F.max("edited_at").alias("last_edit"),
    )
    return with_competition_rank(materialize(totals), "count", "rank")


def contributor_sessions(
    pages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the editing sessions of all non-hidden contributors."""
    revisions = explode_timestamped_revisions(
        pages, *CONTRIBUTOR_FIELDS, "p_id"
    ).filter(~is_hidden())
    edit_sessions = sessions(
        revisions.select(contributor_key(), "edited_at", "p_id"), gap_seconds
    )
    return edit_sessions.select(
        "contributor.*", "started_at", "ended_at", "revisions", "pages"
    )


def monthly_rollup(pages: DataFrame) -> DataFrame:
    """Aggregate exact activity by namespace and month. Null keys mark subtotals and the total.

    Pages and contributors are each deduplicated per month before the cube multiplies the rows.
    """
    dimensions = ("p_namespace", "month")
    revisions = explode_timestamped_revisions(
        pages, "p_namespace", "p_id", *CONTRIBUTOR_FIELDS
    )
    revisions = revisions.select(
        "*", month_index("edited_at").alias("month"), contributor_key()
    )
    # Unpivot each revision into a page row and a contributor row to count both in one scan.
    unpivot_expr = "stack(2, true, p_id, NULL, false, NULL, contributor) AS (is_page, p_id, contributor)"
    entity_cols = ("is_page", "p_id", "contributor")
    monthly = revisions.selectExpr(*dimensions, "ip", unpivot_expr).groupBy(
        *dimensions, *entity_cols
    )
    monthly = monthly.agg(F.count("*").alias("edits"), F.count("ip").alias("anonymous"))
    grouping_sets = [
        [*subset, *entity_cols]
        for subset in (dimensions, dimensions[:1], dimensions[1:], ())
    ]
    sums = (
        F.sum(F.when(F.col("is_page"), F.col(name))).alias(name)
        for name in ("edits", "anonymous")
    )
    return (
        monthly.groupingSets(grouping_sets, *dimensions, *entity_cols)
        .agg(*sums)
        .groupBy(*dimensions)
        .agg(
            F.sum("edits").alias("revisions"),
            F.count("p_id").alias("pages"),
            F.count("contributor").alias("contributors"),
            (F.sum("anonymous") / F.sum("edits")).alias("anonymous_share"),
        )
        .withColumn("month", format_month(F.col("month")))
    )


def cohort_retention(pages: DataFrame) -> DataFrame:
    """Compute monthly retention for account cohorts, defined by the month of their first edit.

    Both windows run over distinct months, so the number of months bounds their partition size.
    """
    revisions = explode_timestamped_revisions(pages, "name").filter("name IS NOT NULL")
    active_months = revisions.select(
        "name", month_index("edited_at").alias("month")
    ).distinct()
    active_months = active_months.withColumn(
        "began", F.min("month").over(Window.partitionBy("name"))
    )
    cohort_counts = active_months.groupBy("began", "month").agg(
        F.count("*").alias("active_accounts")
    )
    cohort_size = F.max("active_accounts").over(Window.partitionBy("began"))
    return cohort_counts.select(
        format_month(F.col("began")).alias("cohort"),
        (F.col("month") - F.col("began")).alias("months_since"),
        "active_accounts",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", F.col("active_accounts") / F.col("cohort_size"))


def coeditor_pairs(pages: DataFrame, min_shared: int = 3) -> DataFrame:
    """Find account pairs sharing at least ``min_shared`` articles, with their Jaccard similarity."""
    edits = explode_revisions(pages.filter("p_namespace = 0"), "name", "p_id").filter(
        "name IS NOT NULL"
    )
    memberships = materialize(edits.toDF("member", "group").distinct())
    article_counts = (
        memberships.groupBy("member").count().filter(F.col("count") >= min_shared)
    )
    pairs = materialize_for_join(
        overlapping_pairs(
            salted_join(memberships, article_counts, ["member"], "semi"), min_shared
        )
    )
    counts_a = article_counts.toDF("member_a", "of_a")
    counts_b = article_counts.toDF("member_b", "of_b")
    return join_lookups(pairs, member_a=counts_a, member_b=counts_b).selectExpr(
        "member_a AS name_a",
        "member_b AS name_b",
        "shared AS shared_articles",
        "shared / (of_a + of_b - shared) AS jaccard",
    )
