"""Per-page revision history analyses. Most need no shuffle, as each page is a single row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.contributors import (
    CONTRIBUTOR_FIELDS,
    contributor_columns,
    ranking_order,
)
from inktrail.functions.times import utc_instant, utc_year
from inktrail.operators.ranking import top_per_group
from inktrail.operators.revisions import (
    explode_timestamped_revisions,
    revision_count,
    explode_revisions,
)


def flatten_revisions(pages: DataFrame) -> DataFrame:
    """Return one typed row per revision, with its size change and without sentinel values."""
    base_cols = ("p_id", "position", "p_namespace", "r_id", "parent_id", "edited_at")
    return explode_revisions(
        pages, *base_cols, *CONTRIBUTOR_FIELDS, "size", "size_change"
    )


def page_contributor_counts(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of revisions per page and contributor."""
    return (
        explode_revisions(pages, "p_id", *CONTRIBUTOR_FIELDS)
        .groupBy("p_id", *CONTRIBUTOR_FIELDS)
        .count()
    )


def page_summaries(pages: DataFrame) -> DataFrame:
    """Summarize each page's activity, contributor count, creator, lifetime and last known size."""
    contributors = F.col("p_revisions.r_contributor")
    creator = F.get(contributors, 0)
    # Serialize to JSON because array_distinct hashes strings but compares structs pairwise.
    contributor_count = F.size(
        F.array_distinct(
            F.transform(contributors, lambda contributor: F.to_json(contributor))
        )
    )
    anonymous_count = F.size(F.array_compact(contributors["r_contributor_ip"]))
    valid_sizes = F.filter("p_revisions.r_text.r_text_bytes", lambda size: size >= 0)
    return pages.withColumn(
        "times", F.transform("p_revisions.r_timestamp", utc_instant)
    ).select(
        "p_id",
        "p_title",
        F.size(contributors).cast("bigint").alias("revisions"),
        contributor_count.cast("bigint").alias("contributors"),
        anonymous_count.cast("bigint").alias("anonymous_revisions"),
        F.coalesce(creator["r_username"], creator["r_contributor_ip"]).alias("creator"),
        F.array_min("times").alias("first_edit"),
        F.array_max("times").alias("last_edit"),
        F.try_element_at(valid_sizes, F.lit(-1)).alias("size"),
    )


def page_top_contributors(pages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each page's ``top_n`` contributors, with their ``share`` of its revisions."""
    group_cols = ("p_id", "total", *CONTRIBUTOR_FIELDS)
    # Repartition by page so the aggregation and the ranking share one shuffle.
    by_page = pages.withColumn("total", revision_count()).repartition("p_id")
    counts = explode_revisions(by_page, *group_cols).groupBy(*group_cols).count()
    shares = counts.withColumn("share", F.col("count") / F.col("total")).drop("total")
    return top_per_group(shares, ["p_id"], ranking_order(), top_n)


def year_end_snapshots(pages: DataFrame, last_year: int) -> DataFrame:
    """Return each page's year-end revision and size, from its first year through ``last_year``.

    Revisions are aggregated to one row per page and year before the window, then forward-filled
    across years with no edits.
    """
    revisions = explode_timestamped_revisions(pages, "p_id", "position", "r_id", "size")
    yearly = revisions.groupBy("p_id", utc_year("edited_at").alias("active")).agg(
        F.max(F.struct("edited_at", "position", "r_id", "size")).alias("latest"),
        F.count("*").alias("revisions"),
    )
    window = Window.partitionBy("p_id").orderBy("active")
    year_ranges = yearly.withColumns(
        {
            "until": F.least(F.lead("active").over(window) - 1, F.lit(last_year)),
            "revisions_so_far": F.sum("revisions").over(window),
        }
    )
    year = F.explode(F.sequence("active", "until")).alias("year")
    year_ranges = year_ranges.filter("active <= until")
    return year_ranges.select(
        "p_id", year, "latest.r_id", "latest.size", "revisions_so_far"
    )


def chain_breaks(pages: DataFrame) -> DataFrame:
    """Find revisions whose parent is not the preceding revision.

    ``kind`` is ``no_parent``, ``fork`` if the parent is elsewhere in the page's history, or
    ``missing``. Only the breaks and the missing parents are shuffled.
    """
    columns = (
        "p_id",
        "position",
        "r_id",
        "previous_r_id",
        "stored_parent",
        "parent_id",
    )
    breaks = explode_revisions(pages, *columns)
    breaks = breaks.filter("position > 1 AND NOT stored_parent <=> previous_r_id")
    missing_id = F.explode(
        F.array_except("p_revisions.r_parent_id", "p_revisions.r_id")
    )
    missing_parents = pages.select(
        "p_id", missing_id.alias("sought"), F.lit(True).alias("is_missing")
    )
    # Use the position as the join key for parentless revisions to avoid skew on null keys.
    breaks = breaks.withColumn("sought", F.coalesce("parent_id", "position"))
    kind = (
        F.when(F.col("parent_id").isNull(), "no_parent")
        .when(F.col("is_missing"), "missing")
        .otherwise("fork")
    )
    expected_parent = F.col("previous_r_id").alias("expected_parent")
    joined = breaks.join(missing_parents, ["p_id", "sought"], "left")
    return joined.select(
        "p_id", "position", "r_id", expected_parent, kind.alias("kind")
    )


def identity_reverts(pages: DataFrame) -> DataFrame:
    """Find revisions that restore an earlier text, with the number of revisions ``undone``.

    Sorting a page's revision array by SHA-1 and position puts each revision directly after the
    most recent earlier one with the same text, so no shuffle is needed.
    """
    revision_arrays = pages.selectExpr(
        "p_id",
        "p_revisions.r_sha1 AS sha1",
        "sequence(1, size(p_revisions.r_id)) AS position",
        "p_revisions.r_id AS r_id",
        "p_revisions.r_contributor AS contributor",
    ).filter("size(r_id) > 2")
    sorted_by_hash = F.sort_array(
        F.arrays_zip("sha1", "position", "r_id", "contributor")
    )
    shifted = revision_arrays.select(
        "p_id", sorted_by_hash.alias("restored")
    ).selectExpr("*", "slice(restored, 2, size(restored)) AS revert")
    pairs = shifted.select("p_id", F.inline(F.arrays_zip("restored", "revert")))
    reverted_count = F.col("revert.position") - F.col("restored.position") - 1
    return pairs.filter(
        (F.col("revert.sha1") == F.col("restored.sha1")) & (reverted_count > 0)
    ).select(
        "p_id",
        "revert.position",
        "revert.r_id",
        F.col("restored.r_id").alias("restored_r_id"),
        reverted_count.cast("bigint").alias("undone"),
        *contributor_columns(F.col("revert.contributor")),
    )


def reverts_and_reverted_revisions(pages: DataFrame) -> DataFrame:
    """Return ``p_id`` and ``position`` of every revert and every reverted revision.

    Reverted ranges may be nested. Each revert emits only positions after the previous revert, so
    the result has no duplicates.
    """
    desc_window = Window.partitionBy("p_id").orderBy(F.desc("position"))
    earliest_reverted = F.min(F.col("position") - F.col("undone")).over(desc_window)
    start = F.greatest(earliest_reverted, F.lead("position").over(desc_window) + 1)
    reverts = identity_reverts(pages).withColumn("start", start.cast("int"))
    return reverts.selectExpr("p_id", "explode(sequence(start, position)) AS position")


def edit_wars(pages: DataFrame) -> DataFrame:
    """Find pairs of accounts that have directly reverted each other on the same page."""
    columns = (
        "p_id",
        "name",
        "previous_name",
        "sha1",
        "previous_sha1",
        "second_previous_sha1",
    )
    direct_reverts = explode_revisions(pages, *columns).filter(
        "sha1 = second_previous_sha1 AND NOT sha1 <=> previous_sha1 AND name <> previous_name"
    )
    pairs = direct_reverts.groupBy(
        "p_id",
        F.least("name", "previous_name").alias("name_a"),
        F.greatest("name", "previous_name").alias("name_b"),
    )
    return pairs.agg(
        F.expr("count_if(name < previous_name) AS a_undoes"),
        F.expr("count_if(name > previous_name) AS b_undoes"),
    ).filter("a_undoes > 0 AND b_undoes > 0")
