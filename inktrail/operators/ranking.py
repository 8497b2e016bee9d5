"""Ranking and top-N operators that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.literals import typed_literal
from inktrail.scratch import materialize

SortOrder = Sequence[Column | str]


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a ``rank``. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank"), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with the keys, ``rank``, then the other columns.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles at most
    ``limit`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_columns = [column for column in df.columns if column not in keys]
    return df.select(*keys, rank.alias("rank"), *other_columns).filter(
        F.col("rank") <= limit
    )


def with_row_number(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Prepend a 1-based global row number, in the given order, as bigint column ``output_col``.

    Rows are numbered within each range partition of a parallel sort. One row per partition is
    collected to compute the global offsets.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    # Materialize so that the generated ids stay stable across task retries.
    sorted_df = materialize(sorted_df)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_number - first_serial
        next_number += row_count
    row_number = (
        F.col("_serial") + typed_literal(offsets, "array<bigint>")[F.col("_range")]
    )
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_competition_rank(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: 1 plus the number of rows with a greater count; null for a count of 0.

    Ranks are computed over the distinct values of ``count_col``. Counts that sum to N have fewer
    than sqrt(2N) distinct positive values (1.4 million for a trillion revisions), which bounds the
    window and the broadcast. ``df`` is read twice.
    """
    window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("_holders").over(window), F.lit(0)) + 1
    histogram = (
        df.filter(F.col(count_col) > 0)
        .groupBy(count_col)
        .agg(F.count("*").alias("_holders"))
    )
    ranks = histogram.select(count_col, rank.cast("int").alias(output_col))
    return df.join(F.broadcast(ranks), count_col, "left").select(
        *df.columns, output_col
    )
