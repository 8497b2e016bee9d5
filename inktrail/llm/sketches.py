"""Quantile sketches as table rows, which can be stored and merged by adding counts.

As in DDSketch (Masson, Rim and Lee, 2019), values fall into buckets of geometrically growing width.
Every quantile estimate is within ``RELATIVE_ERROR`` of the true value, regardless of merge order.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each group's non-negative values per ``bucket``. Zeros go in the null bucket."""
    bucket = F.ceil(F.log(value_col) / log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(F.col(value_col) >= 0).groupBy(*keys, bucket).count()


def merge(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or crawls."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total ``count`` and a quantile column for each named probability.

    A quantile is the smallest value whose cumulative fraction reaches the probability. Each window
    partition holds one sketch, which has 230 buckets per power of ten regardless of input size.
    """
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(window.orderBy(F.asc_nulls_first("bucket")))
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cdf_df = sketches_df.select(
        *keys,
        "count",
        (cumulative_count / F.sum("count").over(window)).alias("reached"),
        F.coalesce(bucket_value, F.lit(0.0)).alias("value"),
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= probability, F.col("value"))).alias(name)
        for name, probability in probabilities.items()
    )
    return cdf_df.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
