"""An as-of join whose cost stays linear under heavy key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    tolerance: int,
) -> DataFrame:
    """Add ``value_col`` to each probe from its key's latest event in the last ``tolerance`` seconds.

    Both inputs must have ``key`` and ``time_col``, and event times must be whole seconds. The
    lookback interval ends at the probe's time and is inclusive at both ends. Ties on time resolve
    to the greatest value, and unmatched probes get null.

    Both sides are deduplicated by key and second, then split into buckets of ``tolerance`` seconds.
    Each event is replicated into the next bucket, so a window over a single bucket, of at most
    twice ``tolerance`` rows, contains every event it needs.
    """
    epoch_second = F.unix_seconds(time_col).alias("_second")
    bucket = F.floor(F.col("_second") / tolerance)
    event_rows = events.groupBy(key, epoch_second).agg(
        F.max(value_col).alias(value_col)
    )
    event_rows = event_rows.select(
        key,
        "_second",
        F.struct("_second", value_col).alias("_event"),
        F.explode(F.array(bucket, bucket + 1)).alias("_slot"),
    )
    probe_rows = probes.select(key, epoch_second).distinct().withColumn("_slot", bucket)
    is_probe = F.col("_event").isNull()
    window = Window.partitionBy(key, "_slot").orderBy("_second", is_probe)
    matches = (
        event_rows.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("_latest", F.last("_event", ignorenulls=True).over(window))
        .filter(is_probe & F.col("_latest").isNotNull())
        .select(key, "_second", "_latest")
    )
    in_tolerance = F.timestamp_seconds(F.col("_latest._second") + tolerance) >= F.col(
        time_col
    )
    joined = probes.select("*", epoch_second).join(matches, [key, "_second"], "left")
    return joined.select(
        *probes.columns,
        F.when(in_tolerance, F.col("_latest")[value_col]).alias(value_col),
    )
