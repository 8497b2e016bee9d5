"""Salted joins and partitioning for skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
When one side is an aggregate, as in most lookups and iterations, hot keys are salted here instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, TimestampType

from inktrail.functions.names import quote_identifier, unique_column_name
from inktrail.scratch import is_large, stage

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS = 500_000

# Minimum share of all hot-key rows that a key must have. Caps the broadcast at a million keys.
_HOT_KEY_SHARE = 1e-6
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The keys to be salted, as a ``table`` of each key's xxhash64 and its number of salts."""

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def dealt(self, rows: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
        """Assign each row one of its key's salts in ``salt_col``.

        The salt is a hash of the partition ID and the row's binary, numeric, string and timestamp
        columns. Duplicate rows in different partitions can therefore get different salts, and a
        retried task assigns the same salts regardless of row order.
        """
        scalar_types = BinaryType | NumericType | StringType | TimestampType
        hash_cols = [
            quote_identifier(field.name)
            for field in rows.schema
            if isinstance(field.dataType, scalar_types)
        ]
        salt = F.pmod(F.hash(F.spark_partition_id(), *hash_cols), F.col(salt_col))
        return self._with_counts(rows, keys, salt_col).withColumn(salt_col, salt)

    def parted(
        self, rows: DataFrame, keys: Sequence[str], salt_col: str, hash_col: str
    ) -> DataFrame:
        """Like ``dealt``, but rows with the same key and ``hash_col`` value get the same salt."""
        salt = F.pmod(F.hash(hash_col), F.col(salt_col))
        return self._with_counts(rows, keys, salt_col).withColumn(salt_col, salt)

    def copied(self, rows: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row once per salt of its key, storing the salt in ``salt_col``."""
        all_salts = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        return self._with_counts(rows, keys, salt_col).withColumn(salt_col, all_salts)

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot-key rows and all remaining rows."""
        if not self:
            return rows.limit(0), rows
        salt_count_col = unique_column_name("_salts", rows)
        with_counts = self._with_counts(rows, keys, salt_count_col)
        is_hot = F.col(salt_count_col) > 1
        return with_counts.filter(is_hot).drop(salt_count_col), with_counts.filter(
            ~is_hot
        ).drop(salt_count_col)

    def _with_counts(
        self, rows: DataFrame, keys: Sequence[str], name: str
    ) -> DataFrame:
        key_hash_col = unique_column_name("_hot_key", rows)
        salt_counts = F.broadcast(self.table.toDF(key_hash_col, name))
        joined = rows.join(
            salt_counts, F.xxhash64(*keys) == F.col(key_hash_col), "left"
        )
        return joined.drop(key_hash_col).withColumn(name, F.coalesce(name, F.lit(1)))


@dataclass(frozen=True)
class SaltedPartitioning:
    """Partitioning by ``key`` that later aggregations, windows and joins on ``keys`` can reuse.

    Rows with a ``hot`` key are salted across partitions by the hash of the ``by`` column.
    """

    key: str
    by: str
    hot: HotKeys

    @property
    def keys(self) -> list[str]:
        """The partition columns, including the salt column if there are hot keys."""
        return [self.key, "_part"] if self.hot else [self.key]

    def gather(self, rows: DataFrame) -> DataFrame:
        """Salt any hot keys and repartition ``rows`` by the partition columns."""
        salted = (
            self.hot.parted(rows, [self.key], "_part", self.by) if self.hot else rows
        )
        return repartition_for_fanout(salted, *self.keys)

    def join(self, rows: DataFrame, few: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` from ``gather`` to the lookup table ``few`` without reshuffling them."""
        replicated = self.hot.copied(few, [self.key], "_part") if self.hot else few
        return rows.join(replicated, self.keys, how)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for expensive stages."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_fanout(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a fan-out, since Spark would size partitions by the smaller input."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotKeys:
    """Find the keys with more than ``HOT_KEY_ROWS`` rows.

    Counts are estimated from a sample, which can affect a join's partitioning but not its result.
    If ``weight`` is given, that column is summed instead, so a small table of totals can replace
    a large table that would be expensive to compute twice.
    """
    key_hash = F.xxhash64(*keys).alias("digest")
    if weight:
        weighted = rows.select(key_hash, F.col(weight).alias("size"))
    elif is_large(rows):
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        weighted = rows.sample(fraction, seed=0).select(
            key_hash, F.lit(1 / fraction).alias("size")
        )
    else:
        return HotKeys()
    key_counts = weighted.groupBy("digest").agg(F.sum("size").alias("size"))
    candidates = stage(
        key_counts.filter(F.col("size") > HOT_KEY_ROWS), total=F.sum("size")
    )
    if not candidates.count:
        return HotKeys()
    num_tasks = F.least(
        F.ceil(F.col("size") / HOT_KEY_ROWS), F.lit(get_parallelism(rows.sparkSession))
    )
    hot_keys = candidates.rows.filter(
        F.col("size") >= candidates.figures["total"] * _HOT_KEY_SHARE
    )
    return HotKeys(hot_keys.select("digest", (_SALTS_PER_TASK * num_tasks).cast("int")))


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Repartition by ``keys``, salting ``hot`` keys across multiple partitions."""
    if not hot:
        return repartition_for_fanout(rows, *keys)
    salt_col = unique_column_name("_salt", rows)
    return repartition_for_fanout(
        hot.dealt(rows, keys, salt_col), *keys, salt_col
    ).drop(salt_col)


def require_matching_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched key types, like int and bigint, that join but hash differently."""
    key_types = [df.select(*keys).dtypes for df in (left, right)]
    if key_types[0] != key_types[1]:
        raise TypeError(f"join keys differ in type: {key_types[0]} and {key_types[1]}")


def salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed table (``many``) to one with few rows per key (``few``).

    Hot-key rows are salted across tasks, and only their matching rows in ``few`` are replicated.
    ``hot`` is a result of ``find_hot_keys``, computed here by default. ``how`` must be inner,
    left, semi or anti, as unmatched rows of ``few`` must not be preserved.
    """
    hot = find_hot_keys(many, keys) if hot is None else hot
    if not hot:
        return many.join(few, list(keys), how)
    require_matching_key_types(many, few, keys)
    salt_col = unique_column_name("_salt", many, few)
    salted = hot.dealt(many, keys, salt_col)
    replicated = hot.copied(few, keys, salt_col)
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def join_lookups(
    many: DataFrame, how: str = "inner", **lookups: DataFrame
) -> DataFrame:
    """Apply ``salted_join`` to each lookup table, using its keyword name as the join key.

    Hot keys are always detected on ``many`` itself, so no join runs just to be sampled.
    """
    joined = many
    for key, lookup in lookups.items():
        joined = salted_join(joined, lookup, [key], how, find_hot_keys(many, [key]))
    return joined


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *totals: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task.

    The keys must not be null. ``rows`` is read more than once.
    """
    return salted_join(rows, rows.groupBy(*keys).agg(*totals), keys)
