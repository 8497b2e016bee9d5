"""Idempotent streaming sinks whose per-batch cost doesn't grow with the table size."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.functions.literals import typed_literal
from inktrail.functions.times import utc_date
from inktrail.sources.table import (
    PARTITION_COLUMN,
    Table,
    TableVersion,
    stored_partition,
)

# Replaced files are retained for this many commits, so that in-flight reads can finish.
KEPT_VERSIONS = 100
# Number of batches whose small files are compacted together.
BATCHES_PER_MERGE = 16

_BATCH, _WITHDRAWN = "batch_id", "is_withdrawn"
# Suffix of the partition that holds a day's compacted files.
_MERGED = "-merged"


class _StreamTable(Table):
    """A table that vacuums replaced files after a retention period, but only those it wrote."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._last_needed: dict[str, int] = {}

    def version(self, number: int) -> TableVersion:
        """Return a committed version. Before its first batch the table is empty, not missing."""
        return (
            super().version(number)
            if number
            else TableVersion(schema=self.schema.jsonValue())
        )

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch and record its ID, unless it is the last committed batch."""
        base = self.writable()
        if base.notes.get(_BATCH) != batch_id:
            self.append(rows, notes={_BATCH: batch_id}, base=base)

    def _new_folder(self) -> str:
        folder = super()._new_folder()
        self._files.claim(f"{self.path}/{folder}")
        self._last_needed[folder] = self.current().number
        return folder

    def _commit(self, base: TableVersion, snapshot: TableVersion) -> TableVersion:
        version = super()._commit(base, snapshot)
        referenced = version.writes()
        for folder, number in list(self._last_needed.items()):
            if folder in referenced:
                self._last_needed[folder] = version.number
            elif number < version.number - KEPT_VERSIONS:
                self._files.remove_own(f"{self.path}/{folder}")
                del self._last_needed[folder]
        return version


class DailyTable:
    """A table partitioned by the UTC date of ``instant``. A batch reads only the relevant days.

    Batches are appended. Each day's small files are compacted periodically, and compacted files are
    never compacted again, so no row is rewritten more than once.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, instant: Column | str
    ):
        self._table = _StreamTable(spark, path, schema)
        self._day = F.coalesce(utc_date(instant).cast("string"), F.lit("none"))

    def days(self) -> list[str]:
        """Return the dates that have rows, formatted like ``2020-02-01``."""
        return sorted(
            {name.removesuffix(_MERGED) for name in self._table.current().folders}
        )

    def days_spanned(
        self, rows: DataFrame, start: Column | str, end: Column | str
    ) -> set[str]:
        """Return the stored ``days`` that overlap any row's ``start`` to ``end`` interval."""
        if not (stored_days := self.days()):
            return set()
        ranges = rows.select(
            utc_date(start).alias("first"), utc_date(end).alias("last")
        ).distinct()
        days = ranges.withColumn(
            "day", F.explode(typed_literal(stored_days, "array<string>"))
        )
        overlapping = days.filter(
            "try_cast(day AS date) BETWEEN first AND last"
        ).select("day")
        return {row.day for row in overlapping.distinct().collect()}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the rows for the given days (default: all)."""
        return self._table.read(
            None if days is None else [*days, *(day + _MERGED for day in days)]
        )

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is the last committed batch."""
        self._table.append_batch(self._filed(rows, self._day), batch_id)
        self._merge_small_files()

    def insert_new(self, rows: DataFrame, key: str) -> None:
        """Append rows with new keys. Duplicates share a date, so only those days are scanned."""
        base = self._table.writable()
        new_rows = rows.distinct()
        if stored_days := self.days():
            days = (
                rows.filter(self._day.isin(stored_days))
                .select(self._day)
                .distinct()
                .collect()
            )
            new_rows = new_rows.join(self.read([day for (day,) in days]), key, "anti")
        self._table.append(self._filed(new_rows, self._day), base=base)
        self._merge_small_files()

    def _merge_small_files(self) -> None:
        partitions_to_compact = [
            name
            for name, folders in self._table.current().folders.items()
            if len(folders) > BATCHES_PER_MERGE and not name.endswith(_MERGED)
        ]
        if partitions_to_compact:
            target_partition = F.concat(stored_partition(), F.lit(_MERGED))
            self._table.rewrite(
                lambda df: self._filed(df, target_partition), partitions_to_compact
            )

    @staticmethod
    def _filed(rows: DataFrame, partition: Column) -> DataFrame:
        return rows.withColumn(PARTITION_COLUMN, partition).hint(
            "rebalance", PARTITION_COLUMN
        )


class DailyUpsertTable(DailyTable):
    """A date-partitioned table with one row per key, where a key's date never changes.

    A batch appends only its changed rows, plus tombstones for deleted rows. ``read`` returns the
    latest record for each key unless it is a tombstone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        instant: str,
        keys: Sequence[str],
    ):
        super().__init__(
            spark, path, f"{schema}, {_BATCH} bigint, {_WITHDRAWN} boolean", instant
        )
        self._keys = keys

    def revise(
        self, rows: DataFrame, batch_id: int, deletes: DataFrame | None = None
    ) -> None:
        """Delete the rows in ``deletes``, then upsert ``rows``, in a single commit."""
        changes = rows.withColumn(_WITHDRAWN, F.lit(False))
        if deletes is not None:
            changes = changes.unionByName(deletes.withColumn(_WITHDRAWN, F.lit(True)))
        self.append_batch(
            changes.withColumn(_BATCH, F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        df = super().read(days)
        if self._table.current().number > 1:
            latest = F.max_by(
                F.struct(*df.columns), F.struct(_BATCH, ~F.col(_WITHDRAWN))
            )
            df = df.groupBy(*self._keys).agg(latest.alias("row")).select("row.*")
        return df.filter(~F.col(_WITHDRAWN)).drop(_BATCH, _WITHDRAWN)


def _latest(value: str) -> Column:
    return F.max_by(value, _BATCH)


class KeyedTable:
    """A merge-on-read table with one row per key, where a batch may update a key of any age.

    Copy-on-write would rewrite the whole table in every batch. Instead, a batch writes only its own
    rows and ``read`` merges the rows for each key, keeping the latest unless another aggregate is
    passed as ``merge``. Batches are also merged on disk by tiered compaction, so a row is rewritten
    only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[str], Column] = _latest,
    ):
        self._table = _StreamTable(spark, path, f"{schema}, {_BATCH} bigint")
        self._keys = keys
        value_cols = [
            name for name in self._table.schema.names if name not in (*keys, _BATCH)
        ]
        self._merges = [
            *(merge(name).alias(name) for name in value_cols),
            F.max(_BATCH).alias(_BATCH),
        ]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table. Keys must be unique within the batch."""
        batch = rows.withColumn(_BATCH, F.lit(batch_id).cast("bigint"))
        self._table.append_batch(
            batch.withColumn(PARTITION_COLUMN, F.lit("0")), batch_id
        )
        tier, base = 0, self._table.current()
        while len(base.folders.get(str(tier), ())) >= BATCHES_PER_MERGE:
            compacted = self._merged(self._table.read([str(tier)], base))
            promoted = compacted.withColumn(PARTITION_COLUMN, F.lit(str(tier + 1)))
            tier, base = tier + 1, self._table.replace(promoted, [str(tier)], base=base)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self._table.current()
        df = self._table.read(version=version)
        return (self._merged(df) if len(version.writes()) > 1 else df).drop(_BATCH)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(*self._merges)
