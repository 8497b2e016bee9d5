"""Cached, pre-partitioned adjacency lists that let iterative algorithms avoid reshuffling edges."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.structure import Edges

# Small graphs use less than the default parallelism, since each iteration pays task startup costs.
_MIN_EDGES_PER_TASK = 100_000
# Once every core has a task, tasks grow to this size: fewer, larger shuffle blocks compress better.
_TARGET_EDGES_PER_TASK = 4_000_000


class Adjacency:
    """Per-source ``targets`` arrays, partitioned once and cached within a ``with`` block.

    Hubs are salted into several arrays across partitions. Lost partitions are recomputed from the
    edge files. ``rows`` can override the edge rows; any extra columns become grouping keys.
    """

    def __init__(
        self,
        edges: Edges,
        keys: Sequence[str] = ("src",),
        rows: DataFrame | None = None,
    ):
        rows = edges.rows if rows is None else rows
        self.hubs = edges.hubs(*keys)
        self.tasks = _num_partitions(edges)
        self.edge_count = edges.count
        self._keys = list(keys)
        self._homes = [*keys, "salt"] if self.hubs else self._keys
        salted = self.hubs.dealt(rows, keys, "salt") if self.hubs else rows
        grouped = salted.repartition(self.tasks, *self._homes).groupBy(
            *salted.drop("dst").columns
        )
        adjacency_lists = grouped.agg(F.collect_list("dst").alias("targets"))
        self._lists = adjacency_lists.sortWithinPartitions(*self._homes)

    def __enter__(self) -> Self:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self._lists.persist().count()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._lists.unpersist()

    def attach(self, values: DataFrame) -> DataFrame:
        """Join ``values`` to ``targets`` without shuffling edges. Renames ``node`` to ``src``."""
        values = values.withColumnRenamed("node", "src")
        replicated = (
            self.hubs.copied(values, self._keys, "salt") if self.hubs else values
        )
        return self._lists.join(replicated.hint("merge"), self._homes).drop("salt")

    def degrees(self) -> DataFrame:
        """Return ``node``, any other key columns, and ``degree`` for each source."""
        out_degrees = self._lists.groupBy(*self._keys).agg(
            F.sum(F.size("targets")).alias("degree")
        )
        return out_degrees.withColumnRenamed("src", "node")


def _num_partitions(edges: Edges) -> int:
    spark = edges.rows.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, edges.count // _MIN_EDGES_PER_TASK
    )
    return max(2, parallelism, edges.count // _TARGET_EDGES_PER_TASK)
