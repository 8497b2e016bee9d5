"""Graphs as node and edge DataFrames, materialized once for reuse by iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from inktrail.operators.skew import (
    HotKeys,
    repartition_with_salt,
    find_hot_keys,
    salted_join,
    repartition_for_fanout,
    with_group_aggregates,
)
from inktrail.scratch import is_large, materialize, stage


class Edges:
    """A staged edge table (``src``, ``dst``) that detects hot keys and salts joins on them."""

    def __init__(self, rows: DataFrame):
        self._staged = stage(rows)
        self._hubs: dict[tuple[str, ...], HotKeys] = {}
        self.rows = self._staged.rows
        self.count = self._staged.count

    def attach(
        self,
        values: DataFrame,
        endpoint: str = "src",
        edges: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join per-node ``values`` (keyed by ``node``) to one endpoint of each edge.

        Pass ``edges`` to use it in place of the staged edges, such as when the other endpoint is
        already joined. Any other column shared by the staged edges and ``values`` becomes part of
        the join key.
        """
        values = values.withColumnRenamed("node", endpoint)
        join_keys = tuple(name for name in self.rows.columns if name in values.columns)
        return salted_join(
            self.rows if edges is None else edges,
            values,
            join_keys,
            how,
            self.hubs(*join_keys),
        )

    @contextmanager
    def kept_by_source(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a reusable ``attach`` function that joins on ``src`` without reshuffling the edges.

        Large edge tables are partitioned by the join key and cached. Lost partitions are recomputed
        from the staged files.
        """
        if not is_large(self.rows):
            yield self.attach
            return
        hot_keys = self.hubs("src")
        join_keys = ["src", "salt"] if hot_keys else ["src"]
        salted = hot_keys.dealt(self.rows, ["src"], "salt") if hot_keys else self.rows
        cached = (
            repartition_for_fanout(salted, *join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )

        def attach(values: DataFrame) -> DataFrame:
            values = values.withColumnRenamed("node", "src")
            return cached.join(
                hot_keys.copied(values, ["src"], "salt") if hot_keys else values,
                join_keys,
            )

        try:
            yield attach
        finally:
            cached.unpersist()

    def hubs(self, *keys: str) -> HotKeys:
        """Return the hot keys for the given edge columns, caching the result."""
        if keys not in self._hubs:
            self._hubs[keys] = find_hot_keys(self.rows, keys)
        return self._hubs[keys]

    def from_successors(self, values: DataFrame) -> GroupedData:
        """Join ``values`` to each edge's destination and group the result by source ``node``.

        The narrow edge rows are repartitioned by source first. As long as ``values`` is small
        enough to broadcast, this avoids shuffling a wide value for every edge.
        """
        by_source = repartition_with_salt(self.rows, ["src"], self.hubs("src"))
        return self.attach(values, "dst", by_source).groupBy(F.col("src").alias("node"))

    def label_ends(self, labels: DataFrame) -> DataFrame:
        """Add ``src_label`` and ``dst_label``, keeping edges with both endpoints in ``labels``."""
        with_src_label = self.attach(labels.selectExpr("node", "label AS src_label"))
        return self.attach(
            labels.selectExpr("node", "label AS dst_label"), "dst", with_src_label
        )

    def degrees(self, endpoint: str = "src") -> DataFrame:
        """Return ``node`` and ``degree`` for each node that appears in the ``endpoint`` column."""
        return self.rows.groupBy(F.col(endpoint).alias("node")).agg(
            F.count("*").alias("degree")
        )

    def discard(self) -> None:
        """Release the storage used by the staged edges."""
        self._staged.discard()


@dataclass(frozen=True)
class Graph:
    """Distinct ``nodes`` (``node``) and distinct ``edges`` (``src``, ``dst``), no self-loops."""

    nodes: DataFrame
    edges: DataFrame

    def undirected(self) -> DataFrame:
        """Return the edges in both directions, deduplicated."""
        return self.edges.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        ).distinct()

    def loops(self) -> DataFrame:
        """Return a self-loop for every node."""
        return self.nodes.selectExpr("node AS src", "node AS dst")


def fill_missing_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for all nodes, defaulting missing labels to the node id."""
    return nodes.join(labels, "node", "left").selectExpr(
        "node", "coalesce(label, node) AS label"
    )


def add_group_stats(labels: DataFrame, *aggregates: Column) -> DataFrame:
    """Add per-label stats to each node: minimum node (``first``), ``size`` and ``aggregates``."""
    min_node = F.min("node").alias("first")
    size = F.count("*").alias("size")
    return with_group_aggregates(
        materialize(labels), ["label"], min_node, size, *aggregates
    )
