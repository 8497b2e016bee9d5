"""An undirected graph stored as cached shards that exchange compressed integer columns.

A row of a few integers takes about a dozen bytes in a shuffle. Sorting the rows and compressing
them by column, in one message per destination shard, reduces that to a fraction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from inktrail.graph.structure import Graph
from inktrail.operators.skew import find_hot_keys
from inktrail.scratch import stage

# A task holds the edges of one shard in memory.
EDGES_PER_SHARD = 2_000_000

# Small graphs use fewer shards than cores, because every superstep incurs task startup overhead.
_MIN_EDGES_PER_SHARD = 100_000
_PARCELS = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.string(),
        "width": pa.int32(),
        "length": pa.int32(),
        "data": pa.binary(),
        "figure": pa.int64(),
    }
)

Message = dict[str, Any]


def xxhash64(values: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each bigint, matching Spark SQL's ``xxhash64``."""
    prime1 = 0x9E3779B185EBCA87
    prime2 = 0xC2B2AE3D27D4EB4F
    prime3 = 0x165667B19E3779F9
    bits = values.astype(np.uint64) * np.uint64(prime2)
    bits = (bits << 31 | bits >> 33) * np.uint64(prime1) ^ np.uint64(
        0x27D4EB2F165667C5 + 42 + 8
    )
    bits = (bits << 27 | bits >> 37) * np.uint64(prime1) + np.uint64(0x85EBCA77C2B2AE63)
    bits = (bits ^ bits >> 33) * np.uint64(prime2)
    bits = (bits ^ bits >> 29) * np.uint64(prime3)
    return (bits ^ bits >> 32).view(np.int64)


def pack_messages(
    kind: str, destinations: np.ndarray, *columns: np.ndarray
) -> Iterator[Message]:
    """Delta-encode and compress ``columns`` into one message per destination shard.

    ``destinations`` holds the shard of each row. Sorted columns compress best.
    """
    order = np.argsort(destinations, kind="stable")
    shards, offsets = np.unique(destinations[order], return_index=True)
    for shard, indices in zip(
        shards.tolist(), np.split(order, offsets)[1:], strict=True
    ):
        deltas = np.diff(
            np.array([column[indices] for column in columns], np.int64), prepend=0
        )
        # ZigZag encoding puts the sign in the lowest bit, so the high bytes of small deltas form
        # runs of zeros.
        byte_planes = (deltas << 1 ^ deltas >> 63).view(np.uint8).reshape(-1, 8).T
        data = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
        yield dict(
            shard=shard, kind=kind, width=len(columns), length=len(indices), data=data
        )


def unpack_message(message: Message) -> np.ndarray:
    """Decode the columns of a message created by ``pack_messages``."""
    num_bytes = 8 * message["width"] * message["length"]
    byte_planes = np.frombuffer(
        pa.decompress(message["data"], num_bytes, "zstd"), np.uint8
    )
    zigzag = (
        byte_planes.reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .reshape(message["width"], -1)
    )
    return (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).cumsum(axis=1)


@dataclass(frozen=True)
class Shard:
    """The input to a superstep for shard ``number`` out of ``count``.

    ``parcels`` holds the incoming messages and ``lists`` holds the adjacency lists.
    """

    number: int
    count: int
    parcels: list[Message]
    lists: pa.Table | None = None

    def homes(self, ids: np.ndarray) -> np.ndarray:
        """Return the shard that each id hashes to."""
        return xxhash64(ids) % self.count

    def received(self, kind: str, width: int) -> np.ndarray:
        """Decode all incoming messages of ``kind`` and concatenate their ``width`` columns."""
        chunks = [
            unpack_message(message)
            for message in self.parcels
            if message["kind"] == kind
        ]
        return np.hstack([np.empty((width, 0), np.int64), *chunks])

    def column(self, name: str) -> np.ndarray:
        """Return the named column, with one value per adjacency list."""
        return self.lists[name].to_numpy()

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the adjacency list index and the target node of each edge."""
        targets = self.lists["targets"].combine_chunks()
        return pc.list_parent_indices(targets).to_numpy(), targets.flatten().to_numpy()


Superstep = Callable[[Shard], Iterable[Message]]


class ShardedAdjacency:
    """Adjacency lists (``src``, ``is_hub``, ``targets``), cached within a ``with`` block.

    Edges are hash-partitioned by source, except for a hub's, which are partitioned by target.
    Node ids are integers. A lost shard is recomputed from the staged edge files.
    """

    def __init__(self, graph: Graph):
        self._edges = stage(
            graph.edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst")
        )
        undirected = self._edges.rows.selectExpr(
            "stack(2, src, dst, dst, src) AS (src, dst)"
        )
        cores = undirected.sparkSession.sparkContext.defaultParallelism
        max_edges = 2 * self._edges.count
        self._count = max(
            2,
            min(cores, max_edges // _MIN_EDGES_PER_SHARD),
            -(-max_edges // EDGES_PER_SHARD),
        )
        self.hubs = find_hot_keys(undirected, ["src"])
        hub_edges, non_hub_edges = self.hubs.split(undirected, ["src"])
        sharded = self._placed(non_hub_edges, False).unionByName(
            self._placed(hub_edges, True)
        )
        grouped = sharded.repartitionById(self._count, "shard").groupBy(
            "shard", "src", "is_hub"
        )
        adjacency = grouped.agg(
            F.array_distinct(F.collect_list("dst")).alias("targets")
        )
        self._lists = adjacency.sortWithinPartitions("shard")

    def __enter__(self) -> Self:
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self.edge_count = (
            self._lists.persist().agg(F.sum(F.size("targets"))).first()[0] or 0
        )
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._lists.unpersist()
        self._edges.discard()

    def start(self, superstep: Superstep) -> DataFrame:
        """Run ``superstep`` on each shard's adjacency lists and return the initial messages."""
        num_shards = self._count

        def process_shard(key: tuple[pa.Scalar, ...], adjacency: pa.Table) -> pa.Table:
            return _table(superstep(Shard(key[0].as_py(), num_shards, [], adjacency)))

        return self._lists.groupBy("shard").applyInArrow(
            process_shard, from_arrow_schema(_PARCELS)
        )

    def deliver(self, messages: DataFrame, superstep: Superstep) -> DataFrame:
        """Shuffle ``messages`` to their shards, run ``superstep`` and return the new messages."""
        num_shards = self._count

        def process_shard(key: tuple[pa.Scalar, ...], incoming: pa.Table) -> pa.Table:
            return _table(
                superstep(Shard(key[0].as_py(), num_shards, incoming.to_pylist()))
            )

        return self._grouped(messages).applyInArrow(
            process_shard, from_arrow_schema(_PARCELS)
        )

    def deliver_to_edges(
        self, messages: DataFrame, superstep: Superstep, **columns: Column
    ) -> DataFrame:
        """Like ``deliver``, but also pass in the shard's adjacency lists with extra ``columns``.

        The edges are not shuffled.
        """
        num_shards = self._count

        def process_shard(
            key: tuple[pa.Scalar, ...], adjacency: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            return _table(
                superstep(
                    Shard(key[0].as_py(), num_shards, incoming.to_pylist(), adjacency)
                )
            )

        # Re-alias the columns to avoid ambiguous references: the messages share this lineage.
        adjacency = (
            self._lists.toDF(*self._lists.columns).withColumns(columns).groupBy("shard")
        )
        return adjacency.cogroup(self._grouped(messages)).applyInArrow(
            process_shard, from_arrow_schema(_PARCELS)
        )

    def _grouped(self, messages: DataFrame) -> GroupedData:
        return messages.repartitionById(self._count, "shard").groupBy("shard")

    def _placed(self, edges: DataFrame, is_hub: bool) -> DataFrame:
        shard = F.pmod(F.xxhash64("dst" if is_hub else "src"), F.lit(self._count)).cast(
            "int"
        )
        return edges.withColumns({"shard": shard, "is_hub": F.lit(is_hub)})


def _table(messages: Iterable[Message]) -> pa.Table:
    return pa.Table.from_pylist(list(messages), _PARCELS)
