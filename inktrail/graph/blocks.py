"""Aggregate wide values over each node's neighbours without shuffling a value per edge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.graph.adjacency import Adjacency
from inktrail.graph.structure import Edges

# Maximum number of nodes aggregated per task: about 500 MB of state at 32 sums per node.
NODES_PER_BLOCK = 1_500_000

# More blocks increase parallelism, but each block needs its own copy of the values.
_MIN_BLOCKS = 4


class BlockedAdjacency(Adjacency):
    """An ``Adjacency`` with targets split into blocks, so source values are sent once per block.

    Hubs are not assigned to a block: each block computes a partial sum for them from its own nodes.
    """

    def __init__(self, edges: Edges, node_count: int):
        self._count = max(_MIN_BLOCKS, -(-node_count // NODES_PER_BLOCK))
        self._receiving_hubs = edges.hubs("dst")
        hub_edges, non_hub_edges = self._receiving_hubs.split(edges.rows, ["dst"])
        rows = self._placed(non_hub_edges, "dst").unionByName(
            self._placed(hub_edges, "src")
        )
        super().__init__(edges, rows=rows)

    def deliver(self, values: DataFrame) -> DataFrame:
        """Shuffle each node's ``values`` to the blocks that contain its ``targets``."""
        return self.attach(values).repartitionById(self._count, "block")

    def totals(self, messages: DataFrame, *aggregations: Column) -> DataFrame:
        """Apply ``aggregations`` to ``messages``, grouped by target ``node``."""
        exploded = messages.withColumn("node", F.explode("targets"))
        hub_rows, non_hub_rows = self._receiving_hubs.split(exploded, ["node"])
        non_hub_totals = (
            non_hub_rows.groupBy("block", "node").agg(*aggregations).drop("block")
        )
        return non_hub_totals.unionByName(hub_rows.groupBy("node").agg(*aggregations))

    def _placed(self, edges: DataFrame, endpoint_col: str) -> DataFrame:
        return edges.withColumn(
            "block", F.pmod(F.xxhash64(endpoint_col), F.lit(self._count)).cast("int")
        )
