"""Graph traversal: shortest distances from seeds, pointer chain resolution and reach estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.structure import Edges, Graph
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize, materialize_for_join, stage

# A search that exceeds this depth is traversing long chains, so it switches to multi-hop strides.
SINGLE_HOPS = 16

_REACH_SKETCH_BITS = 10


def distances(graph: Graph, seeds: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``seed`` for each node reachable from ``seeds``.

    ``seeds`` has a ``node`` column. Ties are broken by the smallest seed.

    Runs a breadth-first search, one level per iteration. After ``SINGLE_HOPS`` levels, the
    remaining edges are replaced by walks of length 2, 4, 8, ... so that each iteration covers that
    many levels. Doubling stops if the walks would far outnumber the original edges.
    """
    steps = Edges(graph.edges)
    max_walks = 4 * steps.count
    visited = stage(seeds.selectExpr("node", "0 AS hops", "node AS seed"))
    previous_count = 0
    depth = 0
    stride = 1
    can_double = True
    while visited.count > previous_count:
        if depth == SINGLE_HOPS:
            steps = Edges(steps.attach(visited.rows.select("node"), "dst", how="anti"))
        elif depth > SINGLE_HOPS and can_double:
            can_double = _count_two_hop_walks(steps) <= max_walks
            if can_double:
                steps, stride = _two_hop_edges(steps), stride * 2
        frontier = visited.rows.filter(f"hops > {depth - stride}")
        candidates = steps.attach(materialize_for_join(frontier)).selectExpr(
            "dst", f"hops + {stride}", "seed"
        )
        shortest = (
            visited.rows.union(candidates)
            .groupBy("node")
            .agg(F.expr("min((hops, seed)) AS best"))
        )
        previous = visited
        visited = stage(shortest.select("node", "best.*"))
        previous.discard()
        previous_count = previous.count
        depth = depth + stride
    return visited.rows


def _count_two_hop_walks(steps: Edges) -> float:
    degrees = steps.degrees("src").join(
        steps.degrees("dst").toDF("node", "arriving"), "node"
    )
    return degrees.selectExpr("sum(double(degree) * arriving)").first()[0] or 0


def _two_hop_edges(steps: Edges) -> Edges:
    next_hops = steps.rows.selectExpr("src AS node", "dst AS beyond")
    return Edges(
        steps.attach(next_hops, "dst").selectExpr("src", "beyond AS dst").distinct()
    )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each chain's final target by pointer jumping, doubling the distance per iteration.

    ``pointers`` has one row per ``node``, with its ``target`` and ``is_open``, which is true if
    the target has a pointer of its own. The result adds ``hops`` and sets ``target`` to the end of
    the chain. Rows that lead into a cycle stay open. The loop stops when an iteration resolves no
    chain, since only cycles remain at that point.
    """
    is_open = F.col("is_open")
    state = stage(
        pointers.withColumn("hops", F.lit(1).cast("bigint")), open=F.count_if(is_open)
    )
    previous_open_count = None
    while state.figures["open"] not in (0, previous_open_count):
        next_hops = state.rows.selectExpr(
            "node AS target", "struct(target, is_open, hops) AS onward"
        )
        advanced = salted_join(
            state.rows.filter(is_open), next_hops, ["target"]
        ).selectExpr(
            "node", "onward.target", "onward.is_open", "hops + onward.hops AS hops"
        )
        previous = state
        previous_open_count = state.figures["open"]
        state = stage(
            state.rows.filter(~is_open).unionByName(advanced), open=F.count_if(is_open)
        )
        previous.discard()
    return state.rows


def estimate_reach(graph: Graph, hops: int) -> DataFrame:
    """Estimate ``reach`` per ``node``: the number of nodes within ``hops`` edges, including itself.

    Each node holds a HyperLogLog sketch of half a kilobyte (3% error) and merges its successors'
    sketches once per hop, as in HyperBall (Boldi and Vigna, 2013).
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    steps = Edges(graph.edges.unionByName(graph.loops()))
    initial_sketch = F.hll_sketch_agg("dst", _REACH_SKETCH_BITS)
    sketches = steps.rows.groupBy("src").agg(initial_sketch).toDF("node", "ball")
    for _ in range(hops - 1):
        sketches = steps.from_successors(materialize(sketches)).agg(
            F.hll_union_agg("ball").alias("ball")
        )
    return sketches.select("node", F.hll_sketch_estimate("ball").alias("reach"))
