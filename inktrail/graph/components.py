"""Connected and strongly connected components in few iterations, even on high-diameter graphs."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.graph.adjacency import Adjacency
from inktrail.graph.structure import Edges, Graph, fill_missing_labels, add_group_stats
from inktrail.operators.skew import salted_join, join_lookups
from inktrail.scratch import materialize, stage

# Reusing a hash seed lets a hub pass its minimum neighbour label on to all its other neighbours in
# the next iteration. Periodic reseeding breaks up paths whose hashes happen to be sorted.
_PASSES_PER_HASH = 3
# Labels that haven't converged after this many iterations are propagating along long paths.
_PLAIN_PASSES = 8
# Switch from the pivot search to the general algorithm after this many iterations, or once an
# iteration grows the visited set by less than this fraction.
_CORE_PASSES, _CORE_GROWTH = 16, 0.01


def connected_components(graph: Graph) -> DataFrame:
    """Return each ``node`` with its component's ``first`` node and ``size``, ignoring direction.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the
    neighbour with the lowest hash, which shrinks the graph by a constant factor per iteration.
    """
    edges = Edges(graph.edges)
    contractions: list[DataFrame] = []
    while edges.count:
        seed = len(contractions) // _PASSES_PER_HASH
        candidates = edges.rows.selectExpr(
            f"IF(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS label",
            "stack(2, src, dst) AS node",
        )
        min_hash_label = F.expr(f"min_by(label, xxhash64({seed}, label))")
        contractions.append(
            materialize(candidates.groupBy("node").agg(min_hash_label.alias("label")))
        )
        contracted = (
            edges.label_ends(contractions[-1])
            .filter("src_label <> dst_label")
            .selectExpr(
                "least(src_label, dst_label) src", "greatest(src_label, dst_label) dst"
            )
        )
        previous_edges = edges
        edges = Edges(contracted.distinct())
        previous_edges.discard()
    empty_labels = graph.nodes.selectExpr("node", "node AS label").limit(0)
    labels = fill_missing_labels(
        graph.nodes, reduce(_compose_labels, reversed(contractions), empty_labels)
    )
    return add_group_stats(labels).select("node", "first", "size")


def _compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the labels of an earlier contraction through all later contractions."""
    joined = salted_join(earlier, later.toDF("label", "last"), ["label"], "left")
    return joined.selectExpr("node", "coalesce(last, label) AS label")


def strong_components(graph: Graph) -> DataFrame:
    """Return each ``node`` with its strong component's ``first`` node, ``size`` and ``is_closed``.

    Nodes on short cycles through a high-degree pivot (most nodes in a link graph) are first
    contracted into it (Slota, Rajamanickam and Madduri, 2014). Label propagation then finds each
    remaining node's minimum-hash ancestor and descendant. If they match, that node is the component
    label. Nodes that differ on either can't share a component, so the edges between them are
    dropped and the search repeats on the remaining graph.
    """
    input_edges = Edges(graph.edges)
    pivot_labels = materialize(
        fill_missing_labels(graph.nodes, _find_pivot_component(input_edges))
    )
    cross_edges = input_edges.label_ends(pivot_labels).filter("src_label <> dst_label")
    contracted_edges = Edges(
        cross_edges.selectExpr("src_label AS src", "dst_label AS dst").distinct()
    )
    input_edges.discard()
    # xxhash64 is a bijection on 64-bit integers, so hashes are unique, randomly ordered node ids.
    hashed_edges = contracted_edges.rows.selectExpr(
        "xxhash64(src) AS src", "xxhash64(dst) AS dst"
    )
    edges = Edges(_trim_sources_and_sinks(hashed_edges))
    resolved = graph.nodes.selectExpr("node", "node AS label").limit(0)
    while edges.count:
        min_labels = _propagate_min_labels(edges)
        newly_resolved = min_labels.filter("label.ancestor = label.descendant")
        resolved = resolved.unionByName(
            newly_resolved.selectExpr("node", "label.ancestor AS label")
        )
        unresolved_edges = edges.label_ends(
            min_labels.filter("label.ancestor <> label.descendant")
        )
        remaining = Edges(
            unresolved_edges.filter("src_label = dst_label").select("src", "dst")
        )
        edges.discard()
        edges = (
            Edges(_trim_sources_and_sinks(remaining.rows))
            if remaining.count
            else remaining
        )

    labels = materialize(
        _compose_labels(resolved, pivot_labels.withColumn("label", F.xxhash64("label")))
    )
    exits = contracted_edges.label_ends(labels).filter("src_label <> dst_label")
    exits = exits.selectExpr("src AS node", "true AS is_exit").distinct()
    is_closed = (F.count("is_exit") == 0).alias("is_closed")
    components = add_group_stats(labels.join(exits, "node", "left"), is_closed)
    return components.select("node", "first", "size", "is_closed")


def _find_pivot_component(edges: Edges) -> DataFrame:
    """Return each ``node`` on a short cycle through the pivot, with the pivot as its ``label``.

    The pivot maximizes in-degree * out-degree. The breadth-first search expands only newly visited
    nodes, so each edge is traversed at most once in each direction.
    """
    bidirectional_edges = Edges(_add_reverse_edges(edges.rows))
    with Adjacency(bidirectional_edges, ["down", "src"]) as adjacency:
        degree_product = F.expr(
            "IF(count(*) = 2, double(min(degree)) * max(degree), 0) AS paths"
        )
        ranked_nodes = (
            adjacency.degrees()
            .groupBy("node")
            .agg(degree_product)
            .orderBy(F.desc("paths"), "node")
        )
        pivot = ranked_nodes.limit(1).selectExpr(
            "stack(2, true, false) down", "node", "node AS label"
        )
        visited = frontier = materialize(pivot)
        visited_counts = [1, 1]
        for _ in range(_CORE_PASSES):
            reached = adjacency.attach(frontier).selectExpr(
                "down", "explode(targets)", "label", "true"
            )
            visits = (
                visited.withColumn("is_new", F.lit(False))
                .union(reached)
                .groupBy(*visited.columns)
            )
            new_nodes = (
                visits.agg(F.every("is_new").alias("is_new"))
                .filter("is_new")
                .drop("is_new")
            )
            staged = stage(
                new_nodes, down=F.count_if("down"), up=F.count_if(~F.col("down"))
            )
            frontier, visited = staged.rows, visited.union(staged.rows)
            new_counts = [staged.figures["down"], staged.figures["up"]]
            if all(
                added < total * _CORE_GROWTH
                for added, total in zip(new_counts, visited_counts)
            ):
                break
            visited_counts = [
                total + added for added, total in zip(new_counts, visited_counts)
            ]
    bidirectional_edges.discard()
    return visited.groupBy("node", "label").count().filter("count = 2").drop("count")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or out-degree, which can't be on a cycle."""
    with_incoming = edges.selectExpr("dst AS src")
    with_outgoing = edges.selectExpr("src AS dst")
    return join_lookups(
        edges, "semi", src=with_incoming.distinct(), dst=with_outgoing.distinct()
    )


def _propagate_min_labels(edges: Edges) -> DataFrame:
    """Return each ``node`` with a ``label`` struct of its minimum ``ancestor`` and ``descendant``.

    Each iteration propagates labels both forward (``down``) and backward. After ``_PLAIN_PASSES``
    it also adds shortcut edges, so long paths converge in a logarithmic number of iterations.
    """
    bidirectional_edges = Edges(_add_reverse_edges(edges.rows))
    shortcuts = bidirectional_edges.rows.limit(0)
    labels = bidirectional_edges.rows.selectExpr(
        "down", "stack(2, src, dst) AS node"
    ).distinct()
    labels = labels.selectExpr("*", "node AS label", "bigint(NULL) AS before")
    state = None
    with Adjacency(bidirectional_edges, ["down", "src"]) as adjacency:
        for iteration in count(1):
            changed = labels.filter("NOT label <=> before").drop("before")
            candidates = adjacency.attach(changed).selectExpr(
                "down", "explode(targets) AS node", "label"
            )
            if iteration > _PLAIN_PASSES:
                shortcuts = materialize(
                    shortcuts.union(
                        _add_reverse_edges(_shortcut_edges(labels))
                    ).distinct()
                )
                sources = labels.withColumnRenamed("node", "src")
                shortcut_labels = salted_join(shortcuts, sources, ["down", "src"])
                candidates = candidates.union(
                    shortcut_labels.select("down", "dst", "label")
                )
            if state:
                # Pointer jumping: a node also receives the label of the node its label points to.
                jump_labels = salted_join(
                    labels, changed.toDF("down", "label", "beyond"), ["down", "label"]
                )
                candidates = candidates.union(
                    jump_labels.select("down", "node", "beyond")
                )
            current = labels.withColumn("before", F.col("label"))
            merged = current.unionByName(candidates, allowMissingColumns=True).groupBy(
                "down", "node"
            )
            merged = merged.agg(
                F.expr("min(label) AS label"), F.expr("min(before) AS before")
            )
            previous_state, state = state, stage(
                merged, changes=F.expr("count_if(label < before)")
            )
            labels = state.rows
            if previous_state:
                previous_state.discard()
            if not state.figures["changes"]:
                break
    bidirectional_edges.discard()
    return labels.groupBy("node").agg(_labels_by_direction("label"))


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (down, src, dst)"
    )


def _labels_by_direction(label_col: str) -> Column:
    ancestor = f"min(IF(down, {label_col}, NULL))"
    descendant = f"min(IF(down, NULL, {label_col}))"
    return F.expr(
        f"struct({ancestor} AS ancestor, {descendant} AS descendant) AS {label_col}"
    )


def _shortcut_edges(labels: DataFrame) -> DataFrame:
    """Build ancestor-to-descendant shortcut edges for the paths found in the last iteration."""
    nodes = labels.groupBy("node").agg(
        _labels_by_direction("label"), _labels_by_direction("before")
    )
    paths = (
        "stack(2, label.ancestor, before.descendant, before.ancestor, label.descendant)"
    )
    return (
        nodes.filter("label <> before")
        .selectExpr(f"{paths} AS (src, dst)")
        .filter("src <> dst")
    )
