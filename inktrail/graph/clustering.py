"""Triangle counting and community detection. Edges are treated as undirected."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, cycle

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.shards import (
    Message,
    Shard,
    ShardedAdjacency,
    pack_messages,
    unpack_message,
    xxhash64,
)
from inktrail.graph.structure import Edges, Graph, fill_missing_labels, add_group_stats
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize, stage

# Skip one in this many nodes per iteration, or neighbours would swap communities forever.
_RESTING = 4
# Merge a community into a larger one if its share of edges to it exceeds chance by this much.
# Merging on any modularity gain would combine unrelated topics in a large graph.
_MERGE_SHARE = 0.08
# Fixed-point scale for summing fractional edge counts as integers.
_FIT_UNITS = 1000


def triangles(graph: Graph) -> DataFrame:
    """Return each ``node`` with its ``neighbours`` and ``triangles`` counts.

    Edges are oriented towards the higher-degree endpoint. This limits each node to sqrt(2 * edges)
    successors, so adjacency lists stay small and hubs are never expanded.
    """
    canonical_edges = graph.edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    edges = Edges(canonical_edges.distinct())
    endpoints = edges.rows.selectExpr("stack(2, src, dst) AS node")
    degrees = materialize(endpoints.groupBy("node").agg(F.count("*").alias("label")))
    oriented_edges = edges.label_ends(degrees).selectExpr(
        "IF(src_label <= dst_label, src, dst) AS low",
        "IF(src_label <= dst_label, dst, src) AS high",
    )
    successors = materialize(
        oriented_edges.groupBy("low").agg(F.collect_list("high").alias("above"))
    )
    closed_triplets = salted_join(
        successors.withColumn("middle", F.explode("above")),
        successors.toDF("middle", "above_middle"),
        ["middle"],
    ).selectExpr(
        "low", "middle", "explode(array_intersect(above, above_middle)) AS high"
    )
    triangle_nodes = closed_triplets.selectExpr(
        "stack(3, low, middle, high) AS node", "0L", "1L"
    )
    return (
        graph.nodes.selectExpr("node", "0L AS neighbours", "0L AS triangles")
        .union(degrees.selectExpr("node", "label", "0L"))
        .union(triangle_nodes)
        .groupBy("node")
        .agg(
            F.sum("neighbours").alias("neighbours"),
            F.sum("triangles").alias("triangles"),
        )
    )


def detect_communities(graph: Graph, tolerance: float = 0.001) -> DataFrame:
    """Return each ``node`` with its community's ``first`` node and ``size``. Requires integer ids.

    As in the Louvain method (Blondel et al., 2008), nodes move to the neighbouring community with
    the highest modularity gain. Community merges and node moves then alternate until modularity
    improves by no more than ``tolerance``. Integer sums and hash-based choices make the result
    deterministic regardless of partitioning.

    Edges are not reshuffled. An iteration sends a node's label once to each shard with a neighbour.
    """
    modularity = -1.0
    with ShardedAdjacency(graph) as shards:
        steps = (
            chain([_move_nodes, _move_nodes], cycle([_merge_communities, _move_nodes]))
            if shards.edge_count
            else []
        )
        state = stage(
            shards.deliver(shards.start(_emit_degrees), _init_singleton_communities)
        )
        for iteration, step in enumerate(steps):
            metrics = (
                {"fit": F.sum("figure")}
                if step is _move_nodes and iteration > 1
                else {}
            )
            previous_state, state = state, stage(
                step(shards, state.rows, iteration), **metrics
            )
            previous_state.discard()
            if metrics:
                previous_modularity = modularity
                modularity = state.figures["fit"] / (_FIT_UNITS * shards.edge_count)
                if modularity - previous_modularity <= tolerance:
                    break
    labels = state.rows.where("kind = 'members'").mapInArrow(
        _unpack_labels, "label bigint, node bigint"
    )
    return add_group_stats(fill_missing_labels(graph.nodes, labels)).select(
        "node", "first", "size"
    )


def _move_nodes(shards: ShardedAdjacency, state: DataFrame, number: int) -> DataFrame:
    """Move each node to the community with the highest modularity gain.

    A hub's edge counts are summed on the shards that own the communities, which forward only the
    best candidate and the current community.
    """
    edge_count = shards.edge_count

    def move_non_hubs(shard: Shard) -> Iterator[Message]:
        candidates, is_hub = _candidate_moves(shard)
        yield from _apply_best_moves(shard, candidates[:, ~is_hub], edge_count)
        yield from pack_messages(
            "options", shard.homes(candidates[1, is_hub]), *candidates[:, is_hub]
        )

    def prune_hub_candidates(shard: Shard) -> Iterator[Message]:
        yield from (
            message for message in shard.parcels if message["kind"] != "options"
        )
        candidates = _sum_by_key(shard.received("options", 6))
        best_idx, current_idx, _ = _rank_moves(candidates, edge_count)
        candidates = candidates[:, np.union1d(best_idx, current_idx)]
        yield from pack_messages("options", shard.homes(candidates[0]), *candidates)

    def move_hubs(shard: Shard) -> Iterator[Message]:
        yield from (
            message for message in shard.parcels if message["kind"] != "options"
        )
        yield from _apply_best_moves(
            shard, _sum_by_key(shard.received("options", 6)), edge_count
        )

    is_skipped = F.pmod(F.xxhash64(F.lit(str(number)), "src"), F.lit(_RESTING)) == 0
    messages = shards.deliver_to_edges(
        _send_labels(shards, state), move_non_hubs, is_resting=is_skipped
    )
    if not shards.hubs:
        return messages
    return shards.deliver(shards.deliver(messages, prune_hub_candidates), move_hubs)


def _merge_communities(
    shards: ShardedAdjacency, state: DataFrame, _number: int
) -> DataFrame:
    """Merge each community into its best-connected larger neighbour, subject to ``_MERGE_SHARE``."""
    community_edges = shards.deliver_to_edges(
        _send_labels(shards, state, only_upward=True), _count_community_edges
    )
    select_merges = partial(_select_merges, edge_count=shards.edge_count)
    merges = shards.deliver(
        community_edges.union(state.where("kind = 'shares'")), select_merges
    )
    return shards.deliver(merges.union(state.where("kind = 'members'")), _merged)


def _send_labels(
    shards: ShardedAdjacency, state: DataFrame, only_upward: bool = False
) -> DataFrame:
    """Send each node's label and community volume to the shards that hold its edges.

    The node's degree is also sent to its own shard, or to every shard if the node is a hub.
    """

    def aggregate_volumes(shard: Shard) -> Iterator[Message]:
        label, volume, sender = _community_volumes(shard)
        yield from pack_messages("volumes", sender, label, volume)

    def emit_labels(shard: Shard) -> Iterator[Message]:
        label, node, degree = shard.received("members", 3)
        community_labels, volumes = shard.received("volumes", 2)
        volume = volumes[_lookup_indices(community_labels, label)]
        source, is_hub, (row, target) = (
            shard.column("src"),
            shard.column("is_hub"),
            shard.edges(),
        )
        dst_shard = shard.homes(target)
        should_send = ~is_hub[row] & ~np.isin(target, source[is_hub])
        should_send &= (
            dst_shard > shard.number if only_upward else dst_shard != shard.number
        )
        routes = np.sort(
            (dst_shard * len(node) + _lookup_indices(node, source)[row])[should_send]
        )
        dst_shard, node_idx = np.divmod(routes[_run_starts(routes)], len(node))
        yield from pack_messages(
            "neighbours", dst_shard, node[node_idx], label[node_idx], volume[node_idx]
        )
        sources = np.array([node, label, volume, degree])
        hub_idx = np.flatnonzero(~np.isin(node, source[~is_hub]))
        all_shards = np.repeat(np.arange(shard.count), len(hub_idx))
        yield from pack_messages("sources", np.full(len(node), shard.number), *sources)
        yield from pack_messages(
            "sources", all_shards, *sources[:, np.tile(hub_idx, shard.count)]
        )

    volumes = shards.deliver(state.where("kind = 'shares'"), aggregate_volumes)
    return shards.deliver_to_edges(
        volumes.union(state.where("kind = 'members'")), emit_labels
    )


def _emit_state(
    shard: Shard, label: np.ndarray, node: np.ndarray, degree: np.ndarray, fit: int = 0
) -> Iterator[Message]:
    """Emit a shard's memberships and send partial community volumes to their owning shards."""
    label, node, degree = np.array([label, node, degree])[:, np.lexsort((node, label))]
    local_shard = np.full(len(node), shard.number)
    starts = _run_starts(label)
    yield from (
        message | {"figure": fit}
        for message in pack_messages("members", local_shard, label, node, degree)
    )
    partial_volumes = (
        label[starts],
        np.add.reduceat(degree, starts),
        local_shard[starts],
    )
    yield from pack_messages("shares", shard.homes(label[starts]), *partial_volumes)


def _emit_degrees(shard: Shard) -> Iterator[Message]:
    """Send each adjacency list's node and length to the shard that owns the node."""
    node = shard.column("src")
    order = np.argsort(node)
    degree = np.bincount(shard.edges()[0], minlength=len(node))
    yield from pack_messages(
        "degrees", shard.homes(node[order]), node[order], degree[order]
    )


def _init_singleton_communities(shard: Shard) -> Iterator[Message]:
    node, degree = shard.received("degrees", 2)
    return _emit_state(shard, *_sum_by_key(np.array([node, node, degree])))


def _unpack_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for message in chain.from_iterable(batch.to_pylist() for batch in batches):
        yield pa.record_batch(
            list(unpack_message(message)[:2]), names=["label", "node"]
        )


def _community_volumes(shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the label, total community volume and sending shard for each partial volume."""
    label, partial_volume, sender = shard.received("shares", 3)
    return (
        label,
        pd.Series(partial_volume).groupby(label).transform("sum").to_numpy(np.int64),
        sender,
    )


def _index_edge_endpoints(shard: Shard, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return distinct labels, their volumes, source and target label indices, and source degrees."""
    sources = shard.received("sources", 4)
    node, label, volume = np.hstack([sources[:3], shard.received("neighbours", 3)])
    labels, first_idx, label_idx = np.unique(
        label, return_index=True, return_inverse=True
    )
    source_idx = _lookup_indices(sources[0], shard.column("src"))
    return (
        labels,
        volume[first_idx],
        label_idx[source_idx],
        label_idx[_lookup_indices(node, target)],
        sources[3, source_idx],
    )


def _candidate_moves(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return candidates (node, label, volume, degree, current label, edge count) and a hub mask."""
    row, target = shard.edges()
    labels, volumes, src_label_idx, dst_label_idx, degree = _index_edge_endpoints(
        shard, target
    )
    is_eligible = ~shard.column("is_resting")[row] | (
        dst_label_idx == src_label_idx[row]
    )
    # The current community is always a candidate, even if the node has no edges into it.
    pair_keys = np.r_[
        (row * len(labels) + dst_label_idx)[is_eligible],
        np.arange(len(src_label_idx)) * len(labels) + src_label_idx,
    ]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    row, dst_label_idx = np.divmod(pair_keys, len(labels))
    node = shard.column("src")[row]
    weight = counts - (dst_label_idx == src_label_idx[row])
    candidates = np.array(
        [
            node,
            labels[dst_label_idx],
            volumes[dst_label_idx],
            degree[row],
            labels[src_label_idx[row]],
            weight,
        ]
    )
    return candidates, shard.column("is_hub")[row]


def _rank_moves(
    candidates: np.ndarray, edge_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each node's best and current candidates, and every candidate's gain."""
    node, label, volume, degree, current_label, weight = candidates
    gain = weight - degree * ((volume - degree * (label == current_label)) / edge_count)
    return (
        _argmax_by_key(node, gain, xxhash64(label)),
        np.flatnonzero(label == current_label),
        gain,
    )


def _apply_best_moves(
    shard: Shard, candidates: np.ndarray, edge_count: int
) -> Iterator[Message]:
    """Move each node to its best candidate community and emit the new state.

    ``fit`` sums the gains of the pre-move assignments. It equals modularity up to constants.
    """
    best_idx, current_idx, gain = _rank_moves(candidates, edge_count)
    fractional_part, integer_part = np.modf(gain[current_idx] * _FIT_UNITS)
    fit = (integer_part + np.trunc(2 * fractional_part)).astype(np.int64).sum()
    node, label, _, degree, _, _ = candidates[:, best_idx]
    return _emit_state(shard, label, node, degree, int(fit))


def _count_community_edges(shard: Shard) -> Iterator[Message]:
    """Count edges per community pair and send each count to the smaller community's shard.

    Each edge is counted once, on the higher-numbered of its endpoints' shards.
    """
    row, target = shard.edges()
    source = shard.column("src")
    shard_diff = shard.homes(source)[row] - shard.homes(target)
    is_counted = (shard_diff > 0) | (shard_diff == 0) & (source[row] > target)
    labels, volumes, row_label_idx, dst_idx, _ = _index_edge_endpoints(
        shard, target[is_counted]
    )
    src_idx = row_label_idx[row[is_counted]]
    is_src_larger = (volumes[src_idx] > volumes[dst_idx]) | (
        volumes[src_idx] == volumes[dst_idx]
    ) & (src_idx > dst_idx)
    pair_keys = np.where(
        is_src_larger, src_idx * len(labels) + dst_idx, dst_idx * len(labels) + src_idx
    )
    pair_keys, weight = np.unique(pair_keys[src_idx != dst_idx], return_counts=True)
    larger, smaller = np.divmod(pair_keys, len(labels))
    return pack_messages(
        "ties",
        shard.homes(labels)[smaller],
        labels[smaller],
        labels[larger],
        volumes[larger],
        weight,
    )


def _select_merges(shard: Shard, edge_count: int) -> Iterator[Message]:
    """Select each community's merge target and send it to the shards that hold its members."""
    community_labels, volume, sender = _community_volumes(shard)
    label, target_label, target_volume, weight = _sum_by_key(shard.received("ties", 4))
    excess_share = (
        weight / volume[_lookup_indices(community_labels, label)]
        - target_volume / edge_count
    )
    best_idx = _argmax_by_key(label, excess_share, target_label)
    best_idx = best_idx[excess_share[best_idx] > _MERGE_SHARE]
    merge_idx = _lookup_indices(label[best_idx], community_labels)
    has_merge = merge_idx >= 0
    return pack_messages(
        "mergers",
        sender[has_merge],
        community_labels[has_merge],
        target_label[best_idx][merge_idx[has_merge]],
    )


def _merged(shard: Shard) -> Iterator[Message]:
    label, node, degree = shard.received("members", 3)
    old_label, new_label = shard.received("mergers", 2)
    merge_idx = _lookup_indices(old_label, label)
    label[merge_idx >= 0] = new_label[merge_idx[merge_idx >= 0]]
    return _emit_state(shard, label, node, degree)


def _lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``keys``, or -1 if it is missing."""
    return pc.index_in(values, pa.array(keys)).fill_null(-1).to_numpy()


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    changes = [np.diff(key, prepend=~key[:1]) != 0 for key in keys]
    return np.flatnonzero(np.any(changes, axis=0))


def _sum_by_key(columns: np.ndarray) -> np.ndarray:
    """Sort and group by the first two columns, summing the last column within each group."""
    columns = columns[:, np.lexsort(columns[1::-1])]
    starts = _run_starts(*columns[:2])
    return np.vstack([columns[:-1, starts], np.add.reduceat(columns[-1], starts)])


def _argmax_by_key(keys: np.ndarray, *scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score in each run of equal keys. Later scores break ties."""
    best_idx = np.arange(len(keys))
    for score in scores:
        starts = _run_starts(keys[best_idx])
        max_scores = np.maximum.reduceat(score[best_idx], starts)
        best_idx = best_idx[
            score[best_idx]
            == np.repeat(max_scores, np.diff(starts, append=len(best_idx)))
        ]
    return best_idx
