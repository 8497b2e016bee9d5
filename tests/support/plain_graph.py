"""In-memory reference implementations of standard graph algorithms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np

from inktrail.queries.common_sql import EDGES
from tests.support.compare import run_sql, to_tuples


class ReferenceGraph:
    def __init__(self, nodes: Iterable[int], edges: Iterable[tuple[int, int]]):
        self.nodes = sorted(nodes)
        self.edges = sorted({(src, dst) for src, dst in edges if src != dst})
        self.after = {node: set() for node in self.nodes}
        self.before = {node: set() for node in self.nodes}
        for src, dst in self.edges:
            self.after[src].add(dst)
            self.before[dst].add(src)
        self.beside = {
            node: self.after[node] | self.before[node] for node in self.nodes
        }

    @classmethod
    def of(cls, folder: str) -> ReferenceGraph:
        nodes = run_sql(folder, "SELECT p_id FROM page_history")["p_id"].to_pylist()
        return cls(
            nodes,
            to_tuples(run_sql(folder, f"WITH {EDGES} SELECT src, dst FROM edges")),
        )

    def hops(self, start: int, adjacency: dict | None = None) -> dict[int, int]:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for neighbor in (adjacency or self.after)[node] - distances.keys():
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
        return distances

    def distances(self, seeds: Iterable[int]) -> list[tuple]:
        nearest_by_node = {}
        for seed in seeds:
            for node, hops in self.hops(seed).items():
                nearest_by_node[node] = min(
                    nearest_by_node.get(node, (hops, seed)), (hops, seed)
                )
        return [(node, *nearest) for node, nearest in nearest_by_node.items()]

    def _groups(self, find_component) -> Iterable[set[int]]:
        visited = set()
        for node in self.nodes:
            if node not in visited:
                visited |= (component := set(find_component(node)))
                yield component

    def components(self) -> list[tuple]:
        components = self._groups(lambda node: self.hops(node, self.beside))
        return [
            (node, min(component), len(component))
            for component in components
            for node in component
        ]

    def strong_components(self) -> list[tuple]:
        rows = []
        for component in self._groups(
            lambda n: self.hops(n).keys() & self.hops(n, self.before).keys()
        ):
            is_closed = all(self.after[node] <= component for node in component)
            rows += [
                (node, min(component), len(component), is_closed) for node in component
            ]
        return rows

    def walk_shares(self, seeds: Iterable[int]) -> dict[int, float]:
        """Compute personalized PageRank by solving the linear system directly."""
        node_index = {node: index for index, node in enumerate(self.nodes)}
        teleport = np.isin(self.nodes, list(seeds)).astype(float)
        if not teleport.any():
            return dict.fromkeys(self.nodes, 0.0)
        teleport /= teleport.sum()
        transition_matrix = np.zeros((len(node_index), len(node_index)))
        for node, targets in self.after.items():
            if not targets:
                transition_matrix[:, node_index[node]] = teleport
            for target in targets:
                transition_matrix[node_index[target], node_index[node]] = 1 / len(
                    targets
                )
        scores = np.linalg.solve(
            np.eye(len(node_index)) - 0.85 * transition_matrix, 0.15 * teleport
        )
        return dict(zip(self.nodes, scores))

    def modularity(self, community: dict[int, int]) -> float:
        volumes, internal_degree = Counter(), 0
        for node, neighbors in self.beside.items():
            volumes[community[node]] += len(neighbors)
            internal_degree += sum(
                community[neighbor] == community[node] for neighbor in neighbors
            )
        total_degree = volumes.total()
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )
