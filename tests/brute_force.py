"""Single-machine reference implementations of the distributed algorithms, for small inputs."""

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[source], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def shortest_paths(edges: Sequence[tuple]) -> list[tuple]:
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    paths = []
    for source in list(adjacency):
        visited, heap = set(), [(0, 0, source)]
        while heap:
            cost, hops, node = heapq.heappop(heap)
            if node not in visited:
                visited.add(node)
                paths += [(source, node, cost, hops)] if node != source else []
                for target, edge_cost in adjacency[node]:
                    heapq.heappush(heap, (cost + edge_cost, hops + 1, target))
    return paths


def connected_components(edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its component, using union-find."""
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance if it is at most 2, otherwise some value above 2."""
    if abs(len(left) - len(right)) > 2:
        return 3
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (left_char != right_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
