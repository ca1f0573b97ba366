"""Brute-force reference implementations of density-based clustering, using all pairwise distances."""

from collections import Counter
from math import comb

import numpy as np


def distances_from(point: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def kth_neighbour_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return the distance from each point to its `k`-th nearest neighbour, excluding itself."""
    return np.array(
        [np.partition(distances_from(point, points), k)[k] for point in points]
    )


def spanning_tree(
    points: np.ndarray, num_neighbours: int
) -> list[tuple[float, int, int]]:
    """Build the mutual reachability MST with Prim's algorithm. Edges are (distance, source, added point)."""
    core_dist = kth_neighbour_distances(points, num_neighbours)
    min_dist = np.full(len(points), np.inf)
    source = np.zeros(len(points), dtype=int)
    unvisited = np.ones(len(points), dtype=bool)
    current = 0
    edges = []
    for _ in range(len(points) - 1):
        unvisited[current] = False
        reachability = np.maximum(
            distances_from(points[current], points),
            np.maximum(core_dist, core_dist[current]),
        )
        source[reachability < min_dist], min_dist = current, np.minimum(
            min_dist, reachability
        )
        current = int(np.where(unvisited, min_dist, np.inf).argmin())
        edges.append((float(min_dist[current]), int(source[current]), current))
    return edges


def _connected_components(
    members: list[int], edges: list[tuple[float, int, int]]
) -> list[tuple[list[int], list]]:
    """Return the connected components of a `spanning_tree` subgraph as (members, edges) pairs."""
    roots = {member: member for member in members}
    for _, source, target in edges:
        roots[target] = roots[source]
    components = {root: ([], []) for root in roots.values()}
    for member in members:
        components[roots[member]][0].append(member)
    for edge in edges:
        components[roots[edge[1]]][1].append(edge)
    return list(components.values())


def hdbscan(points: np.ndarray, min_cluster_size: int) -> list[int]:
    """Return cluster labels numbered by first member, with -1 for noise. MST edges are removed longest first."""

    def select_clusters(
        members: list[int], edges: list, birth_density: float | None
    ) -> tuple[float, list[list[int]]]:
        stability, remaining = 0.0, members
        while True:
            max_distance = max(edge[0] for edge in edges)
            density = 1 / max_distance if max_distance else np.inf
            large_components = [
                component
                for component in _connected_components(
                    remaining, [edge for edge in edges if edge[0] < max_distance]
                )
                if len(component[0]) >= min_cluster_size
            ]
            num_retained = (
                len(large_components[0][0]) if len(large_components) == 1 else 0
            )
            stability += (len(remaining) - num_retained) * (
                density - (birth_density or 0)
            )
            if not num_retained:
                break
            remaining, edges = large_components[0]
        children = [
            select_clusters(*component, density) for component in large_components
        ]
        child_stability = sum(value for value, _ in children)
        if birth_density is not None and stability >= child_stability:
            return stability, [members]
        return child_stability, [
            cluster for _, clusters in children for cluster in clusters
        ]

    labels = [-1] * len(points)
    if len(points) > min_cluster_size:
        tree = [
            (round(distance, 12), *endpoints)
            for distance, *endpoints in spanning_tree(points, min_cluster_size)
        ]
        for label, cluster in enumerate(
            sorted(select_clusters(list(range(len(points))), tree, None)[1], key=min)
        ):
            for member in cluster:
                labels[member] = label
    return labels


def label_core_points(
    points: np.ndarray, radius: float, num_neighbours: int
) -> list[int | None]:
    """Label each core point with the lowest index among the core points density-reachable from it."""
    unvisited = kth_neighbour_distances(points, num_neighbours) <= radius
    labels = [None] * len(points)
    for start in range(len(points)):
        frontier = [start] if unvisited[start] else []
        while frontier:
            reached = np.flatnonzero(
                unvisited & (distances_from(points[frontier.pop()], points) <= radius)
            )
            unvisited[reached] = False
            frontier += reached.tolist()
            for member in reached:
                labels[member] = start
    return labels


def adjusted_rand_index(left: list, right: list) -> float:
    shared_pairs, left_pairs, right_pairs = (
        sum(comb(size, 2) for size in Counter(labels).values())
        for labels in (zip(left, right, strict=True), left, right)
    )
    expected_pairs = left_pairs * right_pairs / comb(len(left), 2)
    return (shared_pairs - expected_pairs) / (
        (left_pairs + right_pairs) / 2 - expected_pairs
    )
