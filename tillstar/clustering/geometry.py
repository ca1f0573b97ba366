"""Spatial indexing and search for one cell within a single task. Coordinate arrays have one row per dimension."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillstar.operators.components import DisjointSets

LEAF_POINTS = 14
CLOSE_LEAVES = 4
QUERY_BATCH_SIZE = 2048
# A component is large if its size exceeds this multiple of the median component size.
LARGE_GROUP = 8
# Sentinel label for a node whose points belong to more than one component.
MIXED_GROUP = -1


class Links(NamedTuple):
    """Weighted edges whose endpoints are point indexes."""

    a: np.ndarray
    b: np.ndarray
    distance: np.ndarray


def squared_distance(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances. A fixed summation order keeps results bit-identical across tasks."""
    return sum(np.square(x - y) for x, y in zip(points, others, strict=True))


def squared_box_distance(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distances from points to bounding boxes."""
    return squared_distance(points, np.minimum(np.maximum(points, low), high))


def iter_batches(
    indexes: np.ndarray, batch_size: int = QUERY_BATCH_SIZE
) -> Iterator[np.ndarray]:
    return (
        indexes[start : start + batch_size]
        for start in range(0, len(indexes), batch_size)
    )


class BoxTree:
    """A binary tree of bounding boxes. Children are at `child[node]` and `child[node] + 1`; leaf i has child ~i."""

    def __init__(self, child: np.ndarray, leaf_low: np.ndarray, leaf_high: np.ndarray):
        self.child = child
        self.levels = []
        self.parent = np.zeros_like(child)
        nodes = np.array([0])
        while len(nodes := nodes[child[nodes] >= 0]):
            self.levels.append(nodes)
            nodes = np.concatenate([child[nodes], child[nodes] + 1])
            self.parent[nodes] = np.tile(self.levels[-1], 2)
        self.leaf_nodes = np.flatnonzero(child < 0)[np.argsort(~child[child < 0])]
        self.low, self.high = self.fold(leaf_low, np.minimum), self.fold(
            leaf_high, np.maximum
        )

    def fold(self, leaf_values: np.ndarray, combine: Callable) -> np.ndarray:
        """Aggregate leaf values bottom-up, returning one value per node."""
        values = leaf_values.take(np.maximum(~self.child, 0), axis=-1)
        for nodes in reversed(self.levels):
            values[..., nodes] = combine(
                values[..., self.child[nodes]], values[..., self.child[nodes] + 1]
            )
        return values

    def gap(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return squared_box_distance(
            points, self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)
        )

    def gap_between(self, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
        closest_points = self.low.take(others, axis=1).clip(
            self.low.take(nodes, axis=1), self.high.take(nodes, axis=1)
        )
        return self.gap(closest_points, others)

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending into the nearer child."""
        nodes = np.zeros(points.shape[1], dtype=np.int64)
        for _ in self.levels:
            left = np.maximum(self.child[nodes], 0)
            nodes = np.where(
                left > 0,
                left + (self.gap(points, left + 1) < self.gap(points, left)),
                nodes,
            )
        return ~self.child[nodes]

    def path_to(self, leaf: int) -> list[int]:
        """Return the nodes on the path from a leaf up to the root."""
        path = [self.leaf_nodes[leaf]]
        while path[-1]:
            path.append(self.parent[path[-1]])
        return path

    def leaves_near(self, point: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` leaves near a single point, using beam search."""
        nodes = self.leaf_nodes if len(self.leaf_nodes) <= beam_width else np.array([0])
        while (is_internal := self.child[nodes] >= 0).any():
            left = self.child[nodes[is_internal]]
            nodes = np.concatenate([nodes[~is_internal], left, left + 1])
            nodes = nodes[self.gap(point, nodes).argsort()[:beam_width]]
        return ~self.child[nodes]

    def search(
        self, queries: np.ndarray, predicate: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, leaf) pairs for which `predicate(queries, nodes)` holds from the root to the leaf."""
        matches = [np.empty((2, 0), dtype=np.int64)]
        nodes = np.zeros_like(queries)
        while len(queries):
            should_visit = predicate(queries, nodes)
            queries = queries[should_visit]
            child = self.child[nodes[should_visit]]
            is_leaf = child < 0
            matches.append(np.stack([queries[is_leaf], ~child[is_leaf]]))
            queries = queries[~is_leaf].repeat(2)
            nodes = (child[~is_leaf, None] + (0, 1)).ravel()
        return tuple(np.concatenate(matches, axis=1))

    def leaves_within(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (point, leaf) pairs where the leaf's bounding box intersects the point's search radius."""
        return self.search(
            np.arange(points.shape[1]),
            lambda queries, nodes: self.gap(points.take(queries, axis=1), nodes)
            <= squared_radius[queries],
        )


class PointIndex:
    """A balanced k-d tree. Leaves are padded to equal size with duplicate points, which are flagged in `spare`."""

    def __init__(self, points: np.ndarray):
        num_points = points.shape[1]
        depth = max(0, math.ceil(math.log2(num_points / LEAF_POINTS)))
        num_leaves = 2**depth
        slots = np.arange(math.ceil(num_points / num_leaves) * num_leaves)
        slot_to_point = slots * num_points // len(slots)
        for level in range(depth):
            slots = slots.reshape(2**level, -1)
            blocks = points.take(slot_to_point[slots], axis=1)
            # Counts and days have many ties. Break them on the second widest axis to keep the two halves separated.
            sort_keys = blocks[
                np.ptp(blocks, axis=2).argsort(axis=0)[-2:], np.arange(2**level)
            ]
            slots = np.take_along_axis(slots, np.lexsort(sort_keys), axis=1)
        slots = slots.reshape(num_leaves, -1)

        self.points = points
        self.members = slot_to_point[slots]
        self.spare = (np.diff(slot_to_point, prepend=-1) == 0)[slots]
        self.blocks = points.take(self.members, axis=1)
        child = np.concatenate(
            [2 * np.arange(num_leaves - 1) + 1, ~np.arange(num_leaves)]
        )
        self.tree = BoxTree(child, self.blocks.min(axis=2), self.blocks.max(axis=2))
        self.first_leaf = self.tree.fold(np.arange(num_leaves), np.minimum)

    def to_members(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to every member of the corresponding leaf."""
        distances = squared_distance(
            points[..., None], self.blocks.take(leaves, axis=1)
        )
        distances[self.spare[leaves]] = np.inf
        return distances

    def close_leaves(self, points: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` leaves near each point, using beam search."""
        nodes = np.zeros((points.shape[1], 1), dtype=np.int64)
        for _ in self.tree.levels:
            nodes = np.hstack([self.tree.child[nodes], self.tree.child[nodes] + 1])
            if nodes.shape[1] > beam_width:
                closest = self.tree.gap(points[..., None], nodes).argsort(
                    axis=1, kind="stable"
                )[:, :beam_width]
                nodes = np.take_along_axis(nodes, closest, axis=1)
        return ~self.tree.child[nodes]

    def nearest(
        self, queries: np.ndarray, k: int, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (indexes, distances) of the `k` nearest points within each query's radius, padding distances with inf."""
        indexes = np.zeros((queries.shape[1], k), dtype=np.int64)
        distances = np.full(indexes.shape, np.inf)
        for batch in iter_batches(np.arange(queries.shape[1])):
            points = queries.take(batch, axis=1)
            upper_bound = np.square(radius[batch])
            seed_dists = self.to_members(
                points[..., None], self.close_leaves(points, CLOSE_LEAVES)
            ).reshape(len(batch), -1)
            if k <= seed_dists.shape[1]:
                upper_bound = np.minimum(
                    upper_bound, np.sort(seed_dists, axis=1)[:, k - 1]
                )
            query, leaf = self.tree.leaves_within(points, upper_bound)
            candidate_dists = self.to_members(points.take(query, axis=1), leaf)
            pair, slot = np.nonzero(candidate_dists <= upper_bound[query, None])
            order = np.lexsort((candidate_dists[pair, slot], query[pair]))
            pair, slot = pair[order], slot[order]
            rank = np.arange(len(pair)) - np.searchsorted(query[pair], query[pair])
            pair, slot, rank = (values[rank < k] for values in (pair, slot, rank))
            indexes[batch[query[pair]], rank] = self.members[leaf[pair], slot]
            distances[batch[query[pair]], rank] = candidate_dists[pair, slot]
        return indexes, np.sqrt(distances)

    def spanning_tree(
        self, core: np.ndarray, components: np.ndarray | None = None
    ) -> Links:
        """Build a minimum spanning tree under mutual reachability distance, using Boruvka's algorithm.

        Points with the same label in `components` are treated as already connected.
        """
        sets = DisjointSets(len(core))
        links = []
        num_required = len(core) - 1
        if components is not None:
            _, roots, inverse = np.unique(
                components, return_index=True, return_inverse=True
            )
            sets.parent, num_required = roots[inverse].tolist(), len(roots) - 1
        while len(links) < num_required:
            links += [
                link
                for link in _BoruvkaStep(self, sets.roots(), core).find()
                if sets.join(*link)
            ]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        distances = np.sqrt(
            squared_distance(self.points.take(a, axis=1), self.points.take(b, axis=1))
        )
        return Links(a, b, np.maximum(distances, np.maximum(core[a], core[b])))


class _BoruvkaStep:
    """One Boruvka round: finds the shortest outgoing link for at least half the components. Distances are squared."""

    def __init__(self, index: PointIndex, components: np.ndarray, core: np.ndarray):
        self.index = index
        self.group = components
        self.floor = np.square(core)
        self.leaf_group, self.leaf_floor = (
            components[index.members],
            self.floor[index.members],
        )
        self.sole_group = np.where(
            np.ptp(self.leaf_group, axis=1) == 0, self.leaf_group[:, 0], MIXED_GROUP
        )
        self.node_group = index.tree.fold(
            self.sole_group,
            lambda left, right: np.where(left == right, left, MIXED_GROUP),
        )
        self.node_floor = index.tree.fold(self.leaf_floor.min(axis=1), np.minimum)
        # Skip large components, which are the most expensive to search from. Smaller ones can still link to them.
        sizes = np.bincount(components)
        self.shortest = np.where(
            sizes > LARGE_GROUP * np.median(sizes[sizes > 0]), 0, np.inf
        )
        self.shortest[sizes.argmax()] = 0
        self.links = np.full((len(sizes), 2), -1)

    def find(self) -> list[list[int]]:
        # Links within a leaf are cheap to find and give an upper bound for pruning the full tree search.
        mixed_leaves = np.flatnonzero(self.sole_group == MIXED_GROUP)
        self._offer_leaves(mixed_leaves, mixed_leaves)
        for leaves in iter_batches(
            np.arange(len(self.sole_group)), QUERY_BATCH_SIZE // 4
        ):
            self._offer_leaves(*self.index.tree.search(leaves, self._may_improve))
        return self.links[self.links[:, 0] >= 0].tolist()

    def _may_improve(self, leaves: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Flag (leaf, node) pairs that may yield a shorter outgoing link. Also evaluates one link per candidate pair."""
        tree = self.index.tree
        members = self.index.members
        src_nodes = leaves + len(members) - 1
        lower_bound = np.maximum(
            tree.gap_between(src_nodes, nodes),
            np.maximum(self.node_floor[src_nodes], self.node_floor[nodes]),
        )
        spans_components = (self.node_group[nodes] != self.node_group[src_nodes]) | (
            self.node_group[src_nodes] == MIXED_GROUP
        )
        is_candidate = spans_components & (
            lower_bound < self.shortest[self.leaf_group[leaves].T].max(axis=0)
        )
        self._offer(
            members[leaves[is_candidate], 0],
            members[self.index.first_leaf[nodes[is_candidate]], 0],
        )
        return is_candidate & (nodes != src_nodes)

    def _offer_leaves(self, src_leaves: np.ndarray, dst_leaves: np.ndarray) -> None:
        """Evaluate the shortest link from each point in a source leaf to the corresponding destination leaf."""
        index = self.index
        for batch in iter_batches(np.arange(len(src_leaves))):
            src = index.members[src_leaves[batch]].ravel()
            leaves = dst_leaves[batch].repeat(index.members.shape[1])
            box_distances = index.tree.gap(
                index.points.take(src, axis=1), leaves + len(index.members) - 1
            )
            is_candidate = (
                np.maximum(box_distances, self.floor[src])
                < self.shortest[self.group[src]]
            )
            src = src[is_candidate]
            leaves = leaves[is_candidate]
            distances = np.maximum(
                index.to_members(index.points.take(src, axis=1), leaves),
                self.leaf_floor[leaves],
            )
            distances[self.leaf_group[leaves] == self.group[src, None]] = np.inf
            self._offer(src, index.members[leaves, distances.argmin(axis=1)])

    def _offer(self, src: np.ndarray, dst: np.ndarray) -> None:
        points = self.index.points
        components = self.group[src]
        distances = squared_distance(points.take(src, axis=1), points.take(dst, axis=1))
        distances = np.maximum(distances, np.maximum(self.floor[src], self.floor[dst]))
        improved = np.flatnonzero(
            (distances < self.shortest[components]) & (components != self.group[dst])
        )
        np.minimum.at(self.shortest, components[improved], distances[improved])
        best = improved[distances[improved] == self.shortest[components[improved]]]
        self.links[components[best]] = np.column_stack([src[best], dst[best]])
