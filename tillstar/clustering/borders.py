"""Find a cell's border points: those that may need an edge to another cell.

A cross-cell edge is redundant when a third point, called a witness, provides a path of two shorter edges to anywhere in
the other cell's bounding box. Pruning assumes no fixed radius or neighbour count: an isolated outlier has no witness,
so it remains a border point regardless of its distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tillstar.clustering.cells import Cells
from tillstar.clustering.geometry import (
    BoxTree,
    Links,
    PointIndex,
    iter_batches,
    squared_distance,
    squared_box_distance,
)
from tillstar.operators.components import DisjointSets

LANDMARK_WITNESSES, LANDMARK_CELLS = 3, 32

# Edges through a witness must be shorter by more than floating-point rounding error.
TOLERANCE_FACTOR = 1 - 1e-12


@dataclass(frozen=True)
class Atlas:
    """Each cell's minimum bounding box and landmark (its densest point), which any cell can use as a witness."""

    tree: BoxTree
    landmarks: np.ndarray
    landmark_core: np.ndarray

    @classmethod
    def of(cls, cells: Cells, points_df: DataFrame) -> "Atlas":
        axes = cells.axes
        summaries_df = points_df.groupBy("cell").agg(
            array(*map(F.min, axes)),
            array(*map(F.max, axes)),
            F.min(array("core", *axes)),
        )
        low = np.full((len(axes), cells.count), np.inf)
        high = np.full((len(axes), cells.count), -np.inf)
        densest = np.full((1 + len(axes), cells.count), np.inf)
        for cell, *summary in summaries_df.collect():
            low[:, cell], high[:, cell], densest[:, cell] = summary
        return cls(BoxTree(cells.tree.child, low, high), densest[1:], densest[0])

    def landmarks_near(self, point: np.ndarray) -> np.ndarray:
        cells = self.tree.leaves_near(point, LANDMARK_CELLS)
        return cells[
            squared_distance(self.landmarks[:, cells], point).argsort()[
                :LANDMARK_WITNESSES
            ]
        ]


@dataclass(frozen=True)
class Chain:
    """A cell's points in dendrogram leaf order. Two points merge at the maximum of the `steps` between them."""

    place: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, tree: Links) -> "Chain":
        """Build the ordering from a spanning tree by concatenating each edge's two components, shortest edge first."""
        count = len(tree.a) + 1
        order = tree.distance.argsort()
        components = DisjointSets(count)
        tail = list(range(count))
        successor = [0] * count
        merge_distance = [np.inf] * count
        for a, b, distance in zip(
            *(column[order].tolist() for column in tree), strict=True
        ):
            a, b = components.find(a), components.find(b)
            successor[tail[a]], merge_distance[tail[a]] = b, distance
            tail[a] = tail[b]
            components.join(a, b)
        leaf_order = [components.find(0)]
        while len(leaf_order) < count:
            leaf_order.append(successor[leaf_order[-1]])
        return cls(np.argsort(leaf_order), np.array(merge_distance)[leaf_order])

    def parts(self, border_points: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Return the representative point of each border point's component.

        `least` is a lower bound on the length of each point's cross-cell edges. A component keeps merging with its
        nearer neighbour in the ordering as long as none of its members can have a shorter cross-cell edge.
        """
        order = self.place[border_points].argsort()
        starts, least = border_points[order], least[order]
        # The merge distance after the last point in the ordering is infinite.
        next_distance = np.maximum.reduceat(self.steps, self.place[starts])
        while True:
            prev_distance = np.roll(next_distance, 1)
            merges_locally = np.minimum(prev_distance, next_distance) <= least
            start_indices = np.flatnonzero(
                ~(
                    merges_locally & (prev_distance <= next_distance)
                    | np.roll(merges_locally & (next_distance < prev_distance), 1)
                )
            )
            if len(start_indices) == len(starts):
                return starts[
                    self.place[starts].searchsorted(
                        self.place[border_points], side="right"
                    )
                    - 1
                ]
            starts = starts[start_indices]
            least = np.minimum.reduceat(least, start_indices)
            next_distance = np.roll(prev_distance[start_indices], -1)


@dataclass(frozen=True)
class CellBorderIndex:
    """Index for testing one cell's points against other cells' bounding boxes, given as `low` and `high` corners."""

    index: PointIndex
    core: np.ndarray
    atlas: Atlas
    max_distance: float

    def exposures(
        self, source_cell: int
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (edge length lower bounds, target cell, border points) for each cell this one may need an edge to."""
        tree = self.atlas.tree
        source_path = tree.path_to(source_cell)
        stack = [(0, np.arange(len(self.core)))]
        while stack:
            node, candidates = stack.pop()
            first_child = int(tree.child[node])
            low = tree.low[:, node, None]
            high = tree.high[:, node, None]
            # A witness for a bounding box is also valid for every box nested inside it.
            if node not in source_path:
                candidates = self._past_landmarks(candidates, low, high)
            if first_child >= 0 and len(candidates):
                stack += [(first_child, candidates), (first_child + 1, candidates)]
            elif ~first_child != source_cell and len(
                candidates := self._past_residents(candidates, low, high)
            ):
                yield np.maximum(
                    self._gap(candidates, low, high), self.core[candidates]
                ), ~first_child, candidates

    def _past_landmarks(
        self, candidates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Prune candidates using shared witnesses: a local point close to the box and the landmarks halfway to it."""
        box_distance = self._gap(candidates, low, high)
        points = self.index.points
        candidates = candidates[
            (box_distance <= self.max_distance) & np.isfinite(box_distance)
        ]
        if not len(candidates):
            return candidates
        centroid = points.take(candidates, axis=1).mean(axis=1, keepdims=True)
        projection = centroid.clip(low, high)
        nearest = squared_distance(points, projection).argmin()
        witnesses = [(points[:, nearest], self.core[nearest])]
        for landmark in self.atlas.landmarks_near((centroid + projection) / 2):
            witnesses.append(
                (self.atlas.landmarks[:, landmark], self.atlas.landmark_core[landmark])
            )
        for position, core in witnesses:
            candidates = self._past(
                candidates, position[:, None, None], core, low, high
            )
        return candidates

    def _past_residents(
        self, candidates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Prune candidates using the local points between each candidate and the box as witnesses."""
        index, remaining = self.index, [candidates[:0]]
        for batch in iter_batches(candidates):
            leaves = index.tree.home_leaves(
                index.points.take(batch, axis=1).clip(low, high)
            )
            witnesses = index.blocks.take(leaves, axis=1)
            core = self.core[index.members[leaves]]
            remaining.append(self._past(batch, witnesses, core, low, high))
        return np.concatenate(remaining)

    def _past(
        self,
        candidates: np.ndarray,
        witnesses: np.ndarray,
        witness_core: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that have no valid witness among `witnesses`."""
        points = self.index.points.take(candidates, axis=1)[..., None]
        box_distance = self._gap(candidates, low, high)[:, None]
        # If the witness is nearer than the point to this worst-case corner, it is nearer to every point in the box.
        corner = np.where(points > witnesses, high[..., None], low[..., None])
        nearer = (
            squared_distance(witnesses, corner)
            < squared_distance(points, corner) * TOLERANCE_FACTOR
        )
        in_range = (
            squared_distance(points, witnesses)
            < np.square(box_distance) * TOLERANCE_FACTOR
        )
        dense_enough = witness_core <= np.maximum(
            self.core[candidates, None], box_distance
        )
        return candidates[~(nearer & in_range & dense_enough).any(axis=1)]

    def _gap(
        self, candidates: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(
            squared_box_distance(self.index.points.take(candidates, axis=1), low, high)
        )
