"""Stability-based cluster selection on a reachability graph (Campello, Moulavi and Sander, 2013).

With links sorted by ascending distance, the hierarchy is a sequence of merges. Four values summarise each merged
component: its `size`, the link distance `level` at which it formed, the `stability` accumulated by its active cluster,
and the `best` total stability of its finalised sub-clusters. When two components of at least the minimum size merge,
their clusters are finalised, and each is selected over its sub-clusters if it is at least as stable.

Merging a component needs no data from outside it, so the graph can be contracted in stages:

1. Each cell merges the components that do not touch its border.
2. While the graph is large, whole basins are merged using joins and running sums (see `basins`).
3. A single task merges the remaining graph, whose size is bounded.

Each stage records the `parent` a node was merged into and its currently selected `cluster`. A larger cluster selected
later overrides an earlier one. The root is never finalised, so it is never selected.
"""

from array import array
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, greatest, lit, rint

from tillstar.clustering.basins import LINK, SUMMARY, merge_basins
from tillstar.clustering.cells import Cells, union_tables
from tillstar.clustering.spanning import assign_links_to_cells
from tillstar.functions import alias_columns
from tillstar.operators.components import DisjointSets
from tillstar.operators.relational import join_lookup, union_all
from tillstar.scratch import materialize_and_measure

REDUCED_SCHEMA = (
    "id bigint, parent bigint, cluster bigint, size bigint, level double, stability double, best double, "
    "a bigint, b bigint, distance double"
)

# Round distances to 1 / LEVEL_RESOLUTION so links that differ only by floating-point error merge at the same level.
LEVEL_RESOLUTION = 1e12
# Replaces the zero distance between duplicate points, whose density would be infinite.
MIN_LEVEL = 1e-30


def select_clusters(
    cells: Cells, points: DataFrame, links: DataFrame, min_size: int
) -> DataFrame:
    """Return (`id`, `cluster`) for each point. `cluster` is the id of one of its members, or null for noise."""

    def merge_region(region: pa.Table) -> pa.Table:
        return _merge_region(region, min_size)

    initial_summary = alias_columns(
        size="weight",
        level=_distance_to_level("core"),
        stability=lit(0.0),
        best=lit(0.0),
    )
    graph = union_all(
        [
            points.select("cell", "id", *initial_summary),
            assign_links_to_cells(
                links.withColumn("distance", _distance_to_level("distance"))
            ),
        ]
    )
    reduced, metrics = materialize_and_measure(
        cells.grouped(graph).applyInArrow(merge_region, REDUCED_SCHEMA),
        links=count("a"),
    )
    is_membership = col("parent").isNotNull()
    graph = reduced.where(~is_membership)
    stages = [reduced.where(is_membership)]
    if metrics["links"] > cells.sizing.task_links:
        graph, basin_stages = merge_basins(graph, min_size, cells.sizing.task_links)
        stages += basin_stages

    remaining_graph = graph.select(
        "id", *SUMMARY, *LINK, lit(None).cast("bigint").alias("border")
    )
    labels = (
        remaining_graph.groupBy(lit(True))
        .applyInArrow(merge_region, REDUCED_SCHEMA)
        .where(is_membership)
    )
    for stage in reversed(stages):
        parent_labels = labels.where(col("cluster").isNotNull()).select(
            *alias_columns(parent="id", above="cluster")
        )
        labels = join_lookup(stage, parent_labels, "parent").select(
            "id", coalesce("above", "cluster").alias("cluster")
        )
    return labels


def _distance_to_level(distance_col: str) -> Column:
    return greatest(
        rint(col(distance_col) * LEVEL_RESOLUTION) / LEVEL_RESOLUTION, lit(MIN_LEVEL)
    )


def _merge_region(region: pa.Table, min_size: int) -> pa.Table:
    """Merge a region's nodes by ascending link distance. Merges with a border point are deferred and kept as links.

    Per-node and per-link state is stored in flat arrays, as Python objects would use several times the memory.
    """
    hierarchy = _Hierarchy(region, min_size)
    ids = hierarchy.ids
    border_links = region.select([*LINK, "border"]).filter(region["border"].is_valid())
    on_border = memoryview(np.isin(ids, border_links["border"].to_numpy()))

    deferred_links = array("d")
    for level, root, components in _iter_merges(region, ids, on_border):
        if on_border[root]:
            deferred_links.extend(
                value
                for component in components
                if component != root
                for value in (root, component, level)
            )
        else:
            hierarchy.merge(level, root, components)

    parent, cluster = hierarchy.memberships()
    roots = np.unique(parent)
    summaries = {name: np.asarray(getattr(hierarchy, name))[roots] for name in SUMMARY}
    a, b, distance = np.asarray(deferred_links).reshape(-1, 3).T
    return union_tables(
        pa.table(
            {
                "id": ids,
                "parent": ids[parent],
                "cluster": pa.array(ids[cluster], mask=cluster < 0),
            }
        ),
        pa.table({"id": ids[roots], **summaries}),
        pa.table(
            {
                "a": ids[a.astype(np.int64)],
                "b": ids[b.astype(np.int64)],
                "distance": distance,
            }
        ),
        border_links.filter(
            border_links["border"].to_numpy() == border_links["a"].to_numpy()
        ).select(LINK),
    )


def _iter_merges(
    region: pa.Table, ids: np.ndarray, on_border: memoryview
) -> Iterator[tuple[float, int, list[int]]]:
    """Yield (level, new root, previous roots) per set of components joined at one level. Border points remain roots."""
    is_internal = pc.and_(region["a"].is_valid(), region["border"].is_null())
    levels = region["distance"].filter(is_internal).to_numpy()
    order = levels.argsort(kind="stable")
    endpoints = (
        memoryview(ids.searchsorted(region[name].filter(is_internal).to_numpy())[order])
        for name in ("a", "b")
    )
    sets = DisjointSets(len(ids))
    for level, tied_links in groupby(
        zip(memoryview(levels[order]), *endpoints, strict=True), lambda link: link[0]
    ):
        root_pairs = [(sets.find(a), sets.find(b)) for _, a, b in tied_links]
        for a, b in root_pairs:
            sets.join(*((a, b) if on_border[sets.find(a)] else (b, a)))
        components_by_root: dict[int, list[int]] = {}
        for component in {component for pair in root_pairs for component in pair}:
            components_by_root.setdefault(sets.find(component), []).append(component)
        yield from (
            (level, root, components)
            for root, components in components_by_root.items()
            if len(components) > 1
        )


class _Hierarchy:
    """Component summaries for one region, indexed by root node, and their merge history."""

    def __init__(self, region: pa.Table, min_size: int):
        is_node = region["id"].is_valid()
        order = region["id"].filter(is_node).to_numpy().argsort(kind="stable")
        self.ids, *summaries = (
            region[name].filter(is_node).to_numpy()[order] for name in ("id", *SUMMARY)
        )
        self.size, self.level, self.stability, self.best = map(memoryview, summaries)
        self.min_size = min_size
        # Merge history: one entry per component in each merge, with the root's entry first.
        self.roots = array("i")
        self.parts = array("i")
        self.was_preferred = array("b")

    def merge(self, level: float, root: int, components: list[int]) -> None:
        clusters = [
            node
            for node in components
            if self.size[node] >= self.min_size and self.level[node] < level
        ]
        for node in clusters:
            self.stability[node] += self.size[node] * (1 / self.level[node] - 1 / level)
        if len(clusters) == 1:
            selected = set()
            stability = self.stability[clusters[0]]
            best = self.best[clusters[0]]
        else:
            selected = {
                node for node in clusters if self.stability[node] >= self.best[node]
            }
            stability = 0.0
            best = sum(
                (max(self.stability[node], self.best[node]) for node in clusters), 0.0
            )
        self.size[root] = sum(self.size[node] for node in components)
        self.level[root], self.stability[root], self.best[root] = level, stability, best
        for node in sorted(components, key=lambda node: node != root):
            self.roots.append(root)
            self.parts.append(node)
            self.was_preferred.append(node in selected)

    def memberships(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's final root and the root of the largest selected cluster containing it (-1 if none)."""
        parent = memoryview(np.arange(len(self.ids)))
        cluster = memoryview(np.full(len(self.ids), -1))
        for root, node, is_selected in zip(
            *map(reversed, (self.roots, self.parts, self.was_preferred)), strict=True
        ):
            parent[node] = parent[root]
            cluster[node] = node if cluster[root] < 0 and is_selected else cluster[root]
        return np.asarray(parent), np.asarray(cluster)
