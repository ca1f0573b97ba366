"""Connected components of a graph given as an edge list with integer node ids.

The graph is contracted until it fits in one task: first within each batch of edges, then by merging every node into
its neighbour of lowest random priority, which removes a constant fraction of the nodes per iteration for any topology
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize, materialize_and_measure

# Maximum number of edges in a contracted graph for it to be processed in a single task.
MAX_LINKS_PER_TASK = 500_000

LABEL_SCHEMA = "id bigint, label bigint"


class DisjointSets:
    """Union-find over the integers in `range(size)`, for use within a single task."""

    def __init__(self, size: int):
        self.parent = list(range(size))

    def find(self, item: int) -> int:
        parent = self.parent
        while parent[item] != item:
            parent[item] = item = parent[parent[item]]
        return item

    def join(self, target: int, source: int) -> bool:
        """Merge two sets under the root of `target`. Return False if they were already the same set."""
        target = self.find(target)
        source = self.find(source)
        self.parent[source] = target
        return target != source

    def roots(self) -> np.ndarray:
        roots = np.array(self.parent, dtype=np.int64)
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        return roots


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return (`id`, `component`) for every node connected to another by an edge (`a`, `b`) in `links`.

    Each component is identified by its minimum node id.
    """
    batch_labels = materialize(
        links.select("a", "b").where("a != b").mapInArrow(_label_batches, LABEL_SCHEMA)
    )
    labels = materialize(batch_labels.groupBy("id").agg(F.min("label").alias("label")))
    links = join_lookup(
        batch_labels.withColumnRenamed("label", "a"),
        labels.withColumnRenamed("label", "b"),
        "id",
    )
    links, edge_count = _deduplicate_edges(links)

    label_mappings = [labels]
    needs_contraction = edge_count > max_edges_per_task
    while edge_count > max_edges_per_task:
        label_mappings.append(
            materialize(_label_by_min_neighbour(links, seed=len(label_mappings)))
        )
        links, edge_count = _deduplicate_edges(relabel_edges(links, label_mappings[-1]))
    if edge_count:
        label_mappings.append(
            links.groupBy(lit(True)).applyInArrow(_label_components, LABEL_SCHEMA)
        )

    labels = label_mappings.pop()
    for previous_labels in reversed(label_mappings):
        joined = join_lookup(previous_labels, labels.toDF("label", "later"), "label")
        labels = joined.select("id", coalesce("later", "label").alias("label"))
    if label_mappings:
        labels = materialize(labels)
    if not needs_contraction:
        return labels.withColumnRenamed("label", "component")
    # Unlike the other steps, randomized contraction does not label a component with its minimum id.
    return join_lookup(
        labels, labels.groupBy("label").agg(F.min("id").alias("component")), "label"
    ).drop("label")


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, with the source node as `id` and the destination as `other`."""
    directions = array(
        struct(*alias_columns(id="a", other="b")),
        struct(*alias_columns(id="b", other="a")),
    )
    return links.select("*", inline(directions))


def relabel_edges(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, ordered so that `a` < `b`, and drop self-loops."""
    for endpoint in ("a", "b"):
        links = join_lookup(links, labels.toDF(endpoint, f"_{endpoint}"), endpoint)
    endpoints = {"a": least("_a", "_b"), "b": greatest("_a", "_b")}
    return links.where("_a != _b").withColumns(endpoints).drop("_a", "_b")


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    edges, metrics = materialize_and_measure(
        links.select("a", "b").where("a != b").distinct(), links=count("*")
    )
    return edges, metrics["links"]


def _label_by_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    src, dst = (
        struct(*alias_columns(priority=xxhash64(node, lit(seed)), node=node))
        for node in ("id", "other")
    )
    return (
        symmetrize_edges(links)
        .groupBy("id")
        .agg(F.min(least(src, dst))["node"].alias("label"))
    )


def _label_components(links: pa.Table) -> pa.Table:
    ids, endpoint_indices = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    sets = DisjointSets(len(ids))
    for a, b in zip(*map(memoryview, endpoint_indices.reshape(2, -1)), strict=True):
        sets.join(*sorted((sets.find(a), sets.find(b))))
    return pa.table({"id": ids, "label": ids[sets.roots()]})


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _label_components(pa.Table.from_batches([batch])).to_batches()
