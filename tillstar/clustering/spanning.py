"""Minimum spanning tree (MST) of a reachability graph.

Each cell first finalises the edges that are in the MST regardless of other cells. The remaining edges connect only
border points, and Boruvka iterations contract that graph until it fits in a single task.
"""

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillstar.clustering.cells import Cells
from tillstar.functions import alias_columns
from tillstar.operators.components import (
    DisjointSets,
    symmetrize_edges,
    connected_components,
    relabel_edges,
)
from tillstar.operators.relational import union_all
from tillstar.scratch import materialize, materialize_and_measure

# Edge length and original endpoints. Every stage breaks ties by this key, so the selected edges form a single tree.
EDGE_SORT_KEY = ("distance", "low", "high")
SORTED_LINKS_SCHEMA = (
    "a bigint, b bigint, distance double, low bigint, high bigint, settled boolean"
)


def assign_links_to_cells(links: DataFrame) -> DataFrame:
    """Return one row per link and incident `cell`. For cross-cell links, `border` is the endpoint in that cell."""
    cell = col("cell")
    is_cross_cell = col("cell_a") != col("cell_b")
    return (
        links.withColumn("cell", explode(array_distinct(F.array("cell_a", "cell_b"))))
        .withColumn(
            "border",
            when(
                is_cross_cell, when(cell == col("cell_a"), col("a")).otherwise(col("b"))
            ),
        )
        .drop("cell_a", "cell_b")
    )


def shortest_links(links: DataFrame, *sort_cols: str) -> DataFrame:
    """Return each node's minimum link by `sort_cols`, as the node `id`, the `other` endpoint and the sort columns."""
    return (
        symmetrize_edges(links)
        .groupBy("id")
        .agg(F.min(struct(*sort_cols, "other")).alias("link"))
        .select("id", "link.*")
    )


def spanning_tree(cells: Cells, links: DataFrame) -> DataFrame:
    """Return the edges (`distance`, `low`, `high`) of a minimum spanning tree of `reachability_links`."""
    links = assign_links_to_cells(
        links.select("*", *alias_columns(low=least("a", "b"), high=greatest("a", "b")))
    )
    local_edges, metrics = materialize_and_measure(
        cells.grouped(links).applyInArrow(_run_local_kruskal, SORTED_LINKS_SCHEMA),
        open=count_if(~col("settled")),
    )
    mst_parts = [local_edges.where("settled")]
    links = local_edges.where("not settled")

    while metrics["open"] > cells.sizing.task_links:
        min_edges = materialize(shortest_links(links, *EDGE_SORT_KEY))
        mst_parts.append(min_edges.select(*EDGE_SORT_KEY).distinct())
        components = connected_components(
            min_edges.select(*alias_columns(a="id", b="other")), cells.sizing.task_links
        )
        contracted = (
            relabel_edges(links, materialize(components))
            .groupBy("a", "b")
            .agg(F.min(struct(*EDGE_SORT_KEY)).alias("edge"))
        )
        links, metrics = materialize_and_measure(
            contracted.select("a", "b", "edge.*"), open=count("*")
        )

    remaining_edges = links.withColumn("border", lit(None).cast("bigint"))
    mst_parts.append(
        remaining_edges.groupBy(lit(True)).applyInArrow(
            _run_local_kruskal, SORTED_LINKS_SCHEMA
        )
    )
    return union_all(part.select(*EDGE_SORT_KEY) for part in mst_parts)


def _run_local_kruskal(links: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm on one partition of the graph.

    An edge is marked `settled` if either component it connects has no border point. Otherwise a path through other
    partitions may be shorter, so it is emitted for the next stage as an edge between a border point of each component.
    """
    cross_edges = links.filter(links["border"].is_valid())
    internal_edges = links.filter(links["border"].is_null()).sort_by(
        [(name, "ascending") for name in EDGE_SORT_KEY]
    )
    ids, endpoints = np.unique(
        [internal_edges["a"].to_numpy(), internal_edges["b"].to_numpy()],
        return_inverse=True,
    )
    on_border = np.isin(ids, cross_edges["border"].to_numpy())

    components = DisjointSets(len(ids))
    roots = array("q")
    for edge in zip(*map(memoryview, endpoints.reshape(2, -1)), strict=True):
        a, b = map(components.find, edge)
        roots.extend((a, b) if on_border[a] else (b, a))
        components.join(*roots[-2:])
    parent_roots, child_roots = np.array(roots, dtype=np.int64).reshape(-1, 2).T

    edge_cols = {name: internal_edges[name] for name in EDGE_SORT_KEY}
    local_edges = pa.table(
        {
            "a": ids[parent_roots],
            "b": ids[child_roots],
            **edge_cols,
            "settled": ~on_border[child_roots],
        }
    )
    cross_edges = cross_edges.filter(
        cross_edges["border"].to_numpy() == cross_edges["a"].to_numpy()
    ).select(["a", "b", *EDGE_SORT_KEY])
    return pa.concat_tables(
        [
            local_edges.filter(parent_roots != child_roots),
            cross_edges.append_column("settled", pa.repeat(False, len(cross_edges))),
        ]
    )
