"""A sparse graph with the same connectivity as the complete mutual reachability graph.

The mutual reachability of two points is the maximum of their distance and their two core distances. Within a cell, the
minimum spanning tree is sufficient. Border points that may link to another cell (see `borders`) are grouped by cell
pair, and the minimum spanning tree of each group provides the links between those two cells.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least

from tillstar.clustering.borders import Atlas, Chain, CellBorderIndex
from tillstar.clustering.cells import Cells, get_coordinates, union_tables, with_columns
from tillstar.clustering.geometry import Links, PointIndex
from tillstar.scratch import materialize

LINKS_SCHEMA = "a bigint, b bigint, distance double, cell_a int, cell_b int"


def reachability_links(
    cells: Cells, points: DataFrame, max_distance: float = math.inf
) -> DataFrame:
    """Return links (`a`, `b`, `distance`, `cell_a`, `cell_b`) between the point ids from `core_distances`.

    At any distance threshold up to `max_distance`, the links give the same connected components as the complete graph.
    """
    is_reachable = (col("core") <= max_distance) & (col("core") < math.inf)
    points = points.where(is_reachable).select("cell", "id", "core", *cells.axes)
    columns = points.columns
    atlas = Atlas.of(cells, points)

    def build_cell_links(cell_points: pa.Table) -> pa.Table:
        index = PointIndex(get_coordinates(cell_points, cells.axes))
        core = cell_points["core"].to_numpy()
        mst = index.spanning_tree(core)
        border_candidates = CellBorderIndex(index, core, atlas, max_distance).exposures(
            cell_points["cell"][0].as_py()
        )
        border_rows = _iter_border_rows(
            cell_points.select(columns), mst, border_candidates
        )
        return union_tables(
            _links_to_table(mst, cell_points["id"], cell_points["cell"]), *border_rows
        )

    def build_border_links(border_points: pa.Table) -> pa.Table:
        index = PointIndex(get_coordinates(border_points, cells.axes))
        mst = index.spanning_tree(
            border_points["core"].to_numpy(), border_points["part"].to_numpy()
        )
        links = _links_to_table(mst, border_points["id"], border_points["home"])
        return links.filter(links["cell_a"].to_numpy() != links["cell_b"].to_numpy())

    schema = f"{LINKS_SCHEMA}, {points.schema.toNullable().toDDL()}, partner int, part bigint"
    cell_results = materialize(
        cells.grouped(points).applyInArrow(build_cell_links, schema)
    )
    links = cell_results.where(col("partner").isNull()).drop(
        *columns, "partner", "part"
    )
    if cells.count > 1:
        border_rows = cell_results.where(col("partner").isNotNull()).select(
            *columns, "partner", "part"
        )
        pair_columns = {
            "home": col("cell"),
            "cell": least("cell", "partner"),
            "partner": greatest("cell", "partner"),
        }
        links = links.union(
            cells.grouped(
                border_rows.withColumns(pair_columns), "partner"
            ).applyInArrow(build_border_links, LINKS_SCHEMA)
        )
    return links.where(col("distance") <= max_distance)


def _links_to_table(
    links: Links, ids: pa.ChunkedArray, cell_ids: pa.ChunkedArray
) -> pa.Table:
    a, b, distance = links
    return pa.table(
        {
            "a": ids.take(a),
            "b": ids.take(b),
            "distance": distance,
            "cell_a": cell_ids.take(a),
            "cell_b": cell_ids.take(b),
        }
    )


def _iter_border_rows(
    cell_points: pa.Table, mst: Links, border_candidates: Iterable[tuple]
) -> Iterator[pa.Table]:
    """Yield the border rows for each `partner` cell.

    Points share a `part` label if they are already connected by local links that no link to the partner cell can
    replace. This avoids recomputing those connections in the cross-cell spanning tree.
    """
    ids = cell_points["id"].to_numpy()
    chain = Chain.of(mst)
    # Yield an empty table first to preserve the schema when the cell has no partner.
    yield with_columns(
        cell_points.slice(0, 0), partner=np.empty(0, np.int32), part=ids[:0]
    )
    for min_distance, partner, indexes in border_candidates:
        partners = np.full(len(indexes), partner, dtype=np.int32)
        yield with_columns(
            cell_points.take(indexes),
            partner=partners,
            part=ids[chain.parts(indexes, min_distance)],
        )
