"""Exact k-nearest-neighbour (k-NN) search.

Each query first searches its own cell, which gives an upper bound on the distance to its true neighbours. It then
searches only the other cells that intersect that radius. For most queries there are none.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from tillstar.clustering.cells import Cells, get_coordinates, with_columns
from tillstar.clustering.geometry import PointIndex
from tillstar.functions import alias_columns
from tillstar.operators.relational import union_all
from tillstar.scratch import materialize, materialize_and_measure

KNN_RESULT_FIELDS = [
    StructField("nearest_id", LongType()),
    StructField("distances", ArrayType(DoubleType())),
]
CANDIDATE_CELLS_FIELD = StructField("visits", ArrayType(IntegerType()))


def core_distances(cells: Cells, points: DataFrame, k: int) -> DataFrame:
    """Add `cell`, `nearest_distance` and `core`, the distance to the `k`-th nearest other row.

    Expects the output of `distinct_points`; duplicates count as neighbours at distance 0. A distance is infinite if
    there are too few neighbours.
    """
    points = cells.assign(points)
    columns = points.columns

    def search_cell(cell_points: pa.Table) -> pa.Table:
        return _query_local_cell(cells, cell_points.select(columns), cell_points, k + 1)

    local_results = cells.grouped(points).applyInArrow(
        search_cell,
        StructType([*points.schema, *KNN_RESULT_FIELDS, CANDIDATE_CELLS_FIELD]),
    )
    distances = col("distances")
    return _refine_across_cells(cells, local_results, k + 1).select(
        *columns, *alias_columns(nearest_distance=distances[1], core=distances[k])
    )


def nearest_points(cells: Cells, points: DataFrame, queries: DataFrame) -> DataFrame:
    """Add each query's `nearest_id` in `points` and the `distance` to it. Both inputs come from `distinct_points`."""
    assigned_points = materialize(cells.assign(points))
    assigned_queries = materialize(cells.assign(queries))
    columns = assigned_queries.columns

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        return _query_local_cell(cells, cell_queries.select(columns), cell_points, 1)

    local_results = _query_cells(
        cells,
        assigned_queries,
        assigned_points,
        search_cell,
        StructType(
            [*assigned_queries.schema, *KNN_RESULT_FIELDS, CANDIDATE_CELLS_FIELD]
        ),
    )
    return _refine_across_cells(cells, local_results, 1, assigned_points).select(
        *queries.columns, "nearest_id", col("distances")[0].alias("distance")
    )


def _refine_across_cells(
    cells: Cells, local_results: DataFrame, k: int, points: DataFrame | None = None
) -> DataFrame:
    """Search each query's remaining candidate cells and merge the matches into its local results."""
    local_results, metrics = materialize_and_measure(
        local_results, visits=F.sum(size("visits"))
    )
    if not metrics["visits"]:
        return local_results

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        nearest_ids, distances = _search(
            cells, cell_queries, cell_points, k, cell_queries["radius"].to_numpy()
        )
        return pa.table(
            {
                "id": cell_queries["id"],
                "nearest_id": nearest_ids,
                "distances": _to_list_array(distances),
            }
        )

    radius = array_max("distances").alias("radius")
    queries = local_results.select(
        "id", *cells.axes, radius, explode("visits").alias("cell")
    )
    closest = struct(col("distances")[0].alias("distance"), "nearest_id")
    remote_results = (
        _query_cells(
            cells,
            queries,
            points or local_results,
            search_cell,
            StructType([queries.schema["id"], *KNN_RESULT_FIELDS]),
        )
        .groupBy("id")
        .agg(
            *alias_columns(
                closest=F.min(closest), further=flatten(collect_list("distances"))
            )
        )
    )
    merged_distances = F.slice(sort_array(concat("distances", "further")), 1, k)
    return local_results.join(remote_results, "id", "left").withColumns(
        {
            "nearest_id": least(closest, "closest")["nearest_id"],
            "distances": coalesce(merged_distances, "distances"),
        }
    )


def _query_cells(
    cells: Cells,
    queries: DataFrame,
    points: DataFrame,
    search_fn: Callable,
    schema: StructType,
) -> DataFrame:
    """Apply `search_fn` to the queries and points of each `cell`. To handle skew, salt queries and replicate points."""

    def search_group(group: pa.Table) -> pa.Table:
        return search_fn(
            group.filter(group["is_guest"].is_valid()),
            group.filter(group["is_guest"].is_null()),
        )

    replica_counts = queries.groupBy("cell").agg(
        ceil(count("*") / cells.sizing.cell_points).alias("copies")
    )
    query_salt = when(col("is_guest"), array(pmod(xxhash64("id"), "copies")))
    salted_rows = (
        union_all(
            [
                queries.withColumn("is_guest", lit(True)),
                points.select("cell", "id", "weight", *cells.axes),
            ]
        )
        .join(broadcast(replica_counts), "cell")
        .withColumn(
            "copy", explode(query_salt.otherwise(sequence(lit(0), col("copies") - 1)))
        )
    )
    return cells.grouped(salted_rows, "copy").applyInArrow(
        search_group, schema.toNullable()
    )


def _query_local_cell(
    cells: Cells, queries: pa.Table, points: pa.Table, k: int
) -> pa.Table:
    nearest_ids, distances = _search(
        cells, queries, points, k, np.full(len(queries), np.inf)
    )
    query, cell = cells.tree.leaves_within(
        get_coordinates(queries, cells.axes), np.square(distances[:, -1])
    )
    remote_pairs = np.flatnonzero(cell != queries["cell"][0].as_py())
    remote_pairs = remote_pairs[query[remote_pairs].argsort()]
    offsets = query[remote_pairs].searchsorted(np.arange(len(queries) + 1))
    candidate_cells = pa.ListArray.from_arrays(
        offsets, cell[remote_pairs].astype(np.int32)
    )
    return with_columns(
        queries,
        nearest_id=nearest_ids,
        distances=_to_list_array(distances),
        visits=candidate_cells,
    )


def _search(
    cells: Cells, queries: pa.Table, points: pa.Table, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's nearest point id and `k` smallest distances, counting every point `weight` times."""
    index = PointIndex(get_coordinates(points, cells.axes))
    neighbours, distances = index.nearest(
        get_coordinates(queries, cells.axes), k, radius
    )
    cumulative_weights = points["weight"].to_numpy()[neighbours].cumsum(axis=1)
    positions = np.column_stack(
        [(cumulative_weights <= rank).sum(axis=1) for rank in range(k)]
    )
    return points["id"].to_numpy()[neighbours[:, 0]], np.take_along_axis(
        distances, positions, axis=1
    )


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )
