"""Density-based clustering of customers by recency, frequency and spend, with derived segments and metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillstar.clustering.cells import DEFAULT_SIZING, Cells, TaskSizing, distinct_points
from tillstar.clustering.neighbours import core_distances, nearest_points
from tillstar.clustering.reachability import reachability_links
from tillstar.clustering.selection import LEVEL_RESOLUTION, select_clusters
from tillstar.clustering.spanning import spanning_tree
from tillstar.functions import alias_columns
from tillstar.operators.components import connected_components
from tillstar.operators.ordering import with_row_number
from tillstar.operators.relational import join_lookup
from tillstar.operators.rfm import Z_SCORES, RfmFeatures, profile_groups
from tillstar.scratch import materialize, self_cleaning

MIN_CLUSTER_SIZE = 10
NOISE = -1


def _partition_points(
    features: RfmFeatures, k: int, sizing: TaskSizing
) -> tuple[Cells, DataFrame]:
    """Deduplicate customer feature vectors, partition them into cells and compute their core distances."""
    cells = Cells.fit(features.customers, Z_SCORES, features.count, sizing)
    points = distinct_points(features.customers, Z_SCORES, "customer_id")
    return cells, materialize(core_distances(cells, points, k))


def renumber_clusters(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Renumber each group's `cluster` ids from 0, ordered by lowest customer id. Null becomes the noise label."""
    clusters = customers.where(col("cluster").isNotNull()).groupBy(*keys, "cluster")
    cluster_numbers = with_row_number(
        clusters.agg(F.min("customer_id").alias("first_member")),
        "number",
        ["first_member"],
        keys,
    )
    labelled = join_lookup(
        customers, cluster_numbers.drop("first_member"), [*keys, "cluster"]
    )
    return labelled.withColumn(
        "cluster", coalesce(col("number") - 1, lit(NOISE)).cast("int")
    ).drop("number")


@self_cleaning
def _assign_clusters(
    features: RfmFeatures, min_size: int, sizing: TaskSizing
) -> DataFrame:
    """Return customers with their `core` distance and `cluster`, which is an arbitrary id or null for noise."""
    cells, points = _partition_points(features, min_size, sizing)
    clusters = select_clusters(
        cells, points, reachability_links(cells, points), min_size
    )
    labels = points.join(clusters, "id").select(*Z_SCORES, "core", "cluster")
    return join_lookup(features.customers, labels, Z_SCORES)


def density_clusters(
    features: RfmFeatures,
    min_size: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return customers with their HDBSCAN `cluster` and `core` distance to the `min_size`-th nearest neighbour."""
    return renumber_clusters(_assign_clusters(features, min_size, sizing))


def customer_segments(
    features: RfmFeatures,
    min_size: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return the `segment_name` of each customer's density cluster. Noise is named like any other cluster."""
    customers = _assign_clusters(features, min_size, sizing)
    return join_lookup(
        customers, profile_groups(customers, "cluster"), "cluster"
    ).select("customer_id", "segment_name")


def _finite_or_null(distance_col: str) -> Column:
    return when(col(distance_col) < math.inf, col(distance_col))


def isolation(
    features: RfmFeatures,
    k: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return each customer's exact distance to the nearest and `k`-th nearest neighbour, or null if there is none."""
    _, points = _partition_points(features, k, sizing)
    return join_lookup(features.customers, points, Z_SCORES).select(
        "customer_id",
        *alias_columns(
            nearest_distance=_finite_or_null("nearest_distance"),
            core_distance=_finite_or_null("core"),
        )
    )


def cluster_hierarchy(
    features: RfmFeatures,
    k: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Return the customers' mutual reachability minimum spanning tree as merges, numbered by ascending distance."""
    cells, points = _partition_points(features, k, sizing)
    mst_links = spanning_tree(cells, reachability_links(cells, points))
    duplicate_point_links = (
        join_lookup(features.customers, points.where("weight > 1"), Z_SCORES, "inner")
        .where((col("customer_id") != col("id")) & (col("core") < math.inf))
        .select("core", "id", "customer_id")
    )
    merges = mst_links.union(duplicate_point_links).toDF(
        "distance", "customer_a", "customer_b"
    )
    return with_row_number(merges, "merge_no", merges.columns).select(
        "merge_no", "customer_a", "customer_b", "distance"
    )


def density_cut(
    features: RfmFeatures,
    radius: float,
    k: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Cut the hierarchy at `radius` into connected components of customers with at least `k` neighbours within it.

    `cluster_id` is the cluster's lowest customer id. Both it and `cluster_size` are null for all other customers.
    """
    radius += 1 / LEVEL_RESOLUTION
    cells, points = _partition_points(features, k, sizing)
    components = connected_components(
        reachability_links(cells, points, radius), sizing.task_links
    )
    core_points = points.where(col("core") <= radius).join(components, "id", "left")
    core_points = core_points.select(
        *Z_SCORES, "weight", coalesce("component", "id").alias("cluster_id")
    )
    core_points = join_lookup(
        core_points,
        core_points.groupBy("cluster_id").agg(F.sum("weight").alias("cluster_size")),
        "cluster_id",
    )
    return join_lookup(features.customers, core_points, Z_SCORES).select(
        "customer_id", "cluster_id", "cluster_size"
    )


def nearest_customers(
    reference_df: DataFrame,
    reference_count: int,
    query_df: DataFrame,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Add the id, `cluster` and `distance` of the nearest customer in `reference_df` to each row of `query_df`."""
    if not reference_count:
        column_types = {
            "distance": "double",
            "nearest_customer_id": "bigint",
            "cluster": reference_df.schema["cluster"].dataType,
        }
        return query_df.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    cells = Cells.fit(reference_df, Z_SCORES, reference_count, sizing)
    points, queries = (
        distinct_points(df, Z_SCORES, "customer_id") for df in (reference_df, query_df)
    )
    nearest = nearest_points(cells, points, queries).select(
        *Z_SCORES, "distance", "nearest_id"
    )
    nearest = join_lookup(
        nearest,
        reference_df.select(col("customer_id").alias("nearest_id"), "cluster"),
        "nearest_id",
    )
    return join_lookup(query_df, nearest, Z_SCORES).withColumnRenamed(
        "nearest_id", "nearest_customer_id"
    )
