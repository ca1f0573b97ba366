"""k-means segmentation, a baseline for the density clusters that labels no customer as noise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    sqrt,
)

from tillstar.functions import alias_columns
from tillstar.operators.rfm import Z_SCORES, RfmFeatures

Centre = Sequence[float]


def kmeans_segments(features: RfmFeatures) -> DataFrame:
    """Assign each customer to the nearest of up to eight centroids, adding `cluster` and `distance`.

    Clusters are numbered in order of their lowest customer id. Instead of random initialisation, Lloyd's algorithm
    starts from the eight groups formed by splitting each measure at its mean. The result is therefore independent of
    partitioning and at least as compact as those groups. Iterates until the centroids converge.
    """
    customers = features.customers.select("customer_id", *Z_SCORES)
    groups = _compute_centroids(customers, array(*(col(name) > 0 for name in Z_SCORES)))
    # Check the full history so the loop also terminates if rounding makes two assignments oscillate.
    history = []
    while (centroids := [group["centre"] for group in groups]) not in history:
        history.append(centroids)
        groups = _compute_centroids(customers, _nearest_centroid(centroids)["centre"])

    nearest = _nearest_centroid(history[-1])
    cluster = (
        array_position(
            lit([group["group"] for group in groups]).cast("array<int>"),
            nearest["centre"],
        )
        - 1
    )
    return customers.select(
        "*",
        *alias_columns(
            cluster=cluster.cast("int"), distance=sqrt(nearest["squared_distance"])
        ),
    )


def _compute_centroids(customers: DataFrame, group_key: Column) -> list[dict]:
    """Collect the centroid of each group (at most eight), ordered by lowest customer id."""
    centroid = array(*(F.round(avg(name), 10) for name in Z_SCORES))
    summaries = customers.groupBy(group_key.alias("group")).agg(
        *alias_columns(first_member=F.min("customer_id"), centre=centroid)
    )
    return sorted(
        (row.asDict() for row in summaries.collect()),
        key=lambda row: row["first_member"],
    )


def _nearest_centroid(centroids: Sequence[Centre]) -> Column:
    """Build a native SQL expression for the `squared_distance` to the nearest centroid and its index, `centre`."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance_sql = " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(Z_SCORES, centroid, strict=True)
        )
        candidates.append(
            expr(f"struct({distance_sql} AS squared_distance, {index} AS centre)")
        )
    return array_min(
        array(*candidates).cast("array<struct<squared_distance: double, centre: int>>")
    )
