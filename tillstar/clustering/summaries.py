"""Fast approximate density clustering using grid summaries (based on Breunig et al., "Data Bubbles", 2001)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    sqrt,
    struct,
    var_pop,
)

from tillstar.clustering.cells import DEFAULT_SIZING, Cells, TaskSizing
from tillstar.clustering.neighbours import core_distances
from tillstar.clustering.reachability import reachability_links
from tillstar.clustering.segments import MIN_CLUSTER_SIZE, renumber_clusters
from tillstar.clustering.selection import select_clusters
from tillstar.functions import alias_columns
from tillstar.operators.relational import join_lookup
from tillstar.operators.rfm import MEASURES, Z_SCORES, RfmFeatures
from tillstar.scratch import materialize, materialize_and_measure

# The width of a grid square, in standard deviations.
GRID_RESOLUTION = 1 / 64


def summary_clusters(
    features: RfmFeatures,
    resolution: float = GRID_RESOLUTION,
    min_size: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Cluster one summary per non-empty grid square and assign its label to all its `summary_size` customers.

    A summary holds the count, centroid and extent of its customers. Structure finer than `resolution` is lost, but the
    number of summaries is bounded by the occupied grid squares, regardless of the number of customers.
    """
    grid_key = struct(*(floor(col(name) / resolution).alias(name) for name in Z_SCORES))
    customers = features.customers.withColumn("square", grid_key)
    # Round to remove floating-point noise that depends on summation order.
    centroid = {name: F.round(avg(name), 10) for name in Z_SCORES}
    extent = F.round(sqrt(2 * sum(map(var_pop, Z_SCORES))), 8)
    aggregations = alias_columns(
        id=F.min("customer_id"), weight=count("*"), extent=extent, **centroid
    )
    summaries, metrics = materialize_and_measure(
        customers.groupBy("square").agg(*aggregations), count=count("*")
    )

    cells = Cells.fit(summaries, Z_SCORES, metrics["count"], sizing)
    points = core_distances(cells, summaries.drop("square"), min_size)
    # A summary's customers are not identical points, so put a lower bound on its core distance. If it appeared denser
    # than its links, a fully occupied grid would fragment into separate clusters.
    points = materialize(
        points.withColumn("core", greatest("core", resolution + col("extent") / 2))
    )
    labels = select_clusters(cells, points, reachability_links(cells, points), min_size)
    labelled = summaries.join(labels, "id").select(
        "square", "cluster", *alias_columns(customer_id="id", summary_size="weight")
    )
    labelled = renumber_clusters(materialize(labelled)).drop("customer_id")
    return join_lookup(customers, labelled, "square").select(
        "customer_id", *MEASURES, "cluster", "summary_size"
    )
