"""Outlier detection that separates resellers and incorrect amounts from ordinary density-clustering noise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile,
    struct,
    try_divide,
)

from tillstar.clustering.cells import DEFAULT_SIZING, TaskSizing
from tillstar.clustering.segments import (
    MIN_CLUSTER_SIZE,
    NOISE,
    density_clusters,
    nearest_customers,
)
from tillstar.functions import alias_columns
from tillstar.functions.rules import first_match
from tillstar.operators.orders import find_unit_price_outliers
from tillstar.operators.relational import join_lookup, union_all
from tillstar.operators.rfm import MEASURES, RfmFeatures
from tillstar.scratch import materialize_and_measure

# Tukey fences: a measure is an outlier if it lies more than this many IQRs beyond the quartiles, on a log scale.
ORDERS_FENCE, SPEND_FENCE = 1.5, 3.0
# A value within this factor of the quartiles is never an outlier, however small the IQR is.
MIN_MISPRICING_FACTOR = 5.0


def mispriced_customers(sales: DataFrame, factor: int = 20) -> DataFrame:
    """Return customers with a sale whose unit price differs from the SKU's typical price by more than `factor` times."""
    return (
        sales.join(find_unit_price_outliers(sales, factor), "row_id", "left_semi")
        .select("customer_id")
        .distinct()
    )


def outlier_scores(
    features: RfmFeatures,
    mispriced: DataFrame,
    min_size: int = MIN_CLUSTER_SIZE,
    sizing: TaskSizing = DEFAULT_SIZING,
) -> DataFrame:
    """Score each customer against their own cluster or, for noise, that of the nearest clustered customer.

    `outlier_score` is 1 - (the cluster's mean core distance) / (the customer's reachability distance), floored at 0.
    The reachability distance is the larger of their core distance and their distance to the cluster.

    `verdict` uses thresholds computed over all customers, so a group of outliers is detected even if it forms its own
    cluster: 'reseller' for a high order count, otherwise 'suspect_amount' for an outlying positive spend per order.
    Averaging over many orders can mask one incorrect amount, so `mispriced` customers are also flagged as suspect.
    All other customers are labelled 'member' or 'noise'.
    """
    order_count = col("frequency")
    avg_order_value = try_divide(col("monetary").cast("double"), "frequency")
    customers, metrics = materialize_and_measure(
        density_clusters(features, min_size, sizing).withColumn(
            "is_noise", col("cluster") == NOISE
        ),
        members=count_if(~col("is_noise")),
        orders=_inlier_bounds(order_count, ORDERS_FENCE),
        per_order=_inlier_bounds(avg_order_value, SPEND_FENCE),
    )
    members = customers.where("not is_noise")
    noise = customers.where("is_noise").drop("cluster")
    noise = nearest_customers(members, metrics["members"], noise, sizing)
    assignments = union_all([members.withColumn("distance", lit(0.0)), noise])
    assignments = join_lookup(
        assignments, mispriced.withColumn("is_mispriced", lit(True)), "customer_id"
    )

    cluster_stats = members.groupBy("cluster").agg(avg("core").alias("usual_core"))
    reachability = greatest("core", "distance")
    mean_core = col("usual_core")
    score = first_match(
        [
            (reachability > mean_core, 1 - mean_core / reachability),
            (reachability <= mean_core, 0.0),
        ]
    )
    verdict = first_match(
        [
            (order_count > metrics["orders"][1], "reseller"),
            (
                (avg_order_value > 0) & ~avg_order_value.between(*metrics["per_order"])
                | col("is_mispriced"),
                "suspect_amount",
            ),
            (col("is_noise"), "noise"),
        ],
        "member",
    )
    return join_lookup(assignments, cluster_stats, "cluster").select(
        "customer_id",
        *MEASURES,
        *alias_columns(
            nearest_cluster="cluster",
            cluster_distance="distance",
            outlier_score=score,
            verdict=verdict,
        ),
    )


def _inlier_bounds(value: Column, iqr_multiplier: float) -> Column:
    """Aggregate positive values into lower and upper inlier bounds. Rounding the logs keeps aggregation state small."""
    q1, q3 = (percentile(F.round(log(value), 2), quantile) for quantile in (0.25, 0.75))
    margin = greatest(iqr_multiplier * (q3 - q1), log(lit(MIN_MISPRICING_FACTOR)))
    return struct(exp(q1 - margin), exp(q3 + margin))
