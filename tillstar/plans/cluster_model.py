"""A persisted clustering model that assigns new customers to existing clusters without refitting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from tillstar.clustering.segments import density_clusters, nearest_customers
from tillstar.functions import alias_columns
from tillstar.operators.orders import deduplicate_deliveries
from tillstar.operators.rfm import (
    Z_SCORES,
    compute_dated_metrics,
    scaling_aggregates,
    standardize,
    with_z_scores,
)
from tillstar.scratch import materialize
from tillstar.sinks.tables import SnapshotTable


def compute_new_customer_metrics(
    sales: DataFrame, exports: DataFrame, as_of: date
) -> DataFrame:
    """Compute RFM metrics for customers who appear in the exports but not in the Sales sheet."""
    deduplicated = deduplicate_deliveries(
        exports.select("row_id", "customer_id", "order_id", "sale_ts", "amount")
    )
    return compute_dated_metrics(deduplicated, as_of).join(
        sales.select("customer_id").distinct(), "customer_id", "left_anti"
    )


class ClusterModel:
    """Stores known customers' z-scores and labels, with scaling parameters as a constant column so they stay in sync."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def fit(self, metrics: DataFrame) -> None:
        features = standardize(metrics)
        scale = struct(
            *(
                lit(value).cast("double").alias(name)
                for name, value in features.scale.items()
            )
        )
        metadata = alias_columns(
            scale=scale, customers=lit(features.count).cast("bigint")
        )
        self.table.replace(
            density_clusters(features).select(
                "customer_id", *Z_SCORES, "cluster", *metadata
            )
        )

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Assign each customer the `cluster` of the nearest known customer, with `nearest_customer_id` and `distance`."""
        known_customers = self.table.read()
        metadata = known_customers.select("scale", "customers").first()
        scale, count = (
            (metadata.scale.asDict(), metadata.customers)
            if metadata
            else (dict.fromkeys(scaling_aggregates()), 0)
        )
        return nearest_customers(
            known_customers, count, with_z_scores(materialize(metrics), scale)
        ).drop(*Z_SCORES)
