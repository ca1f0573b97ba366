"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import sketches
from tillstar.operators.rfm import compute_dated_metrics
from tillstar.scratch import new_scratch_path
from tillstar.sinks.tables import AppendTable
from tillstar.sources.landed import Landed


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quintile cut points of each RFM metric."""
    return sketches.estimate_rfm_cut_points(
        compute_dated_metrics(Landed(spark, data_dir).sales)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly buyer sketches per category and use them to estimate monthly, yearly and all-time distinct buyers."""
    landed = Landed(spark, data_dir)
    sketch_table = AppendTable(spark, new_scratch_path(spark, "buyer-sketches"))
    sketch_table.append(
        sketches.build_monthly_buyer_sketches(landed.sales, landed.products)
    )
    return sketches.estimate_buyers_per_period(sketch_table.read())


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs that appear on at least 0.5% of a month's order lines, with estimated counts."""
    return sketches.estimate_best_sellers(Landed(spark, data_dir).sales)
