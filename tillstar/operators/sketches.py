"""Approximate aggregations using bounded-size sketches, for when exact results do not justify the shuffle cost."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import month_key, month_number, month_start
from tillstar.functions.text import null_to_empty
from tillstar.operators.catalogue import join_product_attributes
from tillstar.operators.customers import filter_identified_customers
from tillstar.operators.relational import stack_columns
from tillstar.operators.rfm import MEASURES


def estimate_rfm_cut_points(
    metrics: DataFrame,
    percentiles: Sequence[int] = (20, 40, 60, 80),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each RFM metric, with a relative rank error of at most 1 / `accuracy`."""
    cut_points = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        metrics.select(
            stack_columns(
                "measure",
                "value",
                {name: col(name).cast("double") for name in MEASURES},
            )
        )
        .groupBy("measure")
        .agg(
            *alias_columns(
                customer_count=count("*"),
                cuts=map_from_arrays(lit(list(percentiles)), cut_points),
            )
        )
        .select("*", explode("cuts").alias("percentile", "cut_value"))
        .select("measure", "percentile", "customer_count", "cut_value")
    )


def build_monthly_buyer_sketches(
    sales: DataFrame, products: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month (2**precision registers, 0.8% error by default).

    Sketches are built per SKU and then merged per category, which avoids joining individual sales rows.
    """
    sku_sketches = (
        filter_identified_customers(sales)
        .where(col("sale_ts").isNotNull())
        .groupBy("sku", month_number("sale_ts").alias("month"))
        .agg(
            *alias_columns(
                row_count=count("*"), buyers=hll_sketch_agg("customer_id", precision)
            )
        )
    )
    return (
        join_product_attributes(sku_sketches, products, "category")
        .groupBy(
            *alias_columns(
                category=null_to_empty("category"),
                month=month_key(month_start("month")),
            )
        )
        .agg(
            *alias_columns(row_count=F.sum("row_count"), buyers=hll_union_agg("buyers"))
        )
    )


def estimate_buyers_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, year and 'all' time from `build_monthly_buyer_sketches`."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                buyers=hll_sketch_estimate(hll_union_agg("buyers")),
            )
        )
    )


def estimate_best_sellers(
    sales: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find SKUs that appear in at least `min_share` of a month's rows, using one frequent-items sketch per month.

    The count error is below `tolerance / 2` times the month's row count. A threshold of `min_share - tolerance / 2`
    therefore includes every SKU that reaches `min_share`, and none that falls short by `tolerance` or more.
    """
    # The sketch's error is at most 3.5 / map size, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / (tolerance / 2))
    top_k = call_function(
        "approx_top_k",
        col("sku"),
        lit(math.ceil(1 / (min_share - tolerance))),
        lit(max_items_tracked),
    )
    return (
        sales.where(col("sale_ts").isNotNull() & (col("sku") != ""))
        .groupBy(month_number("sale_ts").alias("month"))
        .agg(*alias_columns(month_rows=count("*"), top=top_k))
        .select(
            month_key(month_start("month")).alias("month"), "month_rows", inline("top")
        )
        .where(col("count") >= col("month_rows") * (min_share - tolerance / 2))
        .select(
            "month",
            col("item").alias("sku"),
            "month_rows",
            col("count").alias("estimated_rows"),
        )
    )
