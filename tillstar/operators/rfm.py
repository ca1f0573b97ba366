"""Customer recency, frequency and monetary value (RFM): metrics, scaling, scoring and segmentation."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    format_string,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import REPORTING_DATE, days_elapsed, midnight
from tillstar.functions.rules import group_segment, score_segment
from tillstar.functions.text import null_to_empty
from tillstar.functions.totals import MONEY_TYPE, to_cents, exact, sum_money
from tillstar.operators.customers import filter_identified_customers
from tillstar.operators.ordering import contains_position, compute_value_positions
from tillstar.operators.relational import global_aggregate, stack_columns
from tillstar.scratch import materialize, materialize_and_measure
from tillstar.session import run_concurrently

MEASURES = ("recency", "frequency", "monetary")
Z_SCORES = ("z_recency", "z_frequency", "z_monetary")
SCORE_LEVELS = 5


def compute_rfm_metrics(sales: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Compute days since the last sale, distinct orders and total amount per customer. Rows are not deduplicated."""
    return (
        filter_identified_customers(sales)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                recency=days_elapsed(F.max("sale_ts"), as_of),
                frequency=count_distinct(null_to_empty("order_id")),
                monetary=sum_money("amount"),
            )
        )
    )


def compute_dated_metrics(sales: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Return `compute_rfm_metrics` for customers with at least one dated row, so all three metrics are present."""
    return compute_rfm_metrics(sales, as_of).where(col("recency").isNotNull())


def scaling_aggregates() -> dict[str, Column]:
    """Return aggregates for each metric's mean and population standard deviation (null if the metric is constant)."""
    aggregates = {}
    for name in MEASURES:
        aggregates[f"mean_{name}"] = try_divide(
            F.sum(name).cast("double"), F.count(name)
        )
        # Round for reproducibility: the low-order bits of the standard deviation depend on aggregation order.
        stddev = format_string("%.12e", stddev_pop(name))
        aggregates[f"deviation_{name}"] = when(F.min(name) < F.max(name), stddev).cast(
            "double"
        )
    return aggregates


def with_z_scores(
    metrics: DataFrame, scale: dict[str, float | None] | None = None
) -> DataFrame:
    """Add z-scores using the `scaling_aggregates` values in `scale`, or columns of the same names if it is None."""
    get_stat = col if scale is None else lambda name: lit(scale[name]).cast("double")
    scores = {
        f"z_{name}": (col(name).cast("double") - get_stat(f"mean_{name}"))
        / get_stat(f"deviation_{name}")
        for name in MEASURES
    }
    return metrics.withColumns(
        {name: coalesce(score, lit(0.0)) for name, score in scores.items()}
    )


@dataclass(frozen=True)
class RfmFeatures:
    """Customer metrics and z-scores, with the customer count and the scaling parameters used."""

    customers: DataFrame
    count: int
    scale: dict[str, float | None]


def standardize(metrics: DataFrame) -> RfmFeatures:
    """Standardize each metric to mean 0 and population standard deviation 1. Constant metrics become 0."""
    metrics, scale = materialize_and_measure(
        metrics, count=F.count("*"), **scaling_aggregates()
    )
    count = scale.pop("count")
    return RfmFeatures(with_z_scores(metrics, scale), count, scale)


def compute_quintile_scores(metrics: DataFrame) -> DataFrame:
    """Compute exact quintile scores from 1 to 5 (best) per metric. Ties share a score, so buckets may be uneven.

    A customer is above the k-th quintile when their value exceeds the one at position ceil(k * n / 5), so twelve exact
    cut points replace a global ranking.
    """
    metrics = materialize(metrics)
    values = metrics.select(
        stack_columns(
            "measure", "value", {name: col(name).cast(MONEY_TYPE) for name in MEASURES}
        )
    )
    cut_points = (
        compute_value_positions(values, ["measure"], "value")
        .withColumn("step", explode(sequence(lit(1), lit(SCORE_LEVELS - 1))))
        .where(contains_position(ceil(col("step") * col("group_rows") / SCORE_LEVELS)))
        .select("measure", "value")
        .collect()
    )
    quintiles = dict.fromkeys(MEASURES, lit(1))
    for measure, cut_point in cut_points:
        quintiles[measure] += (col(measure) > lit(cut_point)).cast("int")
    r = SCORE_LEVELS + 1 - quintiles["recency"]
    f = quintiles["frequency"]
    m = quintiles["monetary"]
    scores = alias_columns(
        r_score=r.cast("tinyint"), f_score=f.cast("tinyint"), m_score=m.cast("tinyint")
    )
    return metrics.select(
        "customer_id", *scores, (100 * r + 10 * f + m).alias("rfm_score")
    )


def assign_rule_segments(metrics: DataFrame) -> DataFrame:
    """Return each customer's quintile scores and rule-based `segment`."""
    segment = score_segment("r_score", "f_score", "m_score")
    return (
        compute_quintile_scores(metrics)
        .drop("rfm_score")
        .withColumn("segment", segment)
    )


def profile_groups(customers: DataFrame, group_column: str) -> DataFrame:
    """Compute per-group and overall metric means, and derive `segment_name` by comparing them."""
    sums = customers.groupBy(group_column).agg(
        F.count("*").alias("customer_count"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )
    totals = struct(
        *(F.sum(name).alias(name) for name in ("customer_count", *MEASURES))
    )
    group_size = col("customer_count")
    overall = col("everyone")
    # Positive if the group mean exceeds the overall mean. Cross-multiply so that equal means give exactly 0.
    scaled_diffs = {
        name: to_cents(name) * exact(overall["customer_count"])
        - to_cents(overall[name]) * exact(group_size)
        for name in MEASURES
    }
    return sums.withColumn("everyone", global_aggregate(sums, totals)).select(
        group_column,
        group_size,
        *(
            (col(name).cast("double") / group_size).alias(f"mean_{name}")
            for name in MEASURES
        ),
        *(
            (overall[name].cast("double") / overall["customer_count"]).alias(
                f"overall_{name}"
            )
            for name in MEASURES
        ),
        group_segment(
            scaled_diffs["recency"] < 0,
            scaled_diffs["frequency"] > 0,
            scaled_diffs["monetary"] > 0,
        ).alias("segment_name"),
    )


def compute_segment_migration(
    sales: DataFrame, from_date: date, to_date: date = REPORTING_DATE
) -> DataFrame:
    """Count customer transitions between rule-based segments, scoring each snapshot only on sales before its date."""

    def compute_segments(as_of: date, alias: str) -> DataFrame:
        history = sales.where(col("sale_ts") < midnight(as_of))
        return assign_rule_segments(compute_rfm_metrics(history, as_of)).select(
            "customer_id", col("segment").alias(alias)
        )

    jobs = partial(compute_segments, from_date, "from_segment"), partial(
        compute_segments, to_date, "to_segment"
    )
    from_segments, to_segments = run_concurrently(sales.sparkSession, *jobs)
    return (
        to_segments.join(from_segments, "customer_id", "left")
        .fillna({"from_segment": "Not yet a customer"})
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customer_count"))
        .withColumn(
            "share",
            col("customer_count")
            / F.sum("customer_count").over(Window.partitionBy("from_segment")),
        )
    )
