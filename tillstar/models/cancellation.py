"""Predict which orders will be cancelled, returned or lost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, sqrt

from tillstar.functions import alias_columns
from tillstar.functions.dates import midnight
from tillstar.functions.rules import has_status_type
from tillstar.functions.text import normalise_code
from tillstar.models.regression import logistic
from tillstar.operators.catalogue import join_product_attributes
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize_and_measure

# Random-effect grouping columns fitted after customer type, from coarsest to finest.
RISK_FACTORS = ("category", "design_no", "customer_id")
# Prior variance of the log-odds across customer types.
TYPE_VARIANCE = 1.0
# A factor is used only if its between-group variation exceeds chance by this many standard errors.
EVIDENCE_THRESHOLD = 3.0


def cancellation_backtest(
    orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the predicted cancellation probability and actual outcome of each settled order from `cutoff` onwards.

    Fits a logistic model with random effects on earlier orders, one factor at a time. Each group's log-odds effect is
    shrunk more when it has fewer observations, so millions of customers and designs can each have an effect without
    collecting any to the driver. An order's own status, quantity, amount and currency are never used as features.
    """
    is_cancelled = has_status_type("status", "Cancelled")
    settled = join_product_attributes(
        orders.where(is_cancelled | has_status_type("status", "Completed")),
        products,
        "category",
        "design_no",
    )
    settled = settled.select(
        "order_id",
        "customer_type",
        "design_no",
        "customer_id",
        *alias_columns(
            category=normalise_code("category"),
            cancelled=is_cancelled,
            is_past=col("sale_ts") < midnight(cutoff),
        ),
    )
    settled, metrics = materialize_and_measure(
        settled,
        cancelled=count_if(col("is_past") & col("cancelled")),
        orders=count_if("is_past"),
    )
    scored = settled.withColumn(
        "score",
        log(
            lit(
                (metrics["cancelled"] + 1)
                / (metrics["orders"] - metrics["cancelled"] + 1)
            )
        ),
    )
    scored = _add_random_effect(scored, "customer_type", TYPE_VARIANCE)
    for factor in RISK_FACTORS:
        scored = _add_random_effect(scored, factor)
    return scored.where(~col("is_past")).select(
        "order_id", "cancelled", logistic(col("score")).alias("cancel_probability")
    )


def _add_random_effect(
    orders: DataFrame, factor: str, variance: float | None = None
) -> DataFrame:
    """Add each group's effect to `score`. If `variance` is not given, estimate it by the method of moments."""
    prob = logistic(col("score"))
    residual = col("surplus")
    information = col("information")
    group_stats = (
        orders.where(col("is_past") & col(factor).isNotNull())
        .groupBy(factor)
        .agg(
            *alias_columns(
                surplus=F.sum(col("cancelled").cast("int") - prob),
                information=F.sum(prob * (1 - prob)),
            )
        )
    )
    # Downweight large groups so that a single best seller does not dominate the variance estimate.
    weight = 1 / (1 + information)
    group_stats, moments = materialize_and_measure(
        group_stats,
        excess=F.sum(weight * (residual * residual - information)),
        noise=sqrt(F.sum(weight * weight * information * (2 * information + 1))),
        scale=F.sum(weight * information * information),
    )
    if variance is None:
        if (
            not moments["scale"]
            or moments["excess"] < EVIDENCE_THRESHOLD * moments["noise"]
        ):
            return orders
        variance = moments["excess"] / moments["scale"]
    effects = group_stats.select(
        factor, (residual / (information + 1 / variance)).alias("effect")
    )
    score = col("score") + coalesce("effect", lit(0.0))
    return (
        join_lookup(orders, effects, factor).withColumn("score", score).drop("effect")
    )
