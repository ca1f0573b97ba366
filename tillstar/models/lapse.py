"""Predict customer lapse (churn)."""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    median,
    sqrt,
    to_date,
    when,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import midnight
from tillstar.models.regression import fit_linear_predictor, logistic
from tillstar.operators.customers import filter_identified_customers
from tillstar.operators.relational import create_literal_table
from tillstar.scratch import materialize, materialize_and_measure

# Synthetic customers for the prior, as (idle days, tenure in days, active days, recent active days).
PRIOR_CUSTOMERS = (
    (0, 0, 1, 1),
    (0, 30, 4, 4),
    (5, 700, 40, 12),
    (10, 10, 1, 1),
    (20, 400, 2, 1),
    (45, 90, 2, 2),
    (90, 90, 1, 1),
    (200, 600, 6, 0),
    (700, 700, 1, 0),
)


def lapse_backtest(sales: DataFrame, cutoff: date, horizon_days: int = 90) -> DataFrame:
    """Return the lapse probability and actual outcome (no purchase in `horizon_days`) per customer known at `cutoff`.

    A logistic regression is trained on an earlier snapshot to avoid leaking data from the cutoff onwards. The snapshot
    is one horizon earlier, or less if needed to keep half the customers for training. Lapse odds are assumed inversely
    proportional to the label window's length, which extrapolates a shorter window to the full horizon.
    """
    customers, metrics = materialize_and_measure(
        _customer_snapshot(sales, cutoff, horizon_days, horizon_days),
        trial_days=median(least(col("tenure"), lit(horizon_days))),
    )
    label_days = max(1, int(metrics["trial_days"] or 0))
    train_snapshot = materialize(
        _customer_snapshot(
            sales, cutoff - timedelta(label_days), label_days, horizon_days
        )
    )

    features = _build_features(horizon_days)
    examples = train_snapshot.withColumns(
        features | {"label": col("lapsed").cast("double"), "weight": lit(1.0)}
    )
    prior = _build_prior_examples(sales.sparkSession, label_days).withColumns(features)
    score = fit_linear_predictor(
        examples, prior, list(features), family="binomial"
    ) - math.log(horizon_days / label_days)
    return customers.withColumns(features).select(
        "customer_id", "lapsed", logistic(score).alias("lapse_probability")
    )


def _customer_snapshot(
    sales: DataFrame, cutoff: date, label_days: int, horizon_days: int
) -> DataFrame:
    """Return each customer's activity as of `cutoff`, and whether they `lapsed` over the following `label_days`."""
    age = col("age")
    past_age = when(age >= 0, age)
    return (
        filter_identified_customers(sales)
        .where(col("sale_ts") < midnight(cutoff + timedelta(label_days)))
        .select(
            "customer_id", (datediff(lit(cutoff), to_date("sale_ts")) - 1).alias("age")
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                lapsed=F.min(age) >= 0,
                idle=F.min(past_age),
                tenure=F.max(past_age),
                active_days=count(past_age),
                recent_days=count_if(past_age < 2 * horizon_days),
            )
        )
        .where(col("idle").isNotNull())
    )


def _build_features(horizon_days: int) -> dict[str, Column]:
    idle, tenure = col("idle"), col("tenure")
    return {
        "log_idle_days": log1p(idle),
        "idle_horizons": sqrt(idle / horizon_days),
        "log_tenure": log1p(tenure),
        "log_active_days": log1p("active_days"),
        "log_recent_days": log1p("recent_days"),
        "idle_share": (idle + 1) / (tenure + 1),
    }


def _build_prior_examples(spark: SparkSession, label_days: int) -> DataFrame:
    """Build pseudo-observations for the prior: a customer has a 50% chance of no purchase in the next `idle` + 30 days."""
    rows = [
        (idle, *rest, (idle + 30) / (idle + 30 + label_days), 1.0)
        for idle, *rest in PRIOR_CUSTOMERS
    ]
    schema = "idle int, tenure int, active_days long, recent_days long, label double, weight double"
    return create_literal_table(spark, rows, schema)
