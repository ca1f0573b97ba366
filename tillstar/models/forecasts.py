"""Forecast next month's demand per SKU. Each SKU's time series is a short array with one value per calendar month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import REPORTING_DATE, month_number, date_to_month_number
from tillstar.functions.totals import total
from tillstar.models.regression import fit_linear_predictor
from tillstar.operators.relational import create_literal_table
from tillstar.scratch import materialize

SMOOTHING_RATES = tuple(tenths / 10 for tenths in range(1, 10))

# Trailing window sizes, in months, for the shared model's mean demand features.
DEMAND_SPANS = (1, 2, 3, 6)


def _monthly_qty(orders: DataFrame, end_month: int) -> DataFrame:
    monthly = orders.groupBy("sku", month_number("sale_ts").alias("month")).agg(
        total("qty").alias("qty")
    )
    return monthly.where(col("month") < end_month)


def demand_series(orders: DataFrame, end_month: int) -> DataFrame:
    """Return each SKU's monthly quantities from its first order to month number `end_month` (exclusive), zero-filled."""
    by_month = map_from_entries(collect_list(struct("month", "qty")))
    series = transform(
        sequence("first", lit(end_month - 1)),
        lambda month: coalesce(try_element_at("by_month", month), lit(0)),
    )
    per_sku = (
        _monthly_qty(orders, end_month)
        .groupBy("sku")
        .agg(*alias_columns(first=F.min("month"), by_month=by_month))
    )
    return per_sku.select("sku", series.alias("series"))


def _array_tail(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def smoothing_forecast(
    orders: DataFrame,
    as_of: date = REPORTING_DATE,
    rates: Sequence[float] = SMOOTHING_RATES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Forecast by exponential smoothing, using each SKU's lowest rate whose SSE is within `tolerance` of the minimum."""
    series = col("series")

    def fit(alpha: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state["forecast"]
            return struct(
                *alias_columns(
                    alpha=alpha,
                    sse=state["sse"] + error * error,
                    forecast=state["forecast"] + alpha * error,
                )
            )

        initial_state = struct(
            *alias_columns(alpha=alpha, sse=lit(0.0), forecast=series[0].cast("double"))
        )
        return aggregate(_array_tail(series), initial_state, update_state)

    best_fits = F.filter(
        "fits", lambda candidate: candidate["sse"] <= array_min("fits.sse") + tolerance
    )
    return (
        demand_series(orders, date_to_month_number(as_of))
        .withColumn("fits", transform(lit(list(rates)), fit))
        .withColumn("chosen", array_min(best_fits))
        .select("sku", F.size(series).alias("n_months"), "chosen.*")
    )


def croston_forecast(
    orders: DataFrame, as_of: date = REPORTING_DATE, rate: float = 0.1
) -> DataFrame:
    """Apply Croston's method (smoothed size / smoothed interval) to SKUs with at least two months of positive demand."""
    demands = col("demands")

    def update_state(state: Column, demand: Column) -> Column:
        size = state["size"] + rate * (demand["qty"] - state["size"])
        interval = state["interval"] + rate * (
            demand["month"] - state["month"] - state["interval"]
        )
        return struct(
            *alias_columns(month=demand["month"], size=size, interval=interval)
        )

    first, second = demands[0], demands[1]
    initial_state = alias_columns(
        month=first["month"],
        size=first["qty"].cast("double"),
        interval=(second["month"] - first["month"]).cast("double"),
    )
    return (
        _monthly_qty(orders, date_to_month_number(as_of))
        .where(col("qty") > 0)
        .groupBy("sku")
        .agg(
            *alias_columns(
                demand_months=count("*").cast("int"),
                demands=sort_array(collect_list(struct("month", "qty"))),
            )
        )
        .where(col("demand_months") >= 2)
        .withColumn(
            "final",
            aggregate(_array_tail(demands), struct(*initial_state), update_state),
        )
        .select(
            "sku",
            "demand_months",
            *alias_columns(demand_size="final.size", demand_interval="final.interval"),
        )
        .withColumn("forecast", col("demand_size") / col("demand_interval"))
    )


def shared_model_backtest(orders: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual demand in `month` for every previously sold SKU, using one model for all SKUs.

    The model is a linear combination of a SKU's trailing mean demand over several windows. It is fitted on all earlier
    months, weighting errors by the inverse of the SKU's demand level (as suits count data) so that best sellers do not
    dominate the fit. The prior is the naive forecast: demand equals that of the previous month.
    """
    series = col("series")
    history_length = F.size("series") - 1
    skus = materialize(
        demand_series(orders, date_to_month_number(month) + 1).where(
            history_length >= 1
        )
    )
    features = _recent_means(col("index"))
    examples = (
        skus.where(history_length > 1)
        .withColumn("index", explode(sequence(lit(1), history_length - 1)))
        .withColumns(features | {"label": series[col("index")].cast("double")})
        .withColumn("weight", 1 / (1 + greatest(*map(F.abs, features))))
    )
    prior = [
        (*(span == active_span for span in DEMAND_SPANS), active_span == 1, True)
        for active_span in DEMAND_SPANS
    ]
    schema = ", ".join(f"{name} double" for name in (*features, "label", "weight"))
    prior = create_literal_table(
        orders.sparkSession, [map(float, example) for example in prior], schema
    )
    predicted_mean = fit_linear_predictor(
        examples, prior, list(features), fitIntercept=False
    )

    actual_cols = alias_columns(
        previous_qty=series[history_length - 1], actual_qty=series[history_length]
    )
    # Use the median of a Poisson distribution with the predicted mean, since the median minimises absolute error.
    forecast = (
        greatest(floor(predicted_mean + 1 / 3), lit(0))
        .cast("double")
        .alias("forecast_qty")
    )
    return skus.withColumns(_recent_means(history_length)).select(
        "sku", *actual_cols, forecast
    )


def _recent_means(history_length: Column) -> dict[str, Column]:
    """Return the trailing mean for each window size, using only the first `history_length` values of the series."""
    means = {}
    for span in DEMAND_SPANS:
        length = least(history_length, lit(span))
        values = F.slice("series", history_length - length + 1, length)
        means[f"mean_{span}"] = (
            aggregate(values, lit(0.0), lambda acc, qty: acc + qty) / length
        )
    return means
