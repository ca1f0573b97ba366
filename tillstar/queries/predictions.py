"""Forecasts, and model backtests on a holdout period ending at the reporting date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import REPORTING_DATE
from tillstar.models import forecasts
from tillstar.models.cancellation import cancellation_backtest
from tillstar.models.lapse import lapse_backtest
from tillstar.models.recommendations import recommend_designs
from tillstar.operators.orders import get_dated_orders
from tillstar.queries import sql
from tillstar.sources.landed import Landed

CUTOFF = REPORTING_DATE - timedelta(90)
LAST_FULL_MONTH = date(2023, 12, 1)


def demand_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the month after the reporting date using exponential smoothing tuned per SKU."""
    return forecasts.smoothing_forecast(
        get_dated_orders(Landed(spark, data_dir).sales, "sku", "qty")
    )


_MONTHLY_DEMAND_CTE = f"""
monthly AS (
    SELECT sku, date_diff('month', {sql.AS_OF}::DATE, sale_ts) AS month, {sql.units()} AS qty
    FROM orders WHERE sale_ts < {sql.AS_OF} GROUP BY ALL
)"""
DEMAND_SMOOTHING_FORECAST_SQL = f"""{sql.WITH}, {_MONTHLY_DEMAND_CTE},
smoothed(sku, alpha, month, n_months, sse, forecast) AS (
    SELECT sku, unnest(range(1, 10)) / 10, min(month), 1, 0::DOUBLE, arg_min(qty, month)::DOUBLE
    FROM monthly GROUP BY sku
    UNION ALL
    SELECT s.sku, alpha, s.month + 1, n_months + 1, sse + (coalesce(qty, 0) - forecast) * (coalesce(qty, 0) - forecast),
           forecast + alpha * (coalesce(qty, 0) - forecast)
    FROM smoothed s LEFT JOIN monthly m ON m.sku = s.sku AND m.month = s.month + 1 WHERE s.month < -1
),
good AS (FROM smoothed WHERE month = -1 QUALIFY sse <= min(sse) OVER (PARTITION BY sku) + 1e-6)
SELECT sku, n_months, alpha, sse, forecast FROM good QUALIFY alpha = min(alpha) OVER (PARTITION BY sku)"""


def intermittent_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly demand for SKUs with intermittent sales using Croston's method."""
    return forecasts.croston_forecast(
        get_dated_orders(Landed(spark, data_dir).sales, "sku", "qty")
    )


INTERMITTENT_DEMAND_FORECAST_SQL = f"""{sql.WITH}, {_MONTHLY_DEMAND_CTE},
demands AS (
    SELECT *, row_number() OVER timeline AS place, count(*) OVER (PARTITION BY sku) AS n,
           coalesce(month - lag(month) OVER timeline, lead(month) OVER timeline - month) AS gap
    FROM monthly WHERE qty > 0 WINDOW timeline AS (PARTITION BY sku ORDER BY month)
),
weighted AS (SELECT *, if(place = 1, 1, 0.1) * 0.9 ** (n - place) AS weight FROM demands WHERE n >= 2)
SELECT sku, count(*)::INT AS demand_months, sum(weight * qty) AS demand_size, sum(weight * gap) AS demand_interval,
       demand_size / demand_interval AS forecast
FROM weighted GROUP BY sku"""


def sku_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one demand model across all SKUs and backtest it on the last full month."""
    return forecasts.shared_model_backtest(
        get_dated_orders(Landed(spark, data_dir).sales, "sku", "qty"), LAST_FULL_MONTH
    )


def customer_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability (no purchase for 90 days), backtested on the last 90 days."""
    return lapse_backtest(Landed(spark, data_dir).sales, CUTOFF)


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier orders and predict each recent order's probability of being cancelled, returned or lost."""
    landed = Landed(spark, data_dir)
    orders = get_dated_orders(
        landed.sales, "status", "sku", "customer_id", "customer_type"
    )
    return cancellation_backtest(orders, landed.products, CUTOFF)


def design_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five designs each customer had not bought as of 90 days before the reporting date."""
    landed = Landed(spark, data_dir)
    return recommend_designs(landed.sales, landed.products, CUTOFF)
