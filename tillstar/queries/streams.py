"""Streaming queries, each run until all available data in the landed tables has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.relational import union_all
from tillstar.queries import EXPORTS_REPORTING_DATE, sql
from tillstar.queries.customers import metrics_sql
from tillstar.scratch import new_scratch_path
from tillstar.sources.landed import Landed
from tillstar.streaming.sales import (
    CustomerRfm,
    DailySales,
    LatestOrders,
    OrderFulfilment,
    SkuMovement,
    StatusTotals,
)


def stream_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order from the sales stream."""
    return LatestOrders(spark, new_scratch_path(spark, "latest-orders")).catch_up(
        Landed(spark, data_dir).stream("sales_raw")
    )


STREAM_LATEST_ORDERS_SQL = f"""{sql.WITH}
SELECT order_id, row_id, sale_ts, status, sku, qty, amount, customer_id, first_sale_ts, rows_seen
FROM orders JOIN (SELECT order_id, min(sale_ts) AS first_sale_ts, count(*) AS rows_seen FROM sales GROUP BY 1)
USING (order_id)"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed and compute daily totals, assigning late rows to their event date."""
    return DailySales(spark, new_scratch_path(spark, "daily-sales")).catch_up(
        Landed(spark, data_dir).stream("sales_updates")
    )


STREAM_DAILY_SALES_SQL = f"""{sql.WITH}
SELECT sale_ts::DATE AS sale_date, currency, count(*) AS line_count, {sql.units()} AS qty, {sql.sum_amount()} AS amount
FROM (SELECT DISTINCT * EXCLUDE (row_id, export_date) FROM exports) WHERE sale_ts IS NOT NULL GROUP BY ALL"""


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by month and current status from the union of the Sales sheet and export streams."""
    landed = Landed(spark, data_dir)
    sales_stream = union_all(
        [landed.stream("sales_raw"), landed.stream("sales_updates")]
    )
    return StatusTotals(spark, new_scratch_path(spark, "status-totals")).catch_up(
        sales_stream
    )


STREAM_STATUS_TOTALS_SQL = f"""{sql.WITH}
SELECT coalesce({sql.month()}, '') AS month, status, count(*) AS order_count, {sql.units()} AS qty,
       {sql.sum_amount()} AS amount
FROM all_orders GROUP BY ALL"""


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first-seen attributes, recency, frequency and monetary value from the sales stream."""
    return CustomerRfm(spark, new_scratch_path(spark, "customer-rfm")).catch_up(
        Landed(spark, data_dir).stream("sales_raw")
    )


STREAM_CUSTOMER_RFM_SQL = f"""{sql.WITH}
SELECT customer_id, customer_type, address, recency, frequency, monetary
FROM customers JOIN ({metrics_sql()}) USING (customer_id)"""


def stream_sku_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each catalogue SKU's movement class from the export stream and flag non-moving SKUs that sell again."""
    landed = Landed(spark, data_dir)
    job = SkuMovement(
        spark, new_scratch_path(spark, "sku-movement"), EXPORTS_REPORTING_DATE
    )
    job.start_from(landed.sales, landed.products)
    return job.catch_up(landed.stream("sales_updates"))


STREAM_SKU_MOVEMENT_SQL = f"""{sql.WITH}
SELECT code AS sku, max(sale_ts) AS last_sale_ts,
       {sql.movement_class(sql.days_to(sql.AS_OF, "max(sale_ts) FILTER (export_date IS NULL)"))} AS start_status,
       {sql.movement_class(sql.days_to(sql.EXPORTS_AS_OF, "last_sale_ts"))} AS fsn_status,
       start_status = 'Non-moving' AND fsn_status <> 'Non-moving' AS revived
FROM catalogue LEFT JOIN all_sales s ON code = {sql.code("s.sku")} GROUP BY code"""


def stream_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending order in the stream to its completion event and flag those that take over 14 days."""
    return OrderFulfilment(spark, new_scratch_path(spark, "fulfilment")).catch_up(
        Landed(spark, data_dir).stream("sales_raw")
    )


STREAM_ORDER_FULFILMENT_SQL = f"""{sql.WITH},
states AS (
    SELECT *, min(sale_ts) FILTER (status_type = 'Pending') OVER (PARTITION BY order_id) AS pending_ts
    FROM sales JOIN statuses USING (status) WHERE order_id <> ''
)
SELECT order_id, pending_ts, min(sale_ts) FILTER (status_type = 'Completed' AND sale_ts >= pending_ts) AS completed_ts,
       CASE WHEN completed_ts <= pending_ts + INTERVAL 14 DAY THEN 'on_time' WHEN completed_ts IS NOT NULL THEN 'late'
            WHEN pending_ts + INTERVAL 14 DAY < {sql.AS_OF} THEN 'unfulfilled' ELSE 'open' END AS outcome
FROM states WHERE pending_ts IS NOT NULL GROUP BY order_id, pending_ts"""
