"""The denormalised orders table that the dashboard reads without joins."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillstar.functions.dates import REPORTING_DATE
from tillstar.operators.customers import build_customer_dimension
from tillstar.operators.demand import MonthlyDemand
from tillstar.operators.inventory import classify_fsn
from tillstar.operators.orders import CUSTOMER_ATTRIBUTES, fill_currency, latest_orders
from tillstar.operators.products import usable_products
from tillstar.operators.reports import sales_mart
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sinks.tables import SnapshotTable


def build_sales_mart(
    sales: DataFrame, products: DataFrame, path: str, as_of: date = REPORTING_DATE
) -> SnapshotTable:
    """Overwrite the table at `path` with one row per order from the raw sheets, partitioned by month.

    If an attribute conflict leaves no usable products, the orders are retained with null product columns.
    """
    spark = sales.sparkSession
    orders = latest_orders(fill_currency(sales.drop(*CUSTOMER_ATTRIBUTES)))
    orders, products = run_concurrently(
        spark, partial(materialize, orders), partial(usable_products, products, sales)
    )
    fsn = classify_fsn(products, orders, as_of)
    xyz = MonthlyDemand.of_orders(orders).xyz_classes()
    mart = SnapshotTable(spark, path)
    mart.replace(
        sales_mart(orders, build_customer_dimension(sales), fsn, xyz),
        partition_by=["month"],
    )
    return mart
