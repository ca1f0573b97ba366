"""Incremental refreshes of stored tables from the weekly exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import days_elapsed
from tillstar.operators.demand import compare_xyz_classes, find_restated_demand
from tillstar.plans.incremental import (
    SHEET_LOAD_NAME,
    CustomerHistory,
    DemandStore,
    OrderTable,
    ProductStore,
    RfmStore,
    merge_backlog,
    merge_sequentially,
)
from tillstar.queries import EXPORTS_REPORTING_DATE, sql
from tillstar.queries.inventory import xyz_sql
from tillstar.scratch import new_scratch_path
from tillstar.sources.landed import Landed


def sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports sequentially into the sales table and return each order with its change type."""
    landed = Landed(spark, data_dir)
    order_table = OrderTable(spark, new_scratch_path(spark, "orders"))
    merge_sequentially(order_table, landed.sales, landed.sales_updates)
    return order_table.read().drop("row_id", "replaced")


SALES_UPSERT_SQL = f"""{sql.WITH}
SELECT order_id, sale_ts, status, sku, qty, currency, amount, customer_id, export_date,
       CASE WHEN order_id NOT IN (SELECT order_id FROM sales) THEN 'inserted' WHEN export_date IS NULL THEN 'unchanged'
            ELSE 'updated' END AS change
FROM all_orders"""


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each week's catalogue changes and stock counts and return the product table."""
    landed = Landed(spark, data_dir)
    store = ProductStore(spark, new_scratch_path(spark, "products"))
    merge_sequentially(store, landed.products, landed.product_updates)
    return store.read()


_LAST_KNOWN_COLUMNS = ", ".join(
    f"coalesce(last({name} ORDER BY export_date NULLS FIRST, row_id) FILTER ({sql.strip(name)} <> ''), '') AS {name}"
    for name in ProductStore.ATTRIBUTES
)
PRODUCT_UPSERT_SQL = f"""{sql.WITH}
SELECT {sql.code("sku_code")} AS sku, {_LAST_KNOWN_COLUMNS},
       last(stock ORDER BY export_date NULLS FIRST, row_id) FILTER (stock IS NOT NULL) AS stock,
       max(export_date) AS last_export, bool_and(export_date IS NOT NULL) AS is_new
FROM all_products WHERE sku <> '' GROUP BY 1"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of customer type and address from the sales sheet, then merge in the exports."""
    landed = Landed(spark, data_dir)
    history = CustomerHistory(spark, new_scratch_path(spark, "customer-history"))
    history.merge(landed.sales, SHEET_LOAD_NAME)
    merge_backlog(history, landed.sales_updates)
    return history.read()


CUSTOMER_HISTORY_SQL = f"""{sql.WITH},
seen AS (
    FROM all_sales WHERE customer_id IS NOT NULL AND sale_ts IS NOT NULL AND {sql.strip("address")} <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, sale_ts ORDER BY export_date NULLS FIRST, row_id) = 1
),
changes AS (
    FROM seen QUALIFY [customer_type, address]
        IS DISTINCT FROM lag([customer_type, address]) OVER (PARTITION BY customer_id ORDER BY sale_ts)
)
SELECT customer_id, (row_number() OVER timeline)::INT AS version, customer_type, address, sale_ts AS valid_from,
       lead(sale_ts) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY customer_id ORDER BY sale_ts)"""


def monthly_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored monthly demand and return the quantities restated by new, updated and late-arriving orders."""
    landed = Landed(spark, data_dir)
    store = DemandStore(spark, new_scratch_path(spark, "demand"))
    store.merge(landed.sales, SHEET_LOAD_NAME)
    demand_before = store.demand.read()
    merge_backlog(store, landed.sales_updates)
    return find_restated_demand(demand_before, store.demand.read())


MONTHLY_DEMAND_REFRESH_SQL = f"""{sql.WITH},
sides AS (SELECT sku, sale_ts, qty AS was FROM orders UNION ALL BY NAME SELECT sku, sale_ts, qty AS now FROM all_orders)
SELECT sku, {sql.month()} AS month, {sql.units("was")} AS qty_before, {sql.units("now")} AS qty_after
FROM sides WHERE sale_ts IS NOT NULL GROUP BY ALL HAVING qty_before <> qty_after"""


def xyz_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each SKU's XYZ class before and after merging the exports into stored monthly demand."""
    landed = Landed(spark, data_dir)
    store = DemandStore(spark, new_scratch_path(spark, "demand"))
    store.merge(landed.sales, SHEET_LOAD_NAME)
    store.refresh_xyz()
    xyz_before = store.xyz.read()
    merge_backlog(store, landed.sales_updates)
    store.refresh_xyz()
    return compare_xyz_classes(xyz_before, store.xyz.read())


XYZ_REFRESH_SQL = f"""{sql.WITH}
SELECT sku, was.cv AS cv_before, was.xyz AS xyz_before, now.cv AS cv_after, now.xyz AS xyz_after,
       was.xyz IS DISTINCT FROM now.xyz AS changed
FROM ({xyz_sql()}) was FULL JOIN ({xyz_sql("all_orders")}) now USING (sku)"""


def rfm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports sequentially and return the updated RFM metrics per customer."""
    landed = Landed(spark, data_dir)
    store = RfmStore(spark, new_scratch_path(spark, "rfm"))
    merge_sequentially(store, landed.sales, landed.sales_updates)
    recency = days_elapsed("last_sale_ts", EXPORTS_REPORTING_DATE).alias("recency")
    return store.customers.read().select(
        "customer_id", "last_sale_ts", recency, "frequency", "monetary", "is_new"
    )


RFM_REFRESH_SQL = f"""{sql.WITH}
SELECT customer_id, max(sale_ts) AS last_sale_ts, {sql.days_to(sql.EXPORTS_AS_OF, "last_sale_ts")} AS recency,
       count(DISTINCT order_id) AS frequency, {sql.sum_amount()} AS monetary, bool_and(export_date IS NOT NULL) AS is_new
FROM all_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
