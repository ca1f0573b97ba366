"""Inventory queries: stock movement, demand variability and days of cover."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import inventory
from tillstar.operators.demand import MonthlyDemand, pivot_demand_by_year
from tillstar.operators.orders import get_dated_orders, latest_orders
from tillstar.operators.products import usable_products
from tillstar.queries import sql
from tillstar.queries.cleaning import CLEANED_PRODUCTS_CTE
from tillstar.scratch import materialize
from tillstar.sources.landed import Landed


def get_order_sales(landed: Landed) -> DataFrame:
    """Return the SKU, timestamp and quantity from each order's latest record."""
    return latest_orders(landed.sales, "sku", "sale_ts", "qty").drop("order_id")


def sku_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold SKU's last sale timestamp and the days elapsed as of the reporting date."""
    return inventory.compute_sku_recency(
        latest_orders(Landed(spark, data_dir).sales, "sku", "sale_ts")
    )


_RECENCY_CTE = f"""
recency AS (
    SELECT sku, max(sale_ts) AS last_sale_ts, {sql.days_to(sql.AS_OF, "max(sale_ts)")} AS days_since_last_sale
    FROM orders GROUP BY sku
)"""
SKU_RECENCY_SQL = f"{sql.WITH}, {_RECENCY_CTE} SELECT * FROM recency"


def fsn_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cleaned product as fast-, slow- or non-moving (FSN)."""
    landed = Landed(spark, data_dir)
    products = usable_products(landed.products, landed.sales)
    return inventory.classify_fsn(
        products, latest_orders(landed.sales, "sku", "sale_ts")
    )


FSN_CTE = f"""{CLEANED_PRODUCTS_CTE}, {_RECENCY_CTE},
fsn AS (
    SELECT row_id, sku_code AS sku, design_no, category, color, size, stock,
           coalesce(days_since_last_sale, 0) AS days_since_last_sale,
           {sql.movement_class("nullif(recency.days_since_last_sale, 0)")} AS fsn_status
    FROM cleaned LEFT JOIN recency ON recency.sku = sku_code
)"""
FSN_CLASSES_SQL = f"{sql.WITH}, {FSN_CTE} SELECT * FROM fsn"


def fsn_corrected_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute FSN classes from all order lines. Zero-day recency is fast-moving; unsold SKUs have null recency."""
    landed = Landed(spark, data_dir)
    return inventory.classify_catalogue_movement(landed.sales, landed.products)


FSN_CORRECTED_CLASSES_SQL = f"""{sql.WITH}
SELECT code AS sku, max(sale_ts) AS last_sale_ts, {sql.days_to(sql.AS_OF, "last_sale_ts")} AS days_since_last_sale,
       {sql.movement_class("days_since_last_sale")} AS fsn_status
FROM catalogue LEFT JOIN (FROM sales WHERE sale_ts <= {sql.AS_OF}) s ON code = {sql.code("s.sku")} GROUP BY code"""


def fsn_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-start snapshots of each SKU's FSN class over the last year."""
    landed = Landed(spark, data_dir)
    return inventory.build_movement_history(landed.sales, landed.products)


FSN_MONTHLY_HISTORY_SQL = f"""{sql.WITH},
snapshots AS (
    SELECT code AS sku, unnest(generate_series(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS moment
    FROM catalogue
),
sold AS (SELECT {sql.code("sku")} AS sku, sale_ts FROM sales),
classed AS (
    SELECT n.sku, moment::DATE AS snapshot_date, {sql.days_to("moment", "max(sale_ts)")} AS days_since_last_sale,
           {sql.movement_class("days_since_last_sale")} AS fsn_status
    FROM snapshots n LEFT JOIN sold s ON s.sku = n.sku AND sale_ts < moment GROUP BY n.sku, moment
)
SELECT *, lag(fsn_status) OVER (PARTITION BY sku ORDER BY snapshot_date) AS previous_status FROM classed"""


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity sold per SKU and month, with 0 for months without sales."""
    return MonthlyDemand.of_orders(get_order_sales(Landed(spark, data_dir))).dense()


def _series_sql(orders_table: str = "orders", start: str = "min(sale_ts)::DATE") -> str:
    return f"""
    SELECT sku, month, coalesce(qty, 0) AS qty
    FROM (
        SELECT sku, unnest((
            SELECT [{sql.month("day")}
                    FOR day IN generate_series(date_trunc('month', min(sale_ts)), max(sale_ts), INTERVAL 1 MONTH)
                    IF day >= {start}]
            FROM {orders_table}
        )) AS month FROM (SELECT DISTINCT sku FROM {orders_table})
    )
    LEFT JOIN (SELECT sku, {sql.month()} AS month, {sql.units()} AS qty FROM {orders_table} GROUP BY ALL)
    USING (sku, month)"""


MONTHLY_DEMAND_SQL = f"{sql.WITH} {_series_sql()}"


def demand_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot demand to one row per SKU and year, with one column per month."""
    return pivot_demand_by_year(
        get_dated_orders(Landed(spark, data_dir).sales, "sku", "qty")
    )


DEMAND_PIVOT_SQL = f"""{sql.WITH}
SELECT sku, year(sale_ts)::INT AS year,
       {", ".join(sql.units(f"if(month(sale_ts) = {month}, qty, 0)") + f" AS m{month:02d}" for month in range(1, 13))}
FROM orders WHERE sale_ts IS NOT NULL GROUP BY ALL"""


def xyz_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sold SKU as X, Y or Z by monthly demand variability, using the dashboard's definition."""
    return MonthlyDemand.of_orders(
        get_order_sales(Landed(spark, data_dir))
    ).xyz_classes()


_XYZ_CLASS_EXPR = "CASE WHEN round(cv, 12) <= 0.5 THEN 'X' WHEN round(cv, 12) <= 1 THEN 'Y' ELSE 'Z' END"


def xyz_sql(orders_table: str = "orders") -> str:
    return f"""
    SELECT sku, count(*)::INT AS n_months, {sql.units()} AS total_qty, stddev_samp(qty) AS std,
           coalesce((total_qty + std) / (n_months + 1), total_qty) AS mean,
           CASE WHEN coalesce(std, 0) = 0 THEN 0 WHEN abs(mean) < 1e-13 THEN 'inf'::DOUBLE ELSE std / mean END AS cv,
           {_XYZ_CLASS_EXPR} AS xyz
    FROM ({_series_sql(orders_table)}) GROUP BY sku"""


XYZ_CLASSES_SQL = f"{sql.WITH} {xyz_sql()}"


def xyz_textbook_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute XYZ classes using the arithmetic mean and including the first month."""
    demand = MonthlyDemand.of_orders(
        get_order_sales(Landed(spark, data_dir)), include_first_month=True
    )
    return demand.xyz_classes(textbook_mean=True).select(
        "sku", "mean", "std", "cv", "xyz"
    )


XYZ_TEXTBOOK_CLASSES_SQL = f"""{sql.WITH}
SELECT sku, avg(qty) AS mean, stddev_samp(qty) AS std,
       CASE WHEN coalesce(std, 0) = 0 THEN 0 WHEN mean > 0 THEN std / mean END AS cv, {_XYZ_CLASS_EXPR} AS xyz
FROM ({_series_sql(start="date_trunc('month', min(sale_ts))")}) GROUP BY sku"""


def fsn_xyz_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate products by FSN and XYZ class to show how stock is distributed."""
    landed = Landed(spark, data_dir)
    orders = materialize(get_order_sales(landed))
    fsn = inventory.classify_fsn(usable_products(landed.products, landed.sales), orders)
    return inventory.build_fsn_xyz_matrix(
        fsn, MonthlyDemand.of_orders(orders).xyz_classes()
    )


FSN_XYZ_MATRIX_SQL = f"""{sql.WITH}, {FSN_CTE},
classed AS (
    SELECT *, row_number() OVER (PARTITION BY sku) = 1 AS is_first FROM fsn LEFT JOIN ({xyz_sql()}) USING (sku)
)
SELECT fsn_status, coalesce(xyz, 'Unsold') AS xyz, count(*) AS product_count, count(DISTINCT sku) AS sku_count,
       {sql.units("stock")} AS stock, {sql.units("if(is_first, total_qty, 0)")} AS demand_qty
FROM classed GROUP BY 1, 2"""


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank SKUs by revenue and classify them as A, B or C by cumulative share."""
    return inventory.classify_abc(
        latest_orders(Landed(spark, data_dir).sales, "sku", "amount")
    )


ABC_CLASSES_SQL = f"""{sql.WITH},
ranked AS (
    SELECT *, row_number() OVER ranks AS revenue_rank, sum(amount) OVER ranks AS so_far, sum(amount) OVER () AS whole
    FROM (SELECT sku, {sql.sum_amount()} AS amount FROM orders GROUP BY sku) WHERE amount > 0
    WINDOW ranks AS (ORDER BY amount DESC, sku)
)
SELECT sku, amount, revenue_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < whole * 80 THEN 'A' WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc
FROM ranked"""


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of cover per SKU at the trailing 90-day sales rate and flag dead stock."""
    landed = Landed(spark, data_dir)
    return inventory.compute_stock_cover(get_order_sales(landed), landed.products)


STOCK_COVER_SQL = f"""{sql.WITH},
recent AS (FROM orders WHERE sale_ts >= '2023-10-03' AND sale_ts < {sql.AS_OF})
SELECT code AS sku, stock, {sql.units()} AS qty_90d,
       CASE WHEN qty_90d > 0 THEN 90 * if(stock < 0, 0, stock::DOUBLE) / qty_90d END AS days_of_cover,
       coalesce(stock > 0 AND qty_90d <= 0, false) AS dead_stock
FROM catalogue LEFT JOIN recent ON code = {sql.code("recent.sku")} GROUP BY code, stock"""


def stockout_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales made while the SKU's last known stock count was zero or negative."""
    landed = Landed(spark, data_dir)
    return inventory.find_stockout_sales(
        landed.sales_updates, landed.products, landed.product_updates
    )


STOCKOUT_ORDERS_SQL = f"""{sql.WITH},
counts AS (SELECT *, {sql.code("sku_code")} AS code FROM all_products WHERE stock IS NOT NULL AND code <> '')
SELECT e.row_id, code AS sku, sale_ts, qty, stock, c.export_date AS stock_date
FROM exports e JOIN counts c ON code = {sql.code("e.sku")}
WHERE sale_ts IS NOT NULL AND qty > 0 AND coalesce(c.export_date <= sale_ts::DATE, true)
QUALIFY stock <= 0 AND row_number() OVER (
    PARTITION BY e.row_id ORDER BY c.export_date DESC NULLS LAST, if(c.export_date IS NULL, c.row_id, -c.row_id)
) = 1"""
