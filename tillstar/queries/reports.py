"""The dashboard's sales reports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import baskets, orders, reports, rfm
from tillstar.operators.customers import get_customer_locations
from tillstar.operators.orders import get_dated_orders, latest_orders
from tillstar.queries import sql
from tillstar.queries.customers import RULE_SEGMENTS_CTE
from tillstar.sources.landed import Landed

TOTALS_INPUT_COLUMNS = ("customer_id", "qty", "amount")


def sales_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, quantity and amount by status type: completed, pending, cancelled or unmapped."""
    return reports.sales_by_status(
        latest_orders(Landed(spark, data_dir).sales, "status", "qty", "amount")
    )


SALES_BY_STATUS_SQL = f"""{sql.WITH}
SELECT coalesce(status_type, 'Unmapped') AS status_type, count(*) AS order_count, {sql.units()} AS qty,
       {sql.sum_amount()} AS amount, count(*) / (SELECT count(*) FROM orders) AS order_share
FROM orders LEFT JOIN statuses USING (status) GROUP BY 1"""


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, customer count, quantity and amount by day, week, month, quarter and year."""
    return reports.sales_trend(
        get_dated_orders(Landed(spark, data_dir).sales, *TOTALS_INPUT_COLUMNS)
    )


SALES_TREND_SQL = sql.WITH + " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', sale_ts)::DATE AS period_start, {sql.ORDER_TOTALS}
    FROM orders WHERE sale_ts IS NOT NULL GROUP BY 1, 2""" for grain in reports.GRAINS)


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, customer count, quantity and amount per sold SKU, with its product attributes."""
    landed = Landed(spark, data_dir)
    return reports.sku_performance(
        latest_orders(landed.sales, "sku", "sale_ts", *TOTALS_INPUT_COLUMNS),
        landed.products,
    )


SKU_PERFORMANCE_SQL = f"""{sql.WITH}
SELECT sku, design_no, category, color, size, {sql.ORDER_TOTALS},
       min(sale_ts) AS first_sale_ts, max(sale_ts) AS last_sale_ts
FROM product_orders GROUP BY ALL"""


def regional_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by the customer's town, state and country, with subtotals."""
    sales = Landed(spark, data_dir).sales
    return reports.regional_rollup(
        latest_orders(sales, *TOTALS_INPUT_COLUMNS), get_customer_locations(sales)
    )


REGIONAL_SALES_ROLLUP_SQL = f"""{sql.WITH},
placed AS (
    SELECT customer_id, qty, amount, coalesce(country, '') AS country, coalesce(state, '') AS state,
           coalesce({sql.address_part(3)}, '') AS town
    FROM (SELECT * EXCLUDE (address) FROM orders) LEFT JOIN customers USING (customer_id)
)
SELECT CASE grouping(country, state, town) WHEN 0 THEN 'town' WHEN 1 THEN 'state' WHEN 3 THEN 'country'
            ELSE 'total' END AS level,
       country, state, town, {sql.ORDER_TOTALS}
FROM placed GROUP BY ROLLUP (country, state, town) HAVING count(*) > 0"""


def product_attribute_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over category, color and size, with all subtotals."""
    landed = Landed(spark, data_dir)
    return reports.attribute_cube(
        latest_orders(landed.sales, "sku", *TOTALS_INPUT_COLUMNS), landed.products
    )


PRODUCT_ATTRIBUTE_CUBE_SQL = f"""{sql.WITH}
SELECT coalesce(category, '') AS category, coalesce(color, '') AS color, coalesce(size, '') AS size, {sql.ORDER_TOTALS}
FROM product_orders GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0"""


def segment_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer segment and product category."""
    landed = Landed(spark, data_dir)
    segments = rfm.assign_rule_segments(rfm.compute_dated_metrics(landed.sales))
    return reports.segment_category_sales(
        latest_orders(landed.sales, "sku", *TOTALS_INPUT_COLUMNS),
        landed.products,
        segments,
    )


SEGMENT_CATEGORY_SALES_SQL = f"""{sql.WITH}, {RULE_SEGMENTS_CTE},
cells AS (
    SELECT coalesce(segment, 'Unknown') AS segment, coalesce(category, '') AS category, {sql.ORDER_TOTALS}
    FROM product_orders LEFT JOIN segments USING (customer_id) GROUP BY 1, 2
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY segment) AS order_share FROM cells"""


def top_designs_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten designs by revenue for each category and month."""
    landed = Landed(spark, data_dir)
    return reports.top_designs(
        get_dated_orders(landed.sales, "sku", "qty", "amount"), landed.products
    )


TOP_DESIGNS_BY_MONTH_SQL = f"""{sql.WITH},
cells AS (
    SELECT {sql.month()} AS month, category, design_no, {sql.units()} AS qty, {sql.sum_amount()} AS amount
    FROM product_orders WHERE sale_ts IS NOT NULL AND design_no <> '' GROUP BY ALL
)
SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY amount DESC, design_no))::INT AS sales_rank,
       design_no, qty, amount
FROM cells QUALIFY sales_rank <= 10"""


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each category's monthly revenue."""
    landed = Landed(spark, data_dir)
    return reports.category_growth(
        get_dated_orders(landed.sales, "sku", "qty", "amount"), landed.products
    )


CATEGORY_GROWTH_SQL = f"""{sql.WITH},
cells AS (
    SELECT coalesce(category, '') AS category, date_trunc('month', sale_ts) AS start, {sql.sum_amount()} AS amount
    FROM product_orders WHERE sale_ts IS NOT NULL GROUP BY 1, 2
)
SELECT c.category, {sql.month("c.start")} AS month, c.amount,
       coalesce(m.amount, 0) AS prior_month_amount, coalesce(y.amount, 0) AS prior_year_amount,
       CASE WHEN m.amount > 0 THEN (c.amount - m.amount)::DOUBLE / m.amount END AS month_growth,
       CASE WHEN y.amount > 0 THEN (c.amount - y.amount)::DOUBLE / y.amount END AS year_growth
FROM cells c
LEFT JOIN cells m ON m.category = c.category AND m.start = c.start - INTERVAL 1 MONTH
LEFT JOIN cells y ON y.category = c.category AND y.start = c.start - INTERVAL 1 YEAR"""


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with rolling 7-day revenue and 30- and 90-day active customer counts."""
    return reports.rolling_sales(
        get_dated_orders(Landed(spark, data_dir).sales, *TOTALS_INPUT_COLUMNS)
    )


ROLLING_DAILY_SALES_SQL = f"""{sql.WITH},
windows AS (
    SELECT *, sale_ts::DATE + age::INT AS sale_date
    FROM (SELECT sale_ts, amount, customer_id, unnest(range(90)) AS age FROM orders WHERE sale_ts IS NOT NULL)
)
SELECT sale_date, count(*) FILTER (age = 0) AS order_count, {sql.sum_amount("if(age = 0, amount, 0)")} AS amount,
       {sql.sum_amount("if(age < 7, amount, 0)")} AS amount_7d,
       count(DISTINCT customer_id) FILTER (age < 30) AS customers_30d, count(DISTINCT customer_id) AS customers_90d
FROM windows GROUP BY sale_date HAVING order_count > 0"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and compute their median and maximum durations."""
    return orders.compute_status_transitions(Landed(spark, data_dir).sales)


STATUS_TRANSITIONS_SQL = f"""{sql.WITH},
states AS (
    SELECT order_id, sale_ts, arg_min(status, row_id) AS status FROM sales
    WHERE sale_ts IS NOT NULL AND order_id <> '' GROUP BY ALL
),
spells AS (FROM states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY sale_ts)),
steps AS (
    SELECT status AS from_status, lead(status) OVER timeline AS to_status,
           (epoch_us(lead(sale_ts) OVER timeline) - epoch_us(sale_ts)) / 3600e6 AS duration
    FROM spells WINDOW timeline AS (PARTITION BY order_id ORDER BY sale_ts)
)
SELECT from_status, to_status, count(*) AS transition_count, median(duration) AS median_hours,
       max(duration) AS max_hours
FROM steps WHERE to_status IS NOT NULL GROUP BY ALL"""


def design_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, rate and amount of cancelled, returned or lost orders per design."""
    landed = Landed(spark, data_dir)
    return reports.design_cancellations(
        latest_orders(landed.sales, "sku", "status", "amount"), landed.products
    )


DESIGN_CANCELLATION_RATES_SQL = f"""{sql.WITH}
SELECT design_no, count(*) AS order_count, count(*) FILTER (status_type = 'Cancelled') AS cancelled_count,
       cancelled_count / order_count AS cancellation_rate,
       {sql.sum_amount("if(status_type = 'Cancelled', amount, 0)")} AS cancelled_amount
FROM product_orders LEFT JOIN statuses USING (status) WHERE code IS NOT NULL GROUP BY design_no"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKU pairs that co-occur in at least two orders, with support and lift."""
    return baskets.bought_together(Landed(spark, data_dir).sales)


BOUGHT_TOGETHER_SQL = f"""{sql.WITH},
items AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets
    FROM (SELECT DISTINCT order_id, sku FROM sales WHERE order_id <> '' AND sku <> '')
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pair_orders, a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets HAVING count(*) >= 2"""
