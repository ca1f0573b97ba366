"""SQL expressions and common table expressions (CTEs) shared across queries."""

from tillstar.functions.text import WHITE_SPACE


def strip(expr: str) -> str:
    return f"trim({expr}, '{WHITE_SPACE}')"


def code(expr: str) -> str:
    return f"""upper(replace({strip(f"coalesce({expr}, '')")}, 'ß', 'SS'))"""


def days_to(end_date: str, start_ts: str) -> str:
    return f"floor((epoch_us({end_date}::TIMESTAMP) - epoch_us({start_ts})) / 86400e6)::INT"


def units(expr: str = "qty") -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def sum_amount(expr: str = "amount") -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(38, 2)"


def month(timestamp: str = "sale_ts") -> str:
    return f"strftime({timestamp}, '%Y-%m')"


def address_part(position_from_end: int) -> str:
    return strip(f"string_split(address, ',')[-{position_from_end}]")


def movement_class(days: str) -> str:
    return f"CASE WHEN {days} <= 30 THEN 'Fast-moving' WHEN {days} <= 90 THEN 'Slow-moving' ELSE 'Non-moving' END"


def _coalesce_text_columns(*columns: str) -> str:
    return (
        "* REPLACE ("
        + ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)
        + ")"
    )


AS_OF = "'2024-01-01'"
EXPORTS_AS_OF = "'2024-02-26'"

ORDER_TOTALS = f"count(*) AS order_count, count(DISTINCT customer_id) AS customer_count, {units()} AS qty, {sum_amount()} AS amount"

_CITY_EXPR = strip("regexp_extract(address, '(?s)^(.*),[^,]*,[^,]*$', 1)")
ADDRESS_PARTS = (
    f"{address_part(1)} AS country, {address_part(2)} AS state, {_CITY_EXPR} AS city"
)

_SALES_COLUMNS = _coalesce_text_columns(
    "order_id", "status", "sku", "currency", "customer_type", "address"
)
_PRODUCT_COLUMNS = _coalesce_text_columns(
    "sku_code", "design_no", "category", "color", "size"
)

# Every statement starts with this clause; unreferenced CTEs are never evaluated.
WITH = f"""
WITH RECURSIVE
sales AS (SELECT {_SALES_COLUMNS} FROM sales_raw),
exports AS (SELECT DISTINCT {_SALES_COLUMNS} FROM sales_updates),
all_sales AS (FROM sales UNION ALL BY NAME FROM exports),
products AS (SELECT {_PRODUCT_COLUMNS} FROM product_raw),
all_products AS (FROM products UNION ALL BY NAME SELECT {_PRODUCT_COLUMNS} FROM product_updates),
orders AS (FROM sales QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sale_ts DESC NULLS LAST, row_id) = 1),
all_orders AS (
    FROM all_sales
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY sale_ts DESC NULLS LAST, export_date NULLS FIRST, row_id
    ) = 1
),
catalogue AS (
    SELECT {code("sku_code")} AS code, design_no, category, color, size, stock FROM products
    WHERE code <> '' QUALIFY row_number() OVER (PARTITION BY code ORDER BY row_id) = 1
),
product_orders AS (FROM orders LEFT JOIN catalogue ON code = {code("sku")}),
customers AS (
    SELECT customer_id, customer_type, address, {ADDRESS_PARTS}
    FROM sales WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_id) = 1
),
statuses AS (
    SELECT unnest(names) AS status, status_type FROM (VALUES
        ('Completed', ['Shipped - Delivered to Buyer', 'Shipped - Picked Up']),
        ('Pending', ['Shipped', 'Pending', 'Pending - Waiting for Pick Up', 'Shipped - Out for Delivery']),
        ('Cancelled', ['Cancelled', 'payment_failed', 'Shipped - Returned to Seller', 'Shipped - Returning to Seller',
                       'Shipped - Lost in Transit', 'Shipped - Rejected by Buyer'])
    ) AS kinds(status_type, names)
)"""
