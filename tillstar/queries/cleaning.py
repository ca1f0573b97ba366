"""Individual cleaning steps and data quality reports for the raw sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from tillstar.operators import catalogue, orders, products, relational
from tillstar.operators.profiling import profile_columns
from tillstar.queries import sql
from tillstar.schemas import PRODUCT, SALES
from tillstar.scratch import materialize
from tillstar.sources.landed import Landed


def _read_product_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.fill_null_strings(Landed(spark, data_dir).products)


def fill_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sales sheet with null strings replaced by ''."""
    return relational.fill_null_strings(Landed(spark, data_dir).sales)


FILL_BLANKS_SQL = f"{sql.WITH} SELECT * FROM sales"


def fill_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's currency, filling blanks if the sheet uses only one currency."""
    return orders.fill_currency(fill_blanks(spark, data_dir)).select(
        "row_id", "order_id", "currency"
    )


FILLED_CURRENCY_EXPR = f"""coalesce(CASE WHEN {sql.strip("currency")} = '' THEN (
    SELECT min(currency) FROM sales WHERE {sql.strip("currency")} <> '' HAVING count(DISTINCT currency) = 1
) END, currency)"""
FILL_CURRENCY_SQL = (
    f"{sql.WITH} SELECT row_id, order_id, {FILLED_CURRENCY_EXPR} AS currency FROM sales"
)


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row of each order."""
    return orders.latest_orders(Landed(spark, data_dir).sales)


LATEST_ORDER_SQL = f"{sql.WITH} SELECT * FROM orders"


def order_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by order deduplication, with a reason that shows whether data is lost."""
    return orders.audit_dropped_rows(Landed(spark, data_dir).sales)


ORDER_DEDUP_AUDIT_SQL = f"""{sql.WITH},
marked AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(SALES.names)} ORDER BY row_id) > 1 AS again FROM sales)
SELECT m.row_id, order_id, o.row_id AS kept_row_id,
       CASE WHEN again THEN 'repeat' WHEN m.sku = o.sku THEN 'superseded' ELSE 'other_line' END AS reason,
       m.sku, m.qty, m.amount
FROM marked m JOIN orders o USING (order_id) WHERE m.row_id <> o.row_id"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each weekly export's rows, and how many belong to previously loaded orders."""
    landed = Landed(spark, data_dir)
    return orders.summarize_late_arrivals(landed.sales, landed.sales_updates)


LATE_ARRIVAL_REPORT_SQL = f"""{sql.WITH},
arrivals AS (
    SELECT *, (export_date - sale_ts::DATE)::INT AS days, EXISTS (
        FROM all_sales a WHERE a.order_id = e.order_id AND coalesce(a.export_date < e.export_date, true)
    ) AS known_order FROM exports e
)
SELECT export_date,
       CASE WHEN days IS NULL THEN 'undated' WHEN days <= 7 THEN 'on_time' WHEN days <= 30 THEN 'late'
            ELSE 'very_late' END AS lag_band,
       known_order, count(*) AS row_count, max(days) AS max_lag_days, {sql.sum_amount()} AS amount
FROM arrivals GROUP BY ALL"""


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank, padded and distinct values in every column of both sheets."""
    landed = Landed(spark, data_dir)
    return relational.union_all(
        profile_columns(landed.table(name).drop("row_id")).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("sales_raw", "product_raw")
    )


def _profile_sql(table: str, column: str) -> str:
    text = f"{column}::VARCHAR"
    is_text = f"typeof(min({column})) = 'VARCHAR'"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           CASE WHEN {is_text} THEN count(*) FILTER ({sql.strip(text)} = '') END AS blank_count,
           CASE WHEN {is_text} THEN count(*) FILTER ({sql.strip(text)} NOT IN ('', {text})) END AS padded_count,
           CASE WHEN {is_text} THEN coalesce(max(length({text})), 0)::INT END AS max_length
    FROM {table}"""


SHEET_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(table, column)
    for table, sheet in (("sales_raw", SALES), ("product_raw", PRODUCT))
    for column in sheet.names
)


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales rows priced above 5x or below 1/5 of their SKU's median, e.g. due to a missing decimal point."""
    return orders.find_unit_price_outliers(Landed(spark, data_dir).sales)


UNIT_PRICE_OUTLIERS_SQL = f"""{sql.WITH},
priced AS (
    SELECT row_id, sku, qty, (amount::DECIMAL(38, 2) * 100)::HUGEINT AS cents, cents / qty / 100 AS unit_price,
           count(*) OVER (PARTITION BY sku) AS n
    FROM sales WHERE qty > 0 AND amount > 0 AND sku <> ''
),
usual AS (FROM priced WHERE n >= 5 QUALIFY row_number() OVER (PARTITION BY sku ORDER BY unit_price) = ceil(n / 2))
SELECT p.row_id, sku, p.unit_price, u.unit_price AS usual_price,
       CASE WHEN p.cents * u.qty > 5 * u.cents * p.qty THEN 'high'
            WHEN 5 * p.cents * u.qty < u.cents * p.qty THEN 'low' END AS direction
FROM priced p JOIN usual u USING (sku) WHERE direction IS NOT NULL"""


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find designs with conflicting colors or categories across the Product sheet and the catalogue updates."""
    landed = Landed(spark, data_dir)
    all_products = relational.fill_null_strings(
        relational.union_all([landed.products, landed.product_updates])
    )
    return products.find_attribute_conflicts(
        all_products, in_base=bool_or(col("export_date").isNull())
    )


ATTRIBUTE_CONFLICTS_SQL = f"""{sql.WITH},
cells AS (
    SELECT design_no, export_date, unnest(['color', 'category']) AS attribute, unnest([color, category]) AS value
    FROM all_products
)
SELECT design_no, attribute, value, count(*) AS row_count,
       count(*) OVER (PARTITION BY design_no, attribute) AS value_count, bool_or(export_date IS NULL) AS in_base
FROM cells WHERE value <> '' GROUP BY design_no, attribute, value QUALIFY value_count > 1"""


def design_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each design's donor row for imputing color and category, with counts of the missing values."""
    return products.select_design_donors(_read_product_sheet(spark, data_dir))


_DESIGNS_CTE = f"""
donors AS (
    FROM products WHERE color <> '' AND category <> ''
    QUALIFY row_number() OVER (PARTITION BY design_no ORDER BY row_id) = 1
),
designs AS (
    SELECT design_no, count(*) AS row_count, count(*) FILTER ({sql.strip("color")} = '') AS blank_colors,
           count(*) FILTER ({sql.strip("category")} = '') AS blank_categories,
           count(DISTINCT nullif(color, '')) > 1 OR count(DISTINCT nullif(category, '')) > 1 AS has_conflict
    FROM products GROUP BY design_no
)"""
DESIGN_DONORS_SQL = f"""{sql.WITH}, {_DESIGNS_CTE}
SELECT design_no, row_id AS donor_row_id, color, category, row_count, blank_colors, blank_categories
FROM designs LEFT JOIN donors USING (design_no)"""


def sku_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product rows whose SKU code is missing, is duplicated, or collides with another after normalisation."""
    return products.find_sku_defects(_read_product_sheet(spark, data_dir))


SKU_DEFECTS_SQL = f"""{sql.WITH},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY sku_code) AS copies,
           count(*) OVER (PARTITION BY {sql.code("sku_code")}) AS sharing_rows
    FROM products
)
SELECT row_id, sku_code, design_no,
       CASE WHEN sku_code = '' THEN 'empty' WHEN copies > 1 THEN 'duplicate' ELSE 'collision' END AS defect,
       sharing_rows
FROM counted WHERE sku_code = '' OR sharing_rows > 1"""


def sku_recovery_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each design with a missing SKU code, find the sold SKUs that contain its design number."""
    return products.find_recovery_matches(
        _read_product_sheet(spark, data_dir), Landed(spark, data_dir).sales
    )


_MATCHES_CTE = """
matches AS (
    SELECT design_no, empty_rows, first_row_id, count(sku) AS match_count,
           CASE WHEN count(sku) = 1 THEN min(sku) END AS recovered_sku
    FROM (
        SELECT design_no, count(*) AS empty_rows, min(row_id) AS first_row_id FROM products
        WHERE sku_code = '' GROUP BY design_no
    )
    LEFT JOIN (SELECT DISTINCT sku FROM sales) ON contains(sku, design_no)
    GROUP BY ALL
)"""
SKU_RECOVERY_MATCHES_SQL = f"{sql.WITH}, {_MATCHES_CTE} SELECT * FROM matches"


def size_from_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Product sheet with blank sizes filled from the SKU code's suffix."""
    return products.fill_size_from_sku(_read_product_sheet(spark, data_dir))


_SIZED_CTE = f"""
sized AS (
    SELECT * REPLACE (if({sql.strip("size")} = '', string_split(sku_code, '-')[-1], size) AS size) FROM products
)"""
SIZE_FROM_SKU_SQL = f"{sql.WITH}, {_SIZED_CTE} SELECT * FROM sized"


def impute_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Product sheet with sizes filled, and colors and categories imputed from each design's donor row."""
    return products.impute_attributes(size_from_sku(spark, data_dir))


_FILLED_CTE = f"""{_SIZED_CTE}, {_DESIGNS_CTE},
filled AS (
    SELECT p.* REPLACE (
        if({sql.strip("p.category")} = '' AND NOT has_conflict, coalesce(d.category, p.category), p.category)
            AS category,
        if({sql.strip("p.color")} = '' AND NOT has_conflict, coalesce(d.color, p.color), p.color) AS color
    ), has_conflict
    FROM sized p JOIN designs USING (design_no) LEFT JOIN donors d USING (design_no)
)"""
IMPUTE_ATTRIBUTES_SQL = f"{sql.WITH}, {_FILLED_CTE} SELECT * FROM filled"


def recover_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's SKU code after recovering missing ones from sales, stopping at the first design that fails."""
    matches = products.filter_before_first_failure(
        materialize(sku_recovery_matches(spark, data_dir))
    )
    return products.recover_codes(_read_product_sheet(spark, data_dir), matches).select(
        "row_id", "design_no", "sku_code"
    )


_RECOVERED_CTE = f"""{_FILLED_CTE}, {_MATCHES_CTE},
failure AS (SELECT min(first_row_id) AS failed_row FROM matches WHERE match_count <> 1),
recovered AS (
    SELECT f.* REPLACE (
        if(sku_code = '' AND coalesce(first_row_id < (FROM failure), true), recovered_sku, sku_code) AS sku_code
    )
    FROM filled f LEFT JOIN matches USING (design_no)
)"""
RECOVER_SKU_SQL = (
    f"{sql.WITH}, {_RECOVERED_CTE} SELECT row_id, design_no, sku_code FROM recovered"
)


def synthesize_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's SKU code after recovery, and after generating codes for those still missing or duplicated."""
    repaired = products.repair_codes(
        impute_attributes(spark, data_dir), Landed(spark, data_dir).sales
    )
    return repaired.select("row_id", "design_no", "sku_code")


_COMPOSED_CODE_EXPR = "concat_ws('-', design_no, category, color, size)"
_UNUSABLE_CODE_EXPR = "(sku_code = '' OR sku_code IN (SELECT sku_code FROM products GROUP BY 1 HAVING count(*) > 1))"
_REPAIRED_CTE = f"""{_RECOVERED_CTE},
repaired AS (
    SELECT * REPLACE (if((FROM failure) IS NOT NULL AND {_UNUSABLE_CODE_EXPR}, {_COMPOSED_CODE_EXPR}, sku_code) AS sku_code) FROM recovered
)"""
SYNTHESIZE_SKU_SQL = (
    f"{sql.WITH}, {_REPAIRED_CTE} SELECT row_id, design_no, sku_code FROM repaired"
)


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Product sheet with SKU codes and sizes trimmed and upper-cased, and unknown sizes set to 'FREE'."""
    sheet = _read_product_sheet(spark, data_dir)
    return products.normalize_products(sheet, valid_sizes=sheet)


_NORMALIZED_COLUMNS = f"""row_id, {sql.code("sku_code")} AS sku_code, design_no, category, color,
    if({sql.code("size")} IN (SELECT size FROM products), {sql.code("size")}, 'FREE') AS size, stock"""
NORMALIZE_PRODUCTS_SQL = f"{sql.WITH} SELECT {_NORMALIZED_COLUMNS} FROM products"
CLEANED_PRODUCTS_CTE = f"""{_REPAIRED_CTE},
cleaned AS (SELECT {_NORMALIZED_COLUMNS} FROM repaired WHERE NOT EXISTS (FROM designs WHERE has_conflict))"""


def product_repair_by_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each design in the Product sheet independently, so that one invalid design does not block the others."""
    landed = Landed(spark, data_dir)
    return products.clean_products_by_design(landed.products, landed.sales).drop(
        "stock"
    )


PRODUCT_REPAIR_BY_DESIGN_SQL = f"""{sql.WITH}, {_FILLED_CTE}, {_MATCHES_CTE},
decided AS (
    SELECT *, CASE WHEN sku_code = '' AND match_count = 1 THEN 'recovered' WHEN {_UNUSABLE_CODE_EXPR} THEN 'composed'
                   ELSE 'kept' END AS repair
    FROM filled LEFT JOIN matches USING (design_no)
)
SELECT row_id,
       {sql.code(f"CASE repair WHEN 'recovered' THEN recovered_sku WHEN 'kept' THEN sku_code ELSE {_COMPOSED_CODE_EXPR} END")}
           AS sku_code,
       design_no, category, color,
       if({sql.code("size")} IN ('XXS', 'XS', 'S', 'M', 'L', 'XL', 'XXL', '3XL', '4XL'), {sql.code("size")}, 'FREE')
           AS size,
       has_conflict, repair
FROM decided"""


def unmatched_sold_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold SKUs that match no product, with the reason and the affected sales totals."""
    landed = Landed(spark, data_dir)
    return catalogue.unmatched_skus(landed.sales, landed.products)


UNMATCHED_SOLD_SKUS_SQL = f"""{sql.WITH},
sold AS (
    SELECT sku, count(*) AS row_count, {sql.units()} AS qty, {sql.sum_amount()} AS amount, max(sale_ts) AS last_sale_ts
    FROM sales WHERE sku NOT IN (SELECT code FROM catalogue) GROUP BY sku
)
SELECT sku,
       CASE WHEN {sql.code("sku")} = '' THEN 'blank' WHEN code IS NULL THEN 'unknown' ELSE 'spelling' END AS reason,
       row_count, qty, amount, last_sale_ts
FROM sold LEFT JOIN catalogue ON code = {sql.code("sku")}"""


def sku_typo_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalogue codes at edit distance 1 from each unknown sold SKU."""
    landed = Landed(spark, data_dir)
    return catalogue.typo_matches(landed.sales, landed.products)


SKU_TYPO_MATCHES_SQL = f"""{sql.WITH},
typed AS (SELECT {sql.code("sku")} AS sku, count(*) AS row_count FROM sales GROUP BY 1),
strangers AS (FROM typed WHERE sku <> '' AND sku NOT IN (SELECT code FROM catalogue)),
near AS MATERIALIZED (
    SELECT sku, code FROM strangers
    JOIN catalogue ON abs(length(sku) - length(code)) <= 1 AND levenshtein(sku, code) <= 4
),
candidates AS (
    FROM near WHERE list_bool_or([
        sku[:i] = code[:i] AND (sku[i + 2:] IN (code[i + 1:], code[i + 2:]) OR sku[i + 1:] = code[i + 2:])
        FOR i IN generate_series(0, length(sku))
    ])
)
SELECT sku, row_count, count(code) AS candidate_count, min(code) AS suggested_sku
FROM strangers LEFT JOIN candidates USING (sku) GROUP BY ALL"""
