"""Validation and ingestion of uploads and exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.orders import CUSTOMER_ATTRIBUTES, deduplicate_deliveries
from tillstar.operators.relational import union_all
from tillstar.plans.intake import ExportLoad, LandingZone, log_intake
from tillstar.queries import sql
from tillstar.scratch import new_scratch_path
from tillstar.sinks.types import conform_types
from tillstar.sources.landed import Landed


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log whether each uploaded workbook is readable, has both sheets and all headers, and is not a duplicate."""
    return log_intake(
        Landed(spark, data_dir).table("workbooks"),
        new_scratch_path(spark, "intake-log"),
    ).read()


def csv_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as typed rows and quarantine invalid ones. Return both, with rejection reasons in `problem`."""
    landing = LandingZone(spark, new_scratch_path(spark, "csv-sales"))
    landing.ingest_csv(Landed(spark, data_dir).table("csv_lines"))
    return union_all(
        [
            landing.quarantine.read().select("line_id", "problem"),
            landing.accepted.read(),
        ]
    )


def warehouse_type_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exported rows with warehouse types and quarantine out-of-range rows. Return both, cast to those types."""
    landing = LandingZone(spark, new_scratch_path(spark, "conformed-sales"))
    landing.conform(
        deduplicate_deliveries(
            Landed(spark, data_dir).sales_updates.drop(
                "export_date", *CUSTOMER_ATTRIBUTES
            )
        )
    )
    return union_all(
        [
            landing.accepted.read(),
            conform_types(landing.quarantine.read().drop("rejected_column")),
        ]
    )


WAREHOUSE_TYPE_CONFORM_SQL = f"""{sql.WITH}
SELECT row_id, order_id, date_trunc('second', sale_ts) AS sale_ts, status, sku, TRY_CAST(qty AS INT) AS qty, currency,
       amount::DOUBLE AS amount, TRY_CAST(customer_id AS UINTEGER)::BIGINT AS customer_id,
       CASE WHEN exports.customer_id NOT BETWEEN 0 AND 4294967295 THEN 'customer_id'
            WHEN exports.qty NOT BETWEEN -2147483648 AND 2147483647 THEN 'qty' END AS rejected_column
FROM exports"""


def export_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each weekly export independently, append it to the target table, and return the load log."""
    loader = ExportLoad(spark, new_scratch_path(spark, "export-load"))
    loader.append(Landed(spark, data_dir).sales_updates)
    return loader.load_log.read()


EXPORT_APPEND_LOAD_SQL = f"""{sql.WITH},
marked AS (
    SELECT *, {sql.strip("currency")} = '' AS blank,
           row_number() OVER (PARTITION BY export_date, order_id ORDER BY sale_ts DESC NULLS LAST, row_id) = 1 AS kept
    FROM exports
),
runs AS (
    SELECT export_date, count(*) AS rows_read, count(DISTINCT currency) FILTER (NOT blank) AS currency_count,
           if(currency_count = 1, count(*) FILTER (blank), 0) AS rows_filled, count(*) FILTER (kept) AS rows_written,
           {sql.sum_amount("if(kept, amount, 0)")} AS amount_written
    FROM marked GROUP BY export_date
)
SELECT *, (sum(rows_written) OVER (ORDER BY export_date))::BIGINT AS table_rows FROM runs"""
