"""Build the dashboard's six star schema tables from the Sales and Product sheets."""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_compact, count_distinct, expr, lit

from tillstar.clustering.segments import customer_segments
from tillstar.functions import alias_columns
from tillstar.functions.dates import REPORTING_DATE
from tillstar.functions.totals import total
from tillstar.operators.customers import build_customer_dimension
from tillstar.operators.demand import (
    MONTH_COLUMN_PATTERN,
    MonthlyDemand,
    split_variability_table,
)
from tillstar.operators.inventory import classify_fsn
from tillstar.operators.orders import (
    CUSTOMER_ATTRIBUTES,
    summarize_currency_usage,
    latest_orders,
    build_status_dimension,
    with_default_currency,
)
from tillstar.operators.products import check_attributes, clean_products
from tillstar.operators.relational import union_all
from tillstar.operators.rfm import compute_dated_metrics, standardize
from tillstar.schemas import PRODUCT, SALES
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sinks.tables import AppendTable
from tillstar.sinks.types import conform_or_fail
from tillstar.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each table name that the dashboard expects to its key column and a regex for its control total columns.
TABLES = {
    "customer": ("customer_id", None),
    "products": ("sku_code", "stock"),
    "sales": ("order_id", "qty"),
    "stock_fns": ("sku", "days_since_last_sale"),
    "sku_analysis_xyz": ("sku", MONTH_COLUMN_PATTERN),
    "dim_TypeOfStatus": ("status", None),
}

RowsWritten = dict[str, int]


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class StarLoad:
    """One run of the star schema load into the folder `target`. Load methods return the row count written per table.

    Writes are atomic per table. Rerunning with the same `run_id` skips the finished tables and builds the rest;
    a new `run_id` appends. `audit` is called with each table's name and new rows before they are published, and can
    raise to block publication.
    """

    spark: SparkSession
    target: str
    as_of: date = REPORTING_DATE
    run_id: str = field(default_factory=new_run_id)
    audit: Callable[[str, DataFrame], None] | None = None

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.target}/{name}")

    def load_all(self, sales: DataFrame, products: DataFrame) -> RowsWritten:
        """Validate both sheets, then build the tables. Nothing is written if validation fails."""
        if self.finished_tables() == list(TABLES):
            return {}
        SALES.check(sales)
        PRODUCT.check(products)
        check_attributes(products)

        def load_facts_and_stock_classes() -> RowsWritten:
            return (
                self._load_sales_and_products(sales, products)
                | self._load_stock_classes()
            )

        return self._all(
            partial(self.load_customers, sales),
            load_facts_and_stock_classes,
            self.load_statuses,
        )

    def load_customers(self, sales: DataFrame) -> RowsWritten:
        """Load each customer's first-seen attributes and segment, using all sales rows rather than one per order."""

        def build() -> DataFrame:
            segments = customer_segments(
                standardize(compute_dated_metrics(sales, self.as_of))
            )
            return build_customer_dimension(sales).join(segments, "customer_id", "left")

        return self._store("customer", build)

    def load_products(self, products: DataFrame, sales: DataFrame) -> RowsWritten:
        """Load the cleaned Product sheet. Raise `AttributeConflictError` before writing if a design is inconsistent."""
        check_attributes(products)
        return self._load_checked_products(products, sales)

    def load_sales(
        self, sales: DataFrame, sales_counts: DataFrame | None = None
    ) -> RowsWritten:
        """Load the latest row of each order, filling blank currencies if only one currency is used.

        To avoid an extra scan, pass `sales_counts`: the row `count` grouped by `currency` and any other columns.
        """
        if self._is_finished("sales"):
            return {}
        usage = (
            summarize_currency_usage(sales)
            if sales_counts is None
            else summarize_currency_usage(sales_counts, weight="count")
        ).first()
        if usage.currency_count > 1:
            log.warning(
                "the sales use %d currencies, so blank ones are left blank",
                usage.currency_count,
            )
        orders = with_default_currency(
            latest_orders(sales.drop(*CUSTOMER_ATTRIBUTES)), usage.only_currency
        )
        rows_written = self._store("sales", lambda: orders)
        log.info(
            "keeping the latest row per order removed %d rows",
            usage.rows_read - rows_written["sales"],
        )
        return rows_written

    def load_fsn(self, cleaned_products: DataFrame, orders: DataFrame) -> RowsWritten:
        return self._store(
            "stock_fns", lambda: classify_fsn(cleaned_products, orders, self.as_of)
        )

    def load_xyz(
        self, orders: DataFrame, demand: MonthlyDemand | None = None
    ) -> RowsWritten:
        """Load monthly quantities and variability classes, reusing the pre-aggregated `demand` if provided."""

        def build() -> DataFrame:
            return (demand or MonthlyDemand.of_orders(orders)).xyz_classes(
                with_months=True
            )

        return self._store("sku_analysis_xyz", build)

    def load_statuses(self) -> RowsWritten:
        return self._store(
            "dim_TypeOfStatus", lambda: build_status_dimension(self.spark)
        )

    def finished_tables(self) -> list[str]:
        """Return the names of the tables that already contain this run."""
        return [name for name in TABLES if self._is_finished(name)]

    def control_totals(self) -> DataFrame:
        """Return each table's row count, distinct key count and control total, computed from the stored data."""
        return union_all(self._control_totals(name) for name in TABLES)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        """Return this run's rows with warehouse types. Months are unpivoted into a seventh table for a stable schema."""
        tables = {name: self.table(name).read_load(self.run_id) for name in TABLES}
        tables["sku_analysis_xyz"], tables["sku_monthly_demand"] = (
            split_variability_table(tables["sku_analysis_xyz"])
        )
        return {name: conform_or_fail(df) for name, df in tables.items()}

    def export(self, warehouse: Warehouse) -> RowsWritten:
        """Append the `warehouse_tables` to the warehouse, skipping tables that already contain this run."""
        tables = self.warehouse_tables()
        rows_written = {
            name: warehouse.append_conformed(df, name, self.run_id)
            for name, df in tables.items()
        }
        return {
            name: count for name, count in rows_written.items() if count is not None
        }

    def _load_sales_and_products(
        self, sales: DataFrame, products: DataFrame
    ) -> RowsWritten:
        if self._is_finished("sales") and self._is_finished("products"):
            return {}
        # A single scan finds the currencies for the sales load and the sold SKUs for the products load.
        sales_counts = materialize(sales.groupBy("sku", "currency").count())
        return self._all(
            partial(self.load_sales, sales, sales_counts),
            partial(self._load_checked_products, products, sales_counts),
        )

    def _load_stock_classes(self) -> RowsWritten:
        orders, products = (
            self.table(name).read_load(self.run_id) for name in ("sales", "products")
        )
        if self._is_finished("sku_analysis_xyz"):
            return self.load_fsn(products, orders)
        # A SKU's last sale can be derived from its monthly maximums, so both tables share one scan of the orders.
        demand = MonthlyDemand.of_orders(orders, sale_ts=F.max("sale_ts"))
        return self._all(
            partial(self.load_fsn, products, demand.totals),
            partial(self.load_xyz, orders, demand),
        )

    def _load_checked_products(
        self, products: DataFrame, sales: DataFrame
    ) -> RowsWritten:
        return self._store("products", lambda: clean_products(products, sales))

    def _is_finished(self, name: str) -> bool:
        return self.run_id in self.table(name).loads()

    def _store(self, name: str, build: Callable[[], DataFrame]) -> RowsWritten:
        if self._is_finished(name):
            return {}
        return {
            name: self.table(name).append(
                build(), self.run_id, self.audit and partial(self.audit, name)
            )
        }

    def _all(self, *loaders: Callable[[], RowsWritten]) -> RowsWritten:
        return {
            name: count
            for rows_written in run_concurrently(self.spark, *loaders)
            for name, count in rows_written.items()
        }

    def _control_totals(self, name: str) -> DataFrame:
        df = self.table(name).read()
        key_column, pattern = TABLES[name]
        columns = ", ".join(
            f"`{column}`"
            for column in df.columns
            if pattern and re.fullmatch(pattern, column)
        )
        values = array_compact(expr(f"array({columns})").cast("array<bigint>"))
        control_total = total(
            aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
        return df.agg(
            *alias_columns(
                table_name=lit(name),
                row_count=F.count("*"),
                key_count=count_distinct(key_column),
                control_total=control_total,
            )
        )
