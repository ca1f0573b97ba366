"""Ingest files and exports into typed tables, and quarantine invalid records alongside them."""

import logging
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from tillstar.functions import alias_columns
from tillstar.functions.dates import REPORTING_DATE
from tillstar.functions.totals import sum_money
from tillstar.operators.orders import (
    CUSTOMER_ATTRIBUTES,
    summarize_currency_usage,
    deduplicate_deliveries,
    latest_orders,
    with_default_currency,
)
from tillstar.operators.relational import create_literal_table
from tillstar.plans.star import RowsWritten, StarLoad, new_run_id
from tillstar.schemas import PRODUCT, SALES, Sheet
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sinks.keyed import KeyedTable
from tillstar.sinks.tables import AppendTable
from tillstar.sinks.types import conform_types, rejected_column
from tillstar.sources.csv_sales import parse_lines
from tillstar.sources.workbooks import (
    DecodedWorkbooks,
    WorkbookIdExtractor,
    by_path,
    validate_uploads,
    read_folder,
)

log = logging.getLogger(__name__)

REJECTED_UPLOADS = "rejected_uploads"


class LandingZone:
    """A folder with an `accepted` table for valid rows and a `quarantine` table for rejected ones."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.accepted = AppendTable(spark, f"{target}/accepted")
        self.quarantine = AppendTable(spark, f"{target}/quarantine")

    def ingest_sheet(
        self, uploads: DataFrame, sheet: Sheet, load_name: str | None = None
    ) -> None:
        """Write one sheet's typed rows from every upload. Quarantine uploads that lack it, with the reason."""
        workbooks = DecodedWorkbooks(uploads, [sheet])
        self._store(workbooks.rows(sheet), workbooks.rejects(), load_name)

    def ingest_csv(self, lines: DataFrame, load_name: str | None = None) -> None:
        """Write valid lines as typed rows. Quarantine invalid ones with their file name, text and error."""
        parsed = parse_lines(lines).persist()
        is_valid = col("problem").isNull()
        try:
            rejected = parsed.where(~is_valid).select(*lines.columns, "problem")
            self._store(
                parsed.where(is_valid).select("line_id", *SALES.names),
                rejected,
                load_name,
            )
        finally:
            parsed.unpersist()

    def conform(self, df: DataFrame, load_name: str | None = None) -> None:
        """Write rows cast to the warehouse types. Quarantine rows that do not fit, with their original values."""
        accepted = (
            conform_types(df)
            .where(col("rejected_column").isNull())
            .drop("rejected_column")
        )
        flagged = df.withColumn("rejected_column", rejected_column(df.schema))
        self._store(
            accepted, flagged.where(col("rejected_column").isNotNull()), load_name
        )

    def _store(
        self, accepted: DataFrame, rejected: DataFrame, load_name: str | None
    ) -> None:
        writes = partial(self.accepted.append, accepted, load_name), partial(
            self.quarantine.append, rejected, load_name
        )
        if rejected_count := run_concurrently(self.spark, *writes)[1]:
            log.warning(
                "set aside %d records in %s", rejected_count, self.quarantine.path
            )


def log_intake(uploads: DataFrame, path: str) -> AppendTable:
    """Append each upload's validation result to the intake log at `path`."""
    intake_log = AppendTable(uploads.sparkSession, path)
    intake_log.append(validate_uploads(uploads))
    return intake_log


def load_workbooks(
    spark: SparkSession,
    source_dir: str,
    target: str,
    as_of: date = REPORTING_DATE,
    run_id: str | None = None,
    id_extractor: WorkbookIdExtractor = by_path,
    sheets: tuple[Sheet, Sheet] = (SALES, PRODUCT),
    further_columns: bool = False,
) -> RowsWritten:
    """Load a folder of workbooks into the six tables under `target`, and return the row count written to each.

    The workbooks are combined into one Sales and one Product sheet. Files that are invalid for either sheet are
    skipped entirely, and are listed with the reason in `<target>/rejected_uploads`. With `further_columns`, all
    undeclared columns are passed through as strings; to type some of them, pass `sheets` that are `extended` with them.
    """
    star_load = StarLoad(spark, target, as_of, run_id or new_run_id())
    workbooks = DecodedWorkbooks(
        read_folder(spark, source_dir, id_extractor),
        sheets,
        further_columns=further_columns,
    )
    rows_written = star_load.load_all(*map(materialize, workbooks.combined()))
    if rejected_count := star_load.table(REJECTED_UPLOADS).append(
        workbooks.rejects(), star_load.run_id
    ):
        log.warning("set aside %d unusable workbooks", rejected_count)
    return rows_written


class ExportLoad:
    """Appends each weekly export to the `sales` table as a separate run, and records the runs in `load_log`."""

    LOG_VALUES = (
        "rows_read bigint, currency_count bigint, rows_filled bigint, rows_written bigint, "
        "amount_written decimal(38,2), table_rows bigint"
    )

    def __init__(self, spark: SparkSession, target: str):
        self.sales = AppendTable(spark, f"{target}/sales")
        self.load_log = KeyedTable(
            spark, f"{target}/load_log", "export_date date", self.LOG_VALUES
        )

    def append(self, exports: DataFrame) -> None:
        """Append new exports in date order, filling currencies and keeping the latest row per order within each."""
        deduplicated = deduplicate_deliveries(
            exports.select("row_id", "export_date", "currency")
        )
        runs = sorted(summarize_currency_usage(deduplicated, "export_date").collect())
        for run in runs:
            if run.currency_count > 1:
                log.warning(
                    "the export of %s uses %d currencies",
                    run.export_date,
                    run.currency_count,
                )
            df = exports.where(col("export_date") == run.export_date).drop(
                *CUSTOMER_ATTRIBUTES
            )
            orders = with_default_currency(latest_orders(df), run.only_currency)
            self.sales.append(orders, run.export_date.isoformat())
        if runs:
            self._log(runs)

    def _log(self, runs: list[Row]) -> None:
        """Log the runs with metrics computed from the stored table, so a restart also logs the earlier attempt's loads."""
        metrics = (
            self.sales.read()
            .groupBy("export_date")
            .agg(*alias_columns(rows=count("*"), amount=sum_money("amount")))
        )
        metrics_by_date = {row.export_date: row for row in metrics.collect()}
        loaded_dates = [
            date.fromisoformat(load_name) for load_name in self.sales.loads()
        ]
        cumulative_rows = dict(
            zip(
                loaded_dates,
                accumulate(metrics_by_date[day].rows for day in loaded_dates),
                strict=True,
            )
        )
        entries = []
        for run in runs:
            day, rows_filled = run.export_date, (
                run.blank_rows if run.only_currency else 0
            )
            entries.append(
                (
                    day,
                    run.rows_read,
                    run.currency_count,
                    rows_filled,
                    metrics_by_date[day].rows,
                    metrics_by_date[day].amount,
                    cumulative_rows[day],
                )
            )
        self.load_log.upsert(
            create_literal_table(self.sales.spark, entries, self.load_log.definition)
        )
