"""Streaming views of the sales feed. Results are independent of arrival order and micro-batch boundaries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import REPORTING_DATE, days_elapsed, midnight, month_key
from tillstar.functions.rules import (
    NON_MOVING,
    first_match,
    has_status_type,
    movement_class,
)
from tillstar.functions.text import null_to_empty
from tillstar.functions.totals import MONEY_TYPE, total, sum_money
from tillstar.operators.catalogue import build_catalogue, with_normalised_sku
from tillstar.operators.customers import filter_identified_customers
from tillstar.operators.inventory import get_last_sales
from tillstar.operators.orders import (
    CUSTOMER_ATTRIBUTES,
    precedence,
    precedence_sort_key,
)
from tillstar.operators.relational import fill_null_strings, union_all
from tillstar.plans.incremental import (
    SHEET_LOAD_NAME,
    add_stored_totals,
    with_export_date,
)
from tillstar.schemas import SALES
from tillstar.sinks.tables import SnapshotTable
from tillstar.streaming.changes import STATE_SHARDS, to_signed_changelog
from tillstar.streaming.job import AggregateJob, deduplicate_stream


class LatestOrders(AggregateJob):
    """Maintains the latest record for each order, with its earliest sale timestamp and row count."""

    keys = "order_id string"
    values = (
        "row_id bigint, sale_ts timestamp_ntz, status string, sku string, qty bigint, amount decimal(18,2), "
        "customer_id bigint, first_sale_ts timestamp_ntz, rows_seen bigint"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        order_state = struct(
            "row_id", "sale_ts", "status", "sku", "qty", "amount", "customer_id"
        )
        return (
            fill_null_strings(stream_df)
            .groupBy("order_id")
            .agg(
                *alias_columns(
                    latest=max_by(order_state, precedence(stream_df)),
                    first_sale_ts=F.min("sale_ts"),
                    rows_seen=count("*"),
                )
            )
            .select("order_id", "latest.*", "first_sale_ts", "rows_seen")
        )


class DailySales(AggregateJob):
    """Maintains totals per day and currency, deduplicating resent sales lines no matter how late they arrive."""

    keys = "sale_date date, currency string"
    values = f"line_count bigint, qty bigint, amount {MONEY_TYPE}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Deduplicate on a hash of the line to keep the state small, even when addresses are long.
        line_json = to_json(array(*(col(name).cast("string") for name in SALES.names)))
        digest = unhex(sha2(line_json, 256)).alias("line")
        sales_df = fill_null_strings(stream_df.where(col("sale_ts").isNotNull()))
        return (
            deduplicate_stream(
                sales_df.select(digest, "sale_ts", "currency", "qty", "amount"), "line"
            )
            .groupBy(to_date("sale_ts").alias("sale_date"), "currency")
            .agg(
                *alias_columns(
                    line_count=count("*"), qty=total("qty"), amount=sum_money("amount")
                )
            )
        )


class CustomerRfm(AggregateJob):
    """Maintains each customer's first-seen attributes and recency, frequency and monetary (RFM) metrics."""

    keys = "customer_id bigint"
    values = f"customer_type string, address string, last_sale_ts timestamp_ntz, frequency bigint, monetary {MONEY_TYPE}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = fill_null_strings(filter_identified_customers(stream_df))
        # Streaming does not support distinct aggregations, so deduplicate the orders before counting them.
        distinct_orders_df = deduplicate_stream(
            sales_df.select("customer_id", "order_id"), "customer_id", "order_id"
        )
        return (
            union_all([sales_df.drop("order_id"), distinct_orders_df])
            .groupBy("customer_id")
            .agg(
                *alias_columns(
                    first=min_by(struct(*CUSTOMER_ATTRIBUTES), "row_id"),
                    last_sale_ts=F.max("sale_ts"),
                    frequency=count("order_id"),
                    monetary=sum_money("amount"),
                )
            )
            .select("*", "first.*")
        )

    def result(self, as_of: date = REPORTING_DATE) -> DataFrame:
        recency = days_elapsed("last_sale_ts", as_of).alias("recency")
        return self.table.read().select(
            "customer_id", *CUSTOMER_ATTRIBUTES, recency, "frequency", "monetary"
        )


class StatusTotals(AggregateJob):
    """Maintains totals per month and current status, moving an updated order from its old total to its new one.

    Orders are kept in Spark's state store, so a micro-batch reads only the shards holding its orders and the small
    totals table. Increasing `shards` makes small batches cheaper, but the value cannot change after the first run.
    """

    output_mode = "append"
    shards = STATE_SHARDS
    keys = "month string, status string"
    values = f"order_count bigint, qty bigint, amount {MONEY_TYPE}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = fill_null_strings(with_export_date(stream_df))
        order_state = struct(
            null_to_empty(month_key("sale_ts")).alias("month"),
            "status",
            "qty",
            "amount",
        )
        return to_signed_changelog(
            sales_df, col("order_id"), precedence_sort_key(), order_state, self.shards
        )

    def store(self, batch_df: DataFrame, name: str) -> None:
        sign = col("sign")
        signed_sums = {
            "order_count": total(sign),
            "qty": total(sign * col("qty")),
            "amount": total(sign * col("amount")),
        }
        # Persist because the batch is used twice below but must update the state store only once.
        deltas_df = (
            batch_df.groupBy("month", "status")
            .agg(*alias_columns(**signed_sums))
            .persist()
        )
        try:
            totals_df = self.table.group_with_stored(
                deltas_df, **{column: total(column) for column in signed_sums}
            )
            super().store(totals_df.withColumns(add_stored_totals(signed_sums)), name)
        finally:
            deltas_df.unpersist()

    def result(self) -> DataFrame:
        return self.table.read().where(col("order_count") > 0)


class SkuMovement(AggregateJob):
    """Tracks the last sale and movement class of each catalogue SKU, flagging non-moving SKUs that sell again."""

    keys = "sku string"
    values = "last_sale_ts timestamp_ntz"

    def __init__(self, spark: SparkSession, target: str, as_of: date):
        super().__init__(spark, target)
        self.as_of = as_of
        self.start = SnapshotTable(spark, f"{target}/start")

    def start_from(
        self,
        sales_df: DataFrame,
        products_df: DataFrame,
        start_date: date = REPORTING_DATE,
    ) -> None:
        """Snapshot the catalogue with last sales and movement classes as of `start_date`, unless already stored."""
        baseline_df = build_catalogue(products_df).join(
            get_last_sales(sales_df), "sku", "left"
        )
        start_status = movement_class(days_elapsed("last_sale_ts", start_date))
        self.start.replace(
            baseline_df.withColumn("start_status", start_status), SHEET_LOAD_NAME
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_normalised_sku(stream_df, "sku")
            .groupBy("sku")
            .agg(F.max("sale_ts").alias("last_sale_ts"))
        )

    def result(self) -> DataFrame:
        return (
            self.start.read()
            .join(
                self.table.read().withColumnRenamed("last_sale_ts", "streamed_ts"),
                "sku",
                "left",
            )
            .select(
                "sku",
                greatest("last_sale_ts", "streamed_ts").alias("last_sale_ts"),
                "start_status",
            )
            .withColumn(
                "fsn_status", movement_class(days_elapsed("last_sale_ts", self.as_of))
            )
            .withColumn(
                "revived",
                (col("start_status") == NON_MOVING) & (col("fsn_status") != NON_MOVING),
            )
        )


class OrderFulfilment(AggregateJob):
    """Matches each pending order to its completion and checks whether it was fulfilled within `deadline_days`.

    State keeps all distinct completion timestamps per order, because a late pending row may match an earlier one.
    """

    keys = "order_id string"
    values = "pending_ts timestamp_ntz, completed_ts timestamp_ntz, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        as_of: date = REPORTING_DATE,
        deadline_days: int = 14,
    ):
        super().__init__(spark, target)
        self.as_of = as_of
        self.deadline_days = deadline_days

    def transform(self, stream_df: DataFrame) -> DataFrame:
        pending_ts, completed_ts = (
            when(has_status_type("status", status_type), col("sale_ts"))
            for status_type in ("Pending", "Completed")
        )
        events_df = stream_df.where(
            (col("order_id") != "") & coalesce(pending_ts, completed_ts).isNotNull()
        )
        orders_df = events_df.groupBy("order_id").agg(
            *alias_columns(
                pending_ts=F.min(pending_ts), completions=collect_set(completed_ts)
            )
        )
        matched_ts = array_min(
            F.filter("completions", lambda ts: ts >= col("pending_ts"))
        )
        return self._with_outcome(
            orders_df.where("pending_ts is not null").withColumn(
                "completed_ts", matched_ts
            )
        )

    def result(self) -> DataFrame:
        """Return orders with recomputed outcomes, so open orders now past their deadline show as unfulfilled."""
        return self._with_outcome(self.table.read())

    def _with_outcome(self, orders_df: DataFrame) -> DataFrame:
        deadline = col("pending_ts") + make_dt_interval(lit(self.deadline_days))
        completed_ts = col("completed_ts")
        cases = [
            (completed_ts <= deadline, "on_time"),
            (completed_ts > deadline, "late"),
            (deadline < midnight(self.as_of), "unfulfilled"),
        ]
        return orders_df.withColumn("outcome", first_match(cases, "open"))
