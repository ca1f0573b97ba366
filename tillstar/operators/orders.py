"""Deduplicate exported order lines to one row per order, and audit the dropped rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat,
    count,
    datediff,
    floor,
    lit,
    lpad,
    max_by,
    min_by,
    struct,
    to_date,
    unix_date,
    when,
)

from tillstar.functions import alias_columns, quoted
from tillstar.functions.dates import seconds_between
from tillstar.functions.rules import STATUS_TYPES, first_match
from tillstar.functions.text import is_blank, null_to_empty
from tillstar.functions.totals import to_cents, exact, total, sum_money
from tillstar.operators.ordering import (
    Ordered,
    contains_position,
    compute_value_positions,
)
from tillstar.operators.relational import (
    fill_null_strings,
    create_literal_table,
    join_lookup,
    global_aggregate,
)

# Stored in the customer dimension instead of the sales table.
CUSTOMER_ATTRIBUTES = ("customer_type", "address")


def build_status_dimension(
    spark: SparkSession, status_types: Mapping[str, Sequence[str]] = STATUS_TYPES
) -> DataFrame:
    """Build a dimension table mapping each known status to its type."""
    rows = [
        (status, status_type)
        for status_type, statuses in status_types.items()
        for status in statuses
    ]
    return create_literal_table(spark, rows, "status string, status_type string")


def deduplicate_deliveries(exports: DataFrame) -> DataFrame:
    """Drop exact duplicates from an at-least-once feed, leaving one row per `row_id`."""
    return exports.distinct()


def summarize_currency_usage(
    sales: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Compute `rows_read`, `blank_rows`, `currency_count` and `only_currency` (if unique), per key or overall.

    For pre-aggregated sales, `weight` names the column holding the number of source rows that each row represents.
    """
    non_blank_currency = when(~is_blank("currency"), col("currency"))
    return (
        sales.groupBy(*keys, "currency")
        .agg((F.sum(weight) if weight else count("*")).alias("count"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                rows_read=total("count"),
                blank_rows=total(when(non_blank_currency.isNull(), col("count"))),
                currency_count=count(non_blank_currency),
                only_currency=when(
                    count(non_blank_currency) == 1, F.min(non_blank_currency)
                ),
            )
        )
    )


def with_default_currency(sales: DataFrame, currency: Column | str | None) -> DataFrame:
    """Replace blank currencies with `currency`. A null default leaves them unchanged."""
    return sales.withColumn(
        "currency", coalesce(when(is_blank("currency"), lit(currency)), "currency")
    )


def fill_currency(sales: DataFrame) -> DataFrame:
    """Fill blank currencies if the table uses exactly one. Comparison is case- and whitespace-sensitive."""
    return with_default_currency(
        sales, global_aggregate(summarize_currency_usage(sales), F.min("only_currency"))
    )


def precedence(df: DataFrame, struct_column: str | None = None) -> Column:
    """Build a sort key for an order's rows, optionally nested in `struct_column`. The maximum is its current state.

    Later timestamps rank higher and undated rows rank lowest. Ties are broken by earliest arrival: the Sales sheet (no
    `export_date`), then the earlier export, then the lower `row_id`.
    """
    get_field = col(struct_column).getField if struct_column else col
    sort_fields = {"sale_ts": get_field("sale_ts")}
    if "export_date" in df.columns:
        sort_fields |= {
            "from_sheet": get_field("export_date").isNull(),
            "export": -unix_date(get_field("export_date")),
        }
    return struct(
        *alias_columns(**sort_fields, arrival=bitwise_not(get_field("row_id")))
    )


def precedence_sort_key() -> Column:
    """Encode `precedence` as a string with the same sort order. Requires an `export_date` column."""
    days = unix_date(to_date("sale_ts"))
    micros = (
        seconds_between(to_date("sale_ts").cast("timestamp_ntz"), "sale_ts") * 1_000_000
    ).cast("bigint")
    export_rank = coalesce(-unix_date("export_date"), lit(2**31 - 1))
    fields = (
        field.cast("bigint").bitwiseXOR(-(2**63))
        for field in (days, micros, export_rank, bitwise_not("row_id"))
    )
    return concat(*(lpad(F.hex(coalesce(field, lit(0))), 16, "0") for field in fields))


def latest_orders(
    sales: DataFrame, *columns: str, keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Return the latest row per order, with null strings replaced by ''. Rows without an order ID form one order.

    Passing `columns` prunes all others from the scan and the shuffle. Adding "sku" to `keys` keeps every line of an
    order. Rows are aggregated on the map side first, so a very large order does not cause skew.
    """
    value_columns = [name for name in columns or sales.columns if name not in keys]
    latest = max_by(struct(*map(quoted, value_columns)), precedence(sales))
    orders = (
        fill_null_strings(sales)
        .groupBy(*keys)
        .agg(latest.alias("_latest"))
        .select(*keys, "_latest.*")
    )
    return orders if columns else orders.select(*map(quoted, sales.columns))


def get_dated_orders(sales: DataFrame, *columns: str) -> DataFrame:
    """Return `latest_orders` with `sale_ts`, excluding orders that have no timestamp."""
    return latest_orders(sales.where(col("sale_ts").isNotNull()), "sale_ts", *columns)


def audit_dropped_rows(sales: DataFrame) -> DataFrame:
    """Classify each row dropped by `latest_orders` as 'repeat' (harmless), 'superseded' or 'other_line' (data loss)."""
    sales = fill_null_strings(sales)
    data_columns = [quoted(name) for name in sales.columns if name != "row_id"]
    originals = sales.groupBy(*data_columns).agg(F.min("row_id").alias("row_id"))
    originals = originals.select("row_id", lit(True).alias("is_original"))
    latest = latest_orders(sales, "row_id", "sku").toDF(
        "order_id", "kept_row_id", "kept_sku"
    )
    reason = first_match(
        [
            (col("is_original").isNull(), "repeat"),
            (col("sku") == col("kept_sku"), "superseded"),
        ],
        "other_line",
    )
    return (
        join_lookup(sales, latest, "order_id")
        .where(col("row_id") != col("kept_row_id"))
        .join(originals, "row_id", "left")
        .select(
            "row_id",
            "order_id",
            "kept_row_id",
            reason.alias("reason"),
            "sku",
            "qty",
            "amount",
        )
    )


def summarize_late_arrivals(
    sales: DataFrame, exports: DataFrame, on_time_days: int = 7, late_days: int = 30
) -> DataFrame:
    """Aggregate exported rows by export date, lag band and whether their order was already loaded."""
    lag = datediff("export_date", to_date("sale_ts"))
    lag_band = first_match(
        [
            (lag.isNull(), "undated"),
            (lag <= on_time_days, "on_time"),
            (lag <= late_days, "late"),
        ],
        "very_late",
    )
    order_id = null_to_empty("order_id").alias("order_id")
    # Aggregation leaves at most four rows per order and export, so every window partition below is small.
    per_order = (
        deduplicate_deliveries(
            exports.select("row_id", "export_date", "order_id", "sale_ts", "amount")
        )
        .groupBy(order_id, "export_date", lag_band.alias("lag_band"))
        .agg(
            *alias_columns(
                row_count=count("*"), max_lag_days=F.max(lag), amount=F.sum("amount")
            )
        )
        .withColumn(
            "first_export", F.min("export_date").over(Window.partitionBy("order_id"))
        )
    )
    sheet_orders = sales.select(order_id).distinct().withColumn("in_sheet", lit(True))
    is_known_order = col("in_sheet").isNotNull() | (
        col("first_export") < col("export_date")
    )
    return (
        per_order.join(sheet_orders, "order_id", "left")
        .groupBy("export_date", "lag_band", is_known_order.alias("known_order"))
        .agg(
            *alias_columns(
                row_count=F.sum("row_count"),
                max_lag_days=F.max("max_lag_days"),
                amount=sum_money("amount"),
            )
        )
    )


def find_unit_price_outliers(
    sales: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return rows with a unit price above median * `factor` or below median / `factor`, using the SKU's lower median."""
    priced = sales.where(
        (col("qty") > 0) & (col("amount") > 0) & (col("sku") != "")
    ).select(
        "row_id",
        "sku",
        "qty",
        "amount",
        (to_cents("amount").cast("double") / col("qty") / 100).alias("unit_price"),
    )
    prices = compute_value_positions(priced, ["sku"], "unit_price", "qty", "amount")
    medians = prices.where(
        (col("group_rows") >= min_rows) & contains_position(ceil(col("group_rows") / 2))
    )
    medians = medians.select(
        "sku", *alias_columns(usual_price="unit_price", usual=struct("qty", "amount"))
    )
    # Cross-multiply so that rounding errors never flag a price of exactly `factor` times the median.
    scaled_price = to_cents("amount") * exact("usual.qty")
    scaled_median = to_cents("usual.amount") * exact("qty")
    direction = first_match(
        [
            (scaled_price > scaled_median * factor, "high"),
            (scaled_price * factor < scaled_median, "low"),
        ]
    )
    return (
        join_lookup(priced, medians, "sku", "inner")
        .select(
            "row_id", "sku", "unit_price", "usual_price", direction.alias("direction")
        )
        .where(col("direction").isNotNull())
    )


def compute_status_transitions(sales: DataFrame) -> DataFrame:
    """Count order status transitions, with the median and maximum hours spent in the previous status."""
    states = (
        sales.where(col("sale_ts").isNotNull() & (col("order_id") != ""))
        .groupBy("order_id", "sale_ts")
        .agg(min_by(null_to_empty("status"), "row_id").alias("status"))
    )
    status_changes = (
        Ordered.of(states, ["order_id"], ["sale_ts"])
        .with_previous("before", "status")
        .where(~col("status").eqNullSafe(col("before")))
        .with_previous("start", "sale_ts")
    )
    transitions = status_changes.rows.where(col("before").isNotNull()).select(
        *alias_columns(
            from_status="before",
            to_status="status",
            seconds=seconds_between("start", "sale_ts"),
        )
    )

    hours = col("seconds").cast("double") / 3600
    median_position = (col("group_rows") + 1) / 2
    is_median_row = contains_position(floor(median_position)) | contains_position(
        ceil(median_position)
    )
    return (
        compute_value_positions(transitions, ["from_status", "to_status"], "seconds")
        .groupBy("from_status", "to_status")
        .agg(
            *alias_columns(
                transition_count=F.max("group_rows"),
                median_hours=avg(when(is_median_row, hours)),
                max_hours=F.max(hours),
            )
        )
    )
