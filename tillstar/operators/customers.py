"""Customer dimensions, locations, account linking and retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    first,
    lag,
    lit,
    lower,
    max_by,
    median,
    struct,
    substring_index,
    to_date,
    when,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import (
    REPORTING_DATE,
    month_key,
    month_number,
    month_start,
)
from tillstar.functions.text import (
    address_city,
    address_part,
    is_blank,
    null_to_empty,
    remove_whitespace,
)
from tillstar.functions.totals import MONEY_TYPE, sum_money
from tillstar.operators.components import connected_components
from tillstar.operators.ordering import Ordered
from tillstar.operators.orders import CUSTOMER_ATTRIBUTES, precedence
from tillstar.operators.relational import (
    fill_null_strings,
    get_first_row_per_key,
    join_lookup,
)
from tillstar.scratch import materialize


def filter_identified_customers(sales: DataFrame) -> DataFrame:
    return sales.where(col("customer_id").isNotNull())


def split_address(df: DataFrame) -> DataFrame:
    """Add `country`, `state` and `city` from an address formatted as 'city, state, country'."""
    return df.withColumns(
        {
            "country": address_part("address", 1),
            "state": address_part("address", 2),
            "city": address_city("address"),
        }
    )


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Return each customer's type and parsed address, taken from their first row."""
    return split_address(
        fill_null_strings(
            get_first_row_per_key(
                filter_identified_customers(sales), "customer_id", *CUSTOMER_ATTRIBUTES
            )
        )
    )


def get_customer_locations(sales: DataFrame) -> DataFrame:
    """Return `country`, `state` and `town` from each customer's first address, with '' for missing parts."""
    location_cols = {
        name: null_to_empty(address_part("address", position))
        for position, name in enumerate(("country", "state", "town"), 1)
    }
    return get_first_row_per_key(
        filter_identified_customers(sales), "customer_id", "address"
    ).select("customer_id", *alias_columns(**location_cols))


def get_customer_observations(sales: DataFrame) -> DataFrame:
    """Return the type and address per customer and timestamp, keeping the first row to arrive on ties.

    The arrival-order columns are retained so that observations from several batches can be deduplicated the same way.
    """
    arrival_cols = [name for name in ("export_date", "row_id") if name in sales.columns]
    attributes = struct(
        null_to_empty("customer_type").alias("customer_type"), "address", *arrival_cols
    )
    return (
        filter_identified_customers(sales)
        .where(col("sale_ts").isNotNull() & ~is_blank("address"))
        .groupBy("customer_id", "sale_ts")
        .agg(max_by(attributes, precedence(sales)).alias("details"))
        .select("customer_id", "sale_ts", "details.*")
    )


def build_customer_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer type and address, with numbered versions and contiguous validity periods."""
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    versions = (
        Ordered.of(observations, ["customer_id"], ["sale_ts"])
        .with_previous("before", attributes)
        .where(~attributes.eqNullSafe(col("before")))
        .with_next("valid_to", "sale_ts")
        .with_running_sums(version=lit(1))
    )
    return versions.rows.select(
        "customer_id",
        col("version").cast("int"),
        *CUSTOMER_ATTRIBUTES,
        col("sale_ts").alias("valid_from"),
        "valid_to"
    )


def find_linked_accounts(sales: DataFrame, min_commas: int = 3) -> DataFrame:
    """Group customers who are transitively linked by shared addresses, ignoring case and whitespace.

    Addresses with fewer than `min_commas` commas have no street and are not used for linking. Each customer is linked
    only to the minimum customer id at the address, which gives the same components as linking all pairs.
    """
    has_street = substring_index("address", ",", min_commas) != col("address")
    addresses = (
        filter_identified_customers(sales).select("customer_id", "address").distinct()
    )
    addresses = materialize(
        addresses.withColumn(
            "address", when(has_street, lower(remove_whitespace("address")))
        )
    )
    min_customer_ids = (
        addresses.dropna().groupBy("address").agg(F.min("customer_id").alias("b"))
    )
    edges = join_lookup(
        addresses.dropna(), min_customer_ids, "address"
    ).withColumnRenamed("customer_id", "a")

    members = connected_components(edges).toDF("customer_id", "group_id")
    members = join_lookup(
        members,
        members.groupBy("group_id").agg(count("*").alias("group_size")),
        "group_id",
    )
    return (
        addresses.select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and spend for each cohort, defined by month of first purchase.

    Expects orders with a non-null `sale_ts`. In both windows, a partition has at most one row per calendar month.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        filter_identified_customers(orders)
        .groupBy("customer_id", month_number("sale_ts").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(*alias_columns(active_customers=count("*"), amount=sum_money("amount")))
        .withColumn("cohort_size", first("active_customers").over(cohort_window))
        .select(
            month_key(month_start("cohort")).alias("cohort_month"),
            "months_since",
            "cohort_size",
            "active_customers",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "amount",
            F.sum("amount")
            .over(cohort_window)
            .cast(MONEY_TYPE)
            .alias("cumulative_amount"),
        )
    )


def compute_purchase_gaps(orders: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Compute each repeat customer's median and maximum purchase gap, and flag a current gap over twice the median.

    Expects orders with a non-null `sale_ts`. Deduplicating by customer and day first bounds the size of each group.
    """
    previous_day = lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    return (
        filter_identified_customers(orders)
        .select("customer_id", to_date("sale_ts").alias("day"))
        .distinct()
        .withColumn("gap", datediff("day", previous_day))
        .where(col("gap").isNotNull())
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                purchase_days=count("*") + 1,
                median_gap=median("gap"),
                max_gap=F.max("gap"),
                overdue=datediff(lit(as_of), F.max("day")) > 2 * median("gap"),
            )
        )
    )
