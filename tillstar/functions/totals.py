"""Aggregations shared by the reports. Sums treat nulls as 0, and monetary sums use exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tillstar.functions import ColumnLike, as_column, alias_columns

MONEY_TYPE = "decimal(38,2)"


def total(values: ColumnLike) -> Column:
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: ColumnLike) -> Column:
    return total(amounts).cast(MONEY_TYPE)


def exact(number: ColumnLike) -> Column:
    """Widen an integer to `decimal(38,0)`, so that ratios can be compared exactly by cross-multiplication."""
    return as_column(number).cast("decimal(38,0)")


def to_cents(amount: ColumnLike) -> Column:
    return exact(as_column(amount) * 100)


def order_totals() -> list[Column]:
    """Return aggregate expressions for order count, distinct customer count, total quantity and total amount."""
    return alias_columns(
        order_count=count("*"),
        customer_count=count_distinct("customer_id"),
        qty=total("qty"),
        amount=sum_money("amount"),
    )
