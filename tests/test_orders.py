from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.builders import make_dataframe, collect_by_row_id, rows_of, sales
from tillstar.functions.dates import (
    days_elapsed,
    month_key,
    seconds_between,
    truncate_to_seconds,
)
from tillstar.operators import orders
from tillstar.operators.relational import fill_null_strings, union_all


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (["XTS", "", " ", None], ["XTS"] * 4),
        (["XTS", "USD", ""], ["XTS", "USD", ""]),
        (["XTS", "XTS ", ""], ["XTS", "XTS ", ""]),
        (["", "\t"], ["", "\t"]),
    ],
)
def test_fill_currency_requires_exactly_one_distinct_currency(spark, given, expected):
    assert (
        collect_by_row_id(
            orders.fill_currency(sales(spark, "currency", *zip(given))), "currency"
        )
        == expected
    )


def test_fill_null_strings_only_affects_string_columns(spark):
    sales_df = sales(spark, "sku qty", (None, None)).withColumnRenamed(
        "status", "Ship No."
    )
    assert rows_of(fill_null_strings(sales_df), "sku", "qty", "`Ship No.`") == [
        ("", None, "")
    ]


def test_deduplication_keeps_latest_row_and_breaks_ties_by_lowest_row_id(spark):
    sales_df = sales(
        spark,
        "order_id sale_ts",
        ("A", "2023-03-01"),
        ("A", "2023-03-05"),
        ("A", "2023-03-05"),
        ("A", None),
        (None, None),
        ("", None),
    )
    assert rows_of(
        orders.latest_orders(sales_df.repartition(4)), "order_id", "row_id"
    ) == [("", 5), ("A", 2)]


def test_deduplication_by_composite_key_keeps_each_order_line(spark):
    sales_df = sales(
        spark,
        "sku sale_ts",
        ("X", "2023-01-01"),
        ("Y", "2023-01-01"),
        ("X", "2023-01-09"),
        order_id="A",
    )
    assert rows_of(
        orders.latest_orders(sales_df, "row_id", keys=["order_id", "sku"])
    ) == [("A", "X", 3), ("A", "Y", 2)]


def test_deduplication_breaks_ties_across_exports_by_earliest_source(spark):
    sale_ts = "2024-01-01"
    raw_df = sales(spark, "order_id row_id", ("A", 9), sale_ts=sale_ts)
    updates_df = make_dataframe(
        spark,
        "sales_updates",
        "order_id export_date",
        ("A", "2024-01-08"),
        ("B", "2024-01-15"),
        ("B", "2024-01-08"),
        sale_ts=sale_ts,
    )
    latest_df = orders.latest_orders(union_all([raw_df, updates_df]), "export_date")
    assert rows_of(latest_df) == [("A", None), ("B", date(2024, 1, 8))]


def test_audit_reports_reason_for_each_dropped_row(spark):
    sales_df = sales(
        spark,
        "sku sale_ts",
        ("X", "2023-01-01"),
        ("Y", "2023-01-01"),
        ("X", "2023-01-09"),
        ("Y", "2023-01-01"),
        order_id="A",
    )
    assert rows_of(
        orders.audit_dropped_rows(sales_df), "row_id", "kept_row_id", "reason"
    ) == [
        (1, 3, "superseded"),
        (2, 3, "other_line"),
        (4, 3, "repeat"),
    ]


def test_unit_price_at_threshold_is_not_an_outlier(spark):
    typical_rows = [(3, "0.35")] * 5
    sales_df = sales(
        spark,
        "qty amount",
        *typical_rows,
        (3, "1.75"),
        (3, "1.76"),
        (3, "0.07"),
        (3, "0.06"),
        (0, "9"),
        sku="X",
    )
    assert rows_of(
        orders.find_unit_price_outliers(sales_df), "row_id", "direction"
    ) == [(7, "high"), (9, "low")]


@pytest.mark.usefixtures("many_partitions")
def test_consecutive_equal_statuses_are_merged_across_partitions(spark):
    statuses = ["Pending"] * 15 + ["Shipped"] * 3 + ["Pending"] * 2 + ["Shipped"] * 4
    sales_df = sales(
        spark,
        "sale_ts status",
        *(
            (f"2023-05-01 {hour:02d}:00", status)
            for hour, status in enumerate(statuses)
        ),
        order_id="A",
    )
    assert rows_of(orders.compute_status_transitions(sales_df)) == [
        ("Pending", "Shipped", 2, 8.5, 15.0),
        ("Shipped", "Pending", 1, 3.0, 3.0),
    ]


def test_date_arithmetic_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    # This timestamp falls in the daylight saving time gap for that zone.
    sales_df = sales(spark, "sale_ts", ("2023-03-12 02:30:00.750",))
    truncated_ts = truncate_to_seconds("sale_ts")
    actual_df = sales_df.select(
        truncated_ts,
        seconds_between(truncated_ts, "sale_ts"),
        days_elapsed("sale_ts", date(2023, 3, 14)),
        month_key("sale_ts"),
    )
    assert rows_of(actual_df) == [
        (datetime(2023, 3, 12, 2, 30), Decimal("0.75"), 1, "2023-03")
    ]
