"""Check reports on a small synthetic dataset against hand-calculated results.

After deduplicating to the latest record per order, the orders are:

    order  date        customer  product             qty  amount  status
    O1     2022-12-05  1         A-S (Top, design A)   2      20  delivered
    O2     2023-11-30  1         A-S, written "a-s "   1      10  cancelled
    O3     2023-12-01  2         B-M (Set, design B)   3      60  pending
    O4     2023-12-05  1         A-S                   4      40  picked up
    O5     null        null      Z (not in catalogue)  5    null  unknown
"""

from datetime import date, datetime

import pytest

from tests.awkward import write_tables
from tests.builders import rows_of
from tillstar.queries import cleaning, customers, inventory, reports

DEC_22 = date(2022, 12, 5)
NOV_30 = date(2023, 11, 30)
DEC_1 = date(2023, 12, 1)
DEC_5 = date(2023, 12, 5)
SALES = (
    "order_id sale_ts status sku qty amount customer_id address",
    ("O1", "2022-12-01", "Pending", "A-S", 2, 20, 1, "1 Road, Brook , North, Land"),
    (
        "O1",
        "2022-12-05",
        "Shipped - Delivered to Buyer",
        "A-S",
        2,
        20,
        1,
        "Moved, South, Land",
    ),
    ("O2", "2023-11-30", "Cancelled", "a-s ", 1, 10, 1, " "),
    ("O3", "2023-12-01", "Pending", "B-M", 3, 60, 2, "North, Land"),
    ("O4", "2023-12-05", "Shipped - Picked Up", "A-S", 4, 40, 1, None),
    ("O5", None, "Mislaid", "Z", 5, None, None, "Far, Off, Away"),
)
PRODUCTS = (
    "sku_code design_no category color size stock",
    ("A-S", "A", "Top", "Red", "S", 10),
    ("B-M", "B", "Set", "", "M", -2),
    ("a-s", "A", "", "", "S", 1),
    ("C-S", "C", "Top", "Blue", "S", 7),
    ("C-S", "C", "Top", "Blue", "S", None),
)
EXPORTS = (
    "row_id export_date order_id sale_ts amount",
    (1, "2024-01-08", "O3", "2024-01-01", 5),
    (1, "2024-01-08", "O3", "2024-01-01", 5),
    (2, "2024-01-08", "O6", "2023-12-31", 6),
    (3, "2024-01-15", "O6", "2023-12-15", 7),
    (4, "2024-01-15", "O7", None, None),
)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    tables = {
        name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
        for name, (columns, *rows) in {
            "sales_raw": SALES,
            "product_raw": PRODUCTS,
            "sales_updates": EXPORTS,
        }.items()
    }
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), tables)
    return lambda query, where="true": rows_of(query(spark, data_dir).where(where))


def at_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def test_sales_by_status(result):
    assert result(reports.sales_by_status) == [
        ("Cancelled", 1, 1, 10, 0.2),
        ("Completed", 2, 6, 60, 0.4),
        ("Pending", 1, 3, 60, 0.2),
        ("Unmapped", 1, 5, 0, 0.2),
    ]


def test_sales_trend(result):
    first_order_totals = (1, 1, 2, 20)
    assert result(reports.sales_trend) == [
        ("day", DEC_22, *first_order_totals),
        ("day", NOV_30, 1, 1, 1, 10),
        ("day", DEC_1, 1, 1, 3, 60),
        ("day", DEC_5, 1, 1, 4, 40),
        ("month", date(2022, 12, 1), *first_order_totals),
        ("month", date(2023, 11, 1), 1, 1, 1, 10),
        ("month", DEC_1, 2, 2, 7, 100),
        ("quarter", date(2022, 10, 1), *first_order_totals),
        ("quarter", date(2023, 10, 1), 3, 2, 8, 110),
        ("week", DEC_22, *first_order_totals),
        ("week", date(2023, 11, 27), 2, 2, 4, 70),
        ("week", date(2023, 12, 4), 1, 1, 4, 40),
        ("year", date(2022, 1, 1), *first_order_totals),
        ("year", date(2023, 1, 1), 3, 2, 8, 110),
    ]


def test_sku_performance(result):
    assert result(reports.sku_performance) == [
        (
            "A-S",
            "A",
            "Top",
            "Red",
            "S",
            2,
            1,
            6,
            60,
            at_midnight(DEC_22),
            at_midnight(DEC_5),
        ),
        (
            "B-M",
            "B",
            "Set",
            "",
            "M",
            1,
            1,
            3,
            60,
            at_midnight(DEC_1),
            at_midnight(DEC_1),
        ),
        ("Z", None, None, None, None, 1, 0, 5, 0, None, None),
        (
            "a-s ",
            "A",
            "Top",
            "Red",
            "S",
            1,
            1,
            1,
            10,
            at_midnight(NOV_30),
            at_midnight(NOV_30),
        ),
    ]


def test_regional_sales_rollup(result):
    no_customer_totals = (1, 0, 5, 0)
    customer_1_totals = (3, 1, 7, 70)
    customer_2_totals = (1, 1, 3, 60)
    assert result(reports.regional_sales_rollup) == [
        ("country", "", None, None, *no_customer_totals),
        ("country", "Land", None, None, 4, 2, 10, 130),
        ("state", "", "", None, *no_customer_totals),
        ("state", "Land", "North", None, 4, 2, 10, 130),
        ("total", None, None, None, 5, 2, 15, 130),
        ("town", "", "", "", *no_customer_totals),
        ("town", "Land", "North", "", *customer_2_totals),
        ("town", "Land", "North", "Brook", *customer_1_totals),
    ]


def test_product_attribute_cube(result):
    assert len(result(reports.product_attribute_cube)) == 1 + 2 + 6 * 3
    assert result(reports.product_attribute_cube, "size is null") == [
        (None, None, None, 5, 2, 15, 130),
        (None, "", None, 2, 1, 8, 60),
        (None, "Red", None, 3, 1, 7, 70),
        ("", None, None, 1, 0, 5, 0),
        ("", "", None, 1, 0, 5, 0),
        ("Set", None, None, 1, 1, 3, 60),
        ("Set", "", None, 1, 1, 3, 60),
        ("Top", None, None, 3, 1, 7, 70),
        ("Top", "Red", None, 3, 1, 7, 70),
    ]


def test_segment_category_sales_and_segment_migration(result):
    customer_1_segment, customer_2_segment = (
        row[-1] for row in result(customers.rfm_rule_segments)
    )
    assert result(reports.segment_category_sales) == sorted(
        [
            (customer_1_segment, "Top", 3, 1, 7, 70, 1.0),
            (customer_2_segment, "Set", 1, 1, 3, 60, 1.0),
            ("Unknown", "", 1, 0, 5, 0, 1.0),
        ]
    )
    is_new = "from_segment = 'Not yet a customer'"
    assert [row[1:] for row in result(customers.segment_migration, is_new)] == [
        (customer_2_segment, 1, 1.0)
    ]
    assert [
        row[1:] for row in result(customers.segment_migration, f"not {is_new}")
    ] == [(customer_1_segment, 1, 1.0)]


def test_top_designs_by_month(result):
    assert result(reports.top_designs_by_month) == [
        ("2022-12", "Top", 1, "A", 2, 20),
        ("2023-11", "Top", 1, "A", 1, 10),
        ("2023-12", "Set", 1, "B", 3, 60),
        ("2023-12", "Top", 1, "A", 4, 40),
    ]


def test_top_designs_limits_to_ten_and_breaks_ties_by_name(spark, tmp_path):
    sales_rows = [
        {"order_id": sku, "sku": sku, "sale_ts": DEC_1, "amount": 1 + (sku == "L")}
        for sku in "LKJIHGFEDCBA"
    ]
    product_rows = [
        {"sku_code": sale["sku"], "design_no": sale["sku"]} for sale in sales_rows
    ]
    ranked_df = reports.top_designs_by_month(
        spark,
        write_tables(tmp_path, {"sales_raw": sales_rows, "product_raw": product_rows}),
    )
    assert rows_of(ranked_df, "sales_rank", "design_no") == list(
        enumerate("LABCDEFGHI", 1)
    )


def test_category_growth(result):
    assert result(reports.category_growth) == [
        ("Set", "2023-12", 60, 0, 0, None, None),
        ("Top", "2022-12", 20, 0, 0, None, None),
        ("Top", "2023-11", 10, 0, 0, None, None),
        ("Top", "2023-12", 40, 10, 20, 3.0, 1.0),
    ]


def test_rolling_daily_sales(result):
    assert result(reports.rolling_daily_sales) == [
        (DEC_22, 1, 20, 20, 1, 1),
        (NOV_30, 1, 10, 10, 1, 1),
        (DEC_1, 1, 60, 70, 2, 2),
        (DEC_5, 1, 40, 110, 2, 2),
    ]


def test_design_cancellation_rates(result):
    assert result(reports.design_cancellation_rates) == [
        ("A", 3, 1, 1 / 3, 10),
        ("B", 1, 0, 0.0, 0),
    ]


def test_cohort_retention(result):
    assert result(customers.cohort_retention) == [
        ("2022-12", 0, 1, 1, 1.0, 20, 20),
        ("2022-12", 11, 1, 1, 1.0, 10, 30),
        ("2022-12", 12, 1, 1, 1.0, 40, 70),
        ("2023-12", 0, 1, 1, 1.0, 60, 60),
    ]


def test_repeat_purchase_gaps(result):
    assert result(customers.repeat_purchase_gaps) == [(1, 3, (360 + 5) / 2, 360, False)]


def test_late_arrival_report(result):
    assert result(cleaning.late_arrival_report) == [
        (date(2024, 1, 8), "late", False, 1, 8, 6),
        (date(2024, 1, 8), "on_time", True, 1, 7, 5),
        (date(2024, 1, 15), "undated", False, 1, None, 0),
        (date(2024, 1, 15), "very_late", True, 1, 31, 7),
    ]


def test_sheet_column_profile(result):
    profile = {row[:2]: row[2:] for row in result(cleaning.sheet_column_profile)}
    assert len(profile) == 10 + 6
    assert profile["sales_raw", "sku"] == (6, 0, 4, 0, 1, 4)
    assert profile["sales_raw", "address"] == (6, 1, 5, 1, 0, 27)
    assert profile["sales_raw", "currency"] == (6, 6, 0, 0, 0, 0)
    assert profile["sales_raw", "amount"] == (6, 1, 4, None, None, None)
    assert profile["product_raw", "color"] == (5, 0, 3, 2, 0, 4)


def test_sku_defects(result):
    assert result(cleaning.sku_defects) == [
        (1, "A-S", "A", "collision", 2),
        (3, "a-s", "A", "collision", 2),
        (4, "C-S", "C", "duplicate", 2),
        (5, "C-S", "C", "duplicate", 2),
    ]


def test_design_donors(result):
    assert result(cleaning.design_donors) == [
        ("A", 1, "Red", "Top", 2, 1, 1),
        ("B", None, None, None, 1, 1, 0),
        ("C", 4, "Blue", "Top", 2, 0, 0),
    ]


def test_unmatched_sold_skus(result):
    assert result(cleaning.unmatched_sold_skus) == [
        ("Z", "unknown", 1, 5, 0, None),
        ("a-s ", "spelling", 1, 1, 10, at_midnight(NOV_30)),
    ]


def test_fsn_corrected_classes(result):
    assert result(inventory.fsn_corrected_classes) == [
        ("A-S", at_midnight(DEC_5), 27, "Fast-moving"),
        ("B-M", at_midnight(DEC_1), 31, "Slow-moving"),
        ("C-S", None, None, "Non-moving"),
    ]


def test_fsn_monthly_history(result):
    history = {
        (sku, str(day)): tuple(rest)
        for sku, day, *rest in result(inventory.fsn_monthly_history)
    }
    assert len(history) == 3 * 13
    assert history["A-S", "2023-01-01"] == (27, "Fast-moving", None)
    assert history["A-S", "2023-03-01"] == (86, "Slow-moving", "Slow-moving")
    assert history["A-S", "2023-04-01"] == (117, "Non-moving", "Slow-moving")
    assert history["A-S", "2023-12-01"] == (1, "Fast-moving", "Non-moving")
    assert history["B-M", "2023-12-01"] == (None, "Non-moving", "Non-moving")
    assert history["B-M", "2024-01-01"] == (31, "Slow-moving", "Non-moving")


def test_fsn_xyz_matrix(result):
    # The demand series starts in January 2023 and treats "a-s " as a separate SKU.
    assert result(inventory.fsn_xyz_matrix) == [
        ("Fast-moving", "Z", 2, 1, 11, 4),
        ("Non-moving", "Unsold", 2, 1, 7, 0),
        ("Slow-moving", "Z", 1, 1, -2, 3),
    ]


def test_stock_cover(result):
    assert result(inventory.stock_cover) == [
        ("A-S", 10, 5, 180.0, False),
        ("B-M", -2, 3, 0.0, False),
        ("C-S", 7, 0, None, True),
    ]


def test_demand_pivot(result):
    assert result(inventory.demand_pivot) == [
        ("A-S", 2022, *[0] * 11, 2),
        ("A-S", 2023, *[0] * 11, 4),
        ("B-M", 2023, *[0] * 11, 3),
        ("a-s ", 2023, *[0] * 10, 1, 0),
    ]
