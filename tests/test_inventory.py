import math
import statistics
from datetime import date

import pytest

from tests.builders import make_dataframe, products, rows_of, sales
from tillstar.operators import inventory
from tillstar.operators.demand import MonthlyDemand

# Last sale timestamp -> (days since last sale, dashboard FSN class, FSN class with zero_is_fast=True).
MOVEMENT_CASES = {
    None: (0, "Non-moving", "Non-moving"),
    "2024-01-01 12:00": (-1, "Fast-moving", "Fast-moving"),
    "2024-01-01 00:00": (0, "Non-moving", "Fast-moving"),
    "2023-12-31 12:00": (0, "Non-moving", "Fast-moving"),
    "2023-12-02": (30, "Fast-moving", "Fast-moving"),
    "2023-12-01": (31, "Slow-moving", "Slow-moving"),
    "2023-10-03": (90, "Slow-moving", "Slow-moving"),
    "2023-10-02": (91, "Non-moving", "Non-moving"),
}


def demand(spark, series: dict[str, list[int]]) -> MonthlyDemand:
    rows = [
        (sku, f"2023-{month:02d}-01", qty)
        for sku, values in series.items()
        for month, qty in enumerate(values, 1)
    ]
    return MonthlyDemand.of_orders(sales(spark, "sku sale_ts qty", *rows))


def test_fsn_classification_at_thresholds(spark):
    products_df = products(
        spark, "sku_code", *((str(sale_ts),) for sale_ts in MOVEMENT_CASES)
    )
    orders_df = sales(
        spark,
        "sku sale_ts",
        *((sale_ts, sale_ts) for sale_ts in MOVEMENT_CASES if sale_ts),
    )
    dashboard = rows_of(
        inventory.classify_fsn(products_df, orders_df),
        "row_id",
        "days_since_last_sale",
        "fsn_status",
    )
    corrected = rows_of(
        inventory.classify_fsn(products_df, orders_df, zero_is_fast=True),
        "row_id",
        "days_since_last_sale",
        "fsn_status",
    )
    assert [
        (*row[1:], other[2]) for row, other in zip(dashboard, corrected, strict=True)
    ] == list(MOVEMENT_CASES.values())
    assert corrected[0][1] is None


def test_xyz_classification_at_thresholds(spark):
    series = {
        "a": [10, 10, 10],
        "b": [10, 20, 30],
        "c": [10, 0, 20],
        "d": [0, 0, 30],
        "e": [0, 0, 0],
        "f": [-4, -1, 2],
        "g": [-9, -8, -7],
    }
    monthly_demand = demand(spark, series)
    dashboard = rows_of(monthly_demand.xyz_classes(), "sku", "std", "mean", "cv", "xyz")
    textbook = rows_of(
        monthly_demand.xyz_classes(textbook_mean=True), "sku", "cv", "xyz"
    )

    assert [row[1] for row in dashboard] == pytest.approx(
        [statistics.stdev(values) for values in series.values()]
    )
    assert [row[2] for row in dashboard] == pytest.approx(
        [7.5, 17.5, 10, 11.830127, 0, 0, -5.75]
    )
    assert [row[3] for row in dashboard] == pytest.approx(
        [0, 4 / 7, 1, 1.464102, 0, math.inf, -1 / 5.75]
    )
    assert "".join(row[4] for row in dashboard) == "XYYZXZX"
    assert [row[1] for row in textbook] == [
        0,
        0.5,
        1,
        pytest.approx(3**0.5),
        0,
        None,
        None,
    ]
    assert "".join(row[2] for row in textbook) == "XXYZXZZ"


def test_single_month_of_demand_is_classified_as_x(spark):
    assert rows_of(demand(spark, {"a": [7]}).xyz_classes(with_months=True)) == [
        ("a", 7, 1, 7, None, 7.0, 0.0, "X")
    ]


def test_monthly_demand_excludes_partial_first_month_but_keeps_its_skus(spark):
    orders_df = sales(
        spark,
        "sku sale_ts qty",
        ("early", "2023-01-15", 5),
        ("late", "2023-03-10", 2),
        ("undated", None, 9),
    )
    assert rows_of(MonthlyDemand.of_orders(orders_df).dense()) == [
        (sku, month, 2 if (sku, month) == ("late", "2023-03") else 0)
        for sku in ("early", "late", "undated")
        for month in ("2023-02", "2023-03")
    ]
    assert MonthlyDemand.of_orders(orders_df, include_first_month=True).months == [
        "2023-01",
        "2023-02",
        "2023-03",
    ]


def test_monthly_demand_is_empty_for_single_partial_month(spark):
    monthly_demand = MonthlyDemand.of_orders(
        sales(spark, "sale_ts", ("2023-01-15",), ("2023-01-20",), sku="a", qty=1)
    )
    assert monthly_demand.dense().isEmpty() and monthly_demand.xyz_classes().isEmpty()


@pytest.mark.usefixtures("many_partitions")
def test_abc_classification_uses_cumulative_share_of_preceding_ranks(spark):
    orders_df = sales(
        spark, "sku amount", ("b", 40), ("a", 40), ("c", 15), ("d", 5), ("refunded", -3)
    )
    assert rows_of(
        inventory.classify_abc(orders_df),
        "revenue_rank",
        "sku",
        "cumulative_share",
        "abc",
    ) == [
        (1, "a", 0.4, "A"),
        (2, "b", 0.8, "A"),
        (3, "c", 0.95, "B"),
        (4, "d", 1.0, "C"),
    ]


def test_stockout_sales_use_latest_stock_count_as_of_sale_date(spark):
    opening_stock_df = products(spark, "stock", (None,), (0,), (8,), sku_code="a")
    stock_updates_df = make_dataframe(
        spark,
        "product_updates",
        "export_date stock",
        ("2024-01-08", 5),
        ("2024-01-15", 3),
        ("2024-01-15", -2),
        sku_code=" A",
    )
    sales_df = make_dataframe(
        spark,
        "sales_updates",
        "sale_ts",
        ("2024-01-07 23:00",),
        ("2024-01-08",),
        ("2024-01-15",),
        sku="a",
        qty=1,
    )
    stockouts_df = inventory.find_stockout_sales(
        sales_df.union(sales_df), opening_stock_df, stock_updates_df
    )
    assert rows_of(stockouts_df, "row_id", "stock", "stock_date") == [
        (1, 0, None),
        (3, -2, date(2024, 1, 15)),
    ]
