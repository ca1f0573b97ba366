import json
import logging
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    PRODUCT_HEADERS,
    SALES_HEADERS,
    with_row_counter,
    collect_by_row_id,
    products,
    rows_of,
    sales,
    make_workbook,
)
from tillstar.__main__ import main
from tillstar.operators.products import AttributeConflictError
from tillstar.plans.mart import build_sales_mart
from tillstar.plans.star import TABLES, StarLoad
from tillstar.queries.customers import customer_dimension
from tillstar.schemas import SchemaError
from tillstar.sinks.tables import AppendTable
from tillstar.sinks.warehouse import Warehouse

SINGLE_RUN_ROW_COUNTS = {
    "customer": 2,
    "sales": 2,
    "products": 1,
    "stock_fns": 1,
    "sku_analysis_xyz": 1,
    "dim_TypeOfStatus": 12,
}


@pytest.fixture
def sheets(spark):
    sales_df = sales(
        spark,
        "order_id sale_ts customer_id currency",
        ("O1", "2023-11-01", 1, "XTS"),
        ("O2", "2023-12-05", 2, "USD"),
        ("O2", "2023-12-20", 2, ""),
        sku="A1-S",
        qty=3,
    )
    products_df = products(spark, "sku_code design_no size", (None, "A1", "S"))
    return sales_df.withColumn("Ship No.", lit("7")), products_df.withColumn(
        "Supplier Ref.", lit(None).cast("string")
    )


def test_interrupted_run_resumes_and_new_run_appends(spark, sheets, tmp_path, caplog):
    def reject_sales(table, df):
        if table == "sales" and df.count() == 2:
            raise InterruptedError

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob("*/load=*/*.parquet")
        }

    load = StarLoad(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        replace(load, audit=reject_sales).load_all(*sheets)
    finished = load.finished_tables()
    file_mtimes = get_file_mtimes()
    assert finished == ["customer", "products", "dim_TypeOfStatus"]

    with caplog.at_level(logging.INFO, "tillstar"):
        assert load.load_all(*sheets) == {
            name: count
            for name, count in SINGLE_RUN_ROW_COUNTS.items()
            if name not in finished
        }
    assert "2 currencies" in caplog.text and "removed 1 rows" in caplog.text
    assert file_mtimes.items() <= get_file_mtimes().items()
    assert load.load_all(*sheets) == {}

    assert rows_of(load.table("sales").read(), "`Ship No.`") == [("7",), ("7",)]
    assert rows_of(
        load.table("stock_fns").read(), "sku", "`Supplier Ref.`", "fsn_status"
    ) == [("A1-S", "", "Fast-moving")]
    assert rows_of(
        load.table("sku_analysis_xyz").read(), "sku", "2023-11", "2023-12"
    ) == [("A1-S", 3, 3)]

    assert StarLoad(spark, str(tmp_path)).load_all(*sheets) == SINGLE_RUN_ROW_COUNTS
    assert dict(rows_of(load.control_totals(), "table_name", "row_count")) == {
        name: 2 * count for name, count in SINGLE_RUN_ROW_COUNTS.items()
    }
    assert [load.export(Warehouse.embedded(spark)) for _ in range(2)] == [
        SINGLE_RUN_ROW_COUNTS | {"sku_monthly_demand": 2},
        {},
    ]


def test_tables_share_scans_of_sheets_and_orders(spark, sheets, tmp_path, monkeypatch):
    sales_read, products_read, orders_read = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    sales_df, products_df = (
        sheet.drop("Ship No.", "Supplier Ref.") for sheet in sheets
    )
    read_load = AppendTable.read_load

    def read_and_count_orders(table, name):
        df = read_load(table, name)
        return with_row_counter(df, orders_read) if "order_id" in df.columns else df

    monkeypatch.setattr(AppendTable, "read_load", read_and_count_orders)
    load = StarLoad(spark, str(tmp_path))
    assert (
        load.load_all(
            with_row_counter(sales_df, sales_read),
            with_row_counter(products_df, products_read),
        )
        == SINGLE_RUN_ROW_COUNTS
    )
    assert sales_read.value <= 4 * sales_df.count()
    assert products_read.value <= 7 * products_df.count()
    assert orders_read.value == SINGLE_RUN_ROW_COUNTS["sales"]


def test_shared_scans_handle_superseded_duplicate_and_empty_rows(
    spark, tmp_path, caplog
):
    sales_df = sales(
        spark,
        "order_id sale_ts sku currency",
        ("O1", "2023-10-01", "A1-S", "XTS"),
        ("O1", "2023-10-02", "B1-S", None),
        ("O2", "2023-12-01", "B1-S", " "),
        ("O3", "2023-12-22", "B1-S", None),
        ("O4", None, "C1-S", None),
        (None, None, None, None),
    )
    products_df = products(
        spark,
        "sku_code design_no",
        (None, "A1"),
        ("B1-S", "B1"),
        ("C1-S", None),
        ("C1-S", None),
    )
    load = StarLoad(spark, str(tmp_path))
    with caplog.at_level(logging.INFO, "tillstar"):
        load.load_all(sales_df.union(sales_df), products_df)
    assert "removed 7 rows" in caplog.text
    assert rows_of(load.table("sales").read(), "currency") == [("XTS",)] * 5
    fsn_df = load.table("stock_fns").read()
    assert collect_by_row_id(fsn_df, "sku") == ["A1-S", "B1-S", "C1-S", "C1-S"]
    assert collect_by_row_id(fsn_df, "days_since_last_sale") == [0, 10, 0, 0]


def test_preserves_extra_columns_regardless_of_name(spark, sheets, tmp_path):
    names = ["repair", "has_conflict", "recovered_sku", "further", "_valid"]
    load, (sales_df, products_df) = StarLoad(spark, str(tmp_path)), sheets
    load.load_all(
        sales_df, products_df.withColumns({name: lit(name) for name in names})
    )
    for table in ("products", "stock_fns"):
        assert rows_of(load.table(table).read(), *names) == [tuple(names)]


def test_new_and_outlier_months_do_not_change_export_schema(
    spark, sheets, tmp_path, caplog
):
    sales_df, products_df = sheets
    outlier_df = sales(
        spark, "order_id sale_ts qty", ("O0", "1900-01-01", 5), sku="A1-S", row_id=9
    )
    baseline_load = StarLoad(spark, str(tmp_path))
    outlier_load = StarLoad(spark, str(tmp_path))
    baseline_load.load_all(sales_df, products_df)
    outlier_load.load_all(
        sales_df.unionByName(outlier_df, allowMissingColumns=True), products_df
    )
    assert "from 1900-01 to 2023-12 make 1488 month columns" in caplog.text
    before = baseline_load.warehouse_tables()
    after = outlier_load.warehouse_tables()
    assert all(after[name].dtypes == df.dtypes for name, df in before.items())
    assert rows_of(after["sku_monthly_demand"], "month", "qty") == [
        ("1900-01", 5),
        ("2023-11", 3),
        ("2023-12", 3),
    ]


def test_failed_validation_writes_nothing(spark, sheets, tmp_path):
    load, (sales_df, products_df) = StarLoad(spark, str(tmp_path)), sheets
    with pytest.raises(AttributeConflictError):
        load.load_all(sales_df, products(spark, "color", ("Red",), ("Blue",)))
    with pytest.raises(SchemaError, match="sku string, qty bigint"):
        load.load_all(sales_df.drop("sku").withColumn("qty", lit("3")), products_df)
    assert not any(tmp_path.iterdir())


def test_rerun_overwrites_sales_mart(spark, sheets, tmp_path):
    sales_df, products_df = sheets
    assert rows_of(
        build_sales_mart(sales_df, products_df, str(tmp_path)).read(), "design_no"
    ) == [("A1",), ("A1",)]
    mart = build_sales_mart(
        sales_df, products(spark, "color", ("Red",), ("Blue",)), str(tmp_path)
    )
    assert rows_of(mart.read(), "order_id", "month", "design_no") == [
        ("O1", "2023-11", None),
        ("O2", "2023-12", None),
    ]


def test_cli_loads_folder_of_workbooks(spark, tmp_path, capsys):
    def make_shop_workbook(order_id, address, **sheets):
        sale = [
            order_id,
            "2023-06-01",
            "Pending",
            "A1-S",
            1,
            "XTS",
            5,
            1,
            "Retail",
            address,
        ]
        return make_workbook({"Sales": [SALES_HEADERS, sale], **sheets})

    folder = tmp_path / "uploads"
    catalogue = [
        [*PRODUCT_HEADERS, "Shelf No."],
        ["a1-s", "A1", "Top", "Red", "S", 4, 7],
    ]
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(make_shop_workbook("O0", "Lacks, A, Sheet"))
    (folder / "b.xlsx").write_bytes(
        make_shop_workbook("O1", "Brook, North, Land", Product=catalogue)
    )
    (folder / "c.xlsx").write_bytes(
        make_shop_workbook("O2", "Dale, South, Land", Product=catalogue)
    )
    main(
        [str(folder), str(tmp_path / "star"), "--as-of", "2023-07-15", "--all-columns"]
    )

    load = StarLoad(spark, str(tmp_path / "star"))
    assert json.loads(capsys.readouterr().out).keys() == TABLES.keys()
    assert rows_of(load.table("customer").read(), "city", "segment_name") == [
        ("Brook", "Lost Customers")
    ]
    assert rows_of(load.table("sales").read(), "order_id") == [("O1",), ("O2",)]
    assert (
        rows_of(load.table("stock_fns").read(), "days_since_last_sale", "fsn_status")
        == [(44, "Slow-moving")] * 2
    )
    assert rows_of(load.table("products").read(), "`Shelf No.`") == [("7",)] * 2
    assert rows_of(load.table("rejected_uploads").read(), "file_name", "reason") == [
        ("a.xlsx", "missing_sheet")
    ]
