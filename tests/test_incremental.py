"""Tests for incremental loads: idempotency, failure recovery, and late or overlapping batches."""

from datetime import datetime

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import with_row_counter, make_dataframe, products, rows_of, sales
from tillstar.operators.relational import union_all
from tillstar.plans.incremental import (
    SHEET_LOAD_NAME,
    CustomerHistory,
    DemandStore,
    OrderTable,
    ProductStore,
    RfmStore,
    merge_backlog,
    merge_sequentially,
)
from tillstar.plans.intake import ExportLoad
from tillstar.sources.landed import Landed

COLUMNS = "order_id sale_ts qty address"


@pytest.fixture
def sheet(spark):
    rows = [
        ("O1", "2023-10-01", 1, "home"),
        ("O2", "2023-11-05", 2, "home"),
        ("O3", "2023-12-05", 4, "home"),
    ]
    return sales(spark, COLUMNS, *rows, sku="A", customer_id=1, amount=10)


@pytest.fixture
def export(spark):
    rows = [("O3", "2024-01-03", 5, "home"), ("O2", "2023-10-20", 9, "away")]
    export_df = make_dataframe(
        spark,
        "sales_updates",
        COLUMNS,
        *rows,
        sku="A",
        customer_id=1,
        amount=1,
        export_date="2024-01-08",
    )
    return export_df.union(export_df)


def run_with_write_failure(monkeypatch, table, action):
    """Run the action with all writes to the given table failing, and assert that it raises."""

    def fail_publish(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_publish", fail_publish)
        action()


def test_demand_merge_updates_only_affected_months_and_adds_new_months(
    spark, sheet, export, tmp_path, monkeypatch
):
    store = DemandStore(spark, str(tmp_path))
    store.merge(sheet, SHEET_LOAD_NAME)
    store.refresh_xyz()
    run_with_write_failure(
        monkeypatch, store.demand, lambda: store.merge(export, "week")
    )
    assert "2024-01" not in store.xyz.read().columns

    store.merge(export, "week")
    store.merge(export, "resent")
    store.refresh_xyz()
    assert rows_of(store.demand.read_load("week"), "month", "qty") == [
        ("2023-12", 0),
        ("2024-01", 5),
    ]
    assert store.demand.read_load("resent").isEmpty()
    assert rows_of(
        store.xyz.read(), "sku", "2023-10", "2023-11", "2023-12", "2024-01"
    ) == [("A", 1, 2, 0, 5)]


@pytest.mark.parametrize("stopped_at", ["orders", "customers"])
def test_rfm_merge_is_idempotent_after_write_failure(
    spark, sheet, export, tmp_path, monkeypatch, stopped_at
):
    store, export = RfmStore(spark, str(tmp_path)), export.replace("O3", "O4")
    store.merge(sheet, SHEET_LOAD_NAME)
    run_with_write_failure(
        monkeypatch,
        getattr(store, stopped_at),
        lambda: store.merge(export, "2024-01-08"),
    )
    for _ in range(2):
        merge_sequentially(store, sheet, export)
        assert rows_of(store.customers.read()) == [
            (1, datetime(2024, 1, 3), 4, 32, False)
        ]


@pytest.fixture
def three_weeks(spark):
    return make_dataframe(
        spark,
        "sales_updates",
        "row_id export_date customer_id order_id amount",
        (1, "2024-01-08", 1, "O1", 1),
        (1, "2024-01-08", 1, "O1", 1),
        (2, "2024-01-08", 1, None, 1),
        (3, "2024-01-15", 2, "O1", None),
        (4, "2024-01-15", None, "O5", 1),
        (5, "2024-01-22", 1, "", 1),
        (6, "2024-01-22", 1, "O2", 1),
        (7, "2024-01-22", 2, "O5", 1),
    )


def test_sequential_merge_scans_stored_orders_once(
    spark, sheet, three_weeks, tmp_path, monkeypatch
):
    store = RfmStore(spark, str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)
    store.merge(sheet, SHEET_LOAD_NAME)
    original_read = store.orders._read
    initial_load = store.orders.loads()[SHEET_LOAD_NAME]

    def read_and_count(paths):
        return (
            with_row_counter(original_read(paths), rows_read)
            if initial_load in paths
            else original_read(paths)
        )

    monkeypatch.setattr(store.orders, "_read", read_and_count)
    for _ in range(2):
        merge_sequentially(store, sheet, three_weeks)
        assert rows_read.value == sheet.count()


def test_retried_sequential_merge_writes_one_update_per_export(
    spark, sheet, three_weeks, tmp_path, monkeypatch
):
    store = RfmStore(spark, str(tmp_path))
    store.merge(sheet, SHEET_LOAD_NAME)
    run_with_write_failure(
        monkeypatch, store.orders, lambda: merge_sequentially(store, sheet, three_weeks)
    )
    merge_sequentially(store, sheet, three_weeks)
    updates = map(store.customers.read_load, store.customers.updates())
    assert [
        rows_of(df, "customer_id", "frequency", "monetary", "is_new") for df in updates
    ] == [
        [(1, 3, 30, False)],
        [(1, 4, 32, False)],
        [(2, 1, 0, True)],
        [(1, 4, 34, False), (2, 2, 1, True)],
    ]


def test_late_arriving_row_splits_existing_customer_version(
    spark, sheet, export, tmp_path, monkeypatch
):
    history = CustomerHistory(spark, str(tmp_path))
    history.merge(sheet, SHEET_LOAD_NAME)
    run_with_write_failure(
        monkeypatch, history.versions, lambda: history.merge(export, "week")
    )
    for load_name in ("resent", "week"):
        history.merge(export, load_name)
        assert rows_of(
            history.read(), "version", "address", "valid_from", "valid_to"
        ) == [
            (1, "home", datetime(2023, 10, 1), datetime(2023, 10, 20)),
            (2, "away", datetime(2023, 10, 20), datetime(2023, 11, 5)),
            (3, "home", datetime(2023, 11, 5), None),
        ]


def test_product_merge_ignores_blank_values_and_quarantines_rows_without_sku(
    spark, tmp_path
):
    products_df = products(spark, "sku_code color stock", ("a", "Red", 5))
    updates_df = make_dataframe(
        spark,
        "product_updates",
        "sku_code color stock",
        (" A", " ", 0),
        ("A", None, None),
        (" ", "Blue", 1),
        export_date="2024-01-08",
    )
    store = ProductStore(spark, str(tmp_path))
    for _ in range(2):
        merge_sequentially(store, products_df, updates_df)
        assert rows_of(store.products.read(), "sku", "color", "stock", "is_new") == [
            ("A", "Red", 0, False)
        ]
        assert rows_of(store.quarantine.read(), "color") == [("Blue",)]


@pytest.mark.parametrize(
    ("kind", "contents"),
    [
        (OrderTable, lambda store: [store.read().drop("change", "replaced")]),
        (DemandStore, lambda store: [store.demand.read().where("order_count > 0")]),
        (ProductStore, lambda store: [store.read(), store.quarantine.read()]),
        (CustomerHistory, lambda store: [store.read()]),
        (RfmStore, lambda store: [store.customers.read()]),
    ],
    ids=lambda value: value.__name__.strip("<>"),
)
def test_overlapping_out_of_order_batches_match_full_rebuild(
    spark, tmp_path, kind, contents
):
    landed = Landed(
        spark, write_tables(tmp_path, generate_edge_case_tables(seed=3), files=1)
    )
    prefix = "product" if kind is ProductStore else "sales"
    raw_df = landed.table(f"{prefix}_raw")
    updates_df = landed.table(f"{prefix}_updates")
    rebuilt_store, merged_store = (
        kind(spark, str(tmp_path / name)) for name in ("rebuilt", "merged")
    )
    rebuilt_store.merge(union_all([raw_df, updates_df]), "everything")
    merged_store.merge(raw_df, SHEET_LOAD_NAME)
    for batch_filter in ("row_id % 3 != 0", "row_id % 3 != 1"):
        merge_backlog(merged_store, updates_df.where(batch_filter))
    assert list(map(rows_of, contents(merged_store))) == list(
        map(rows_of, contents(rebuilt_store))
    )


def test_distinct_batches_with_same_date_and_size_are_not_treated_as_replays(
    spark, sheet, tmp_path
):
    export_df = make_dataframe(
        spark, "sales_updates", "order_id", *zip("WXYZ"), export_date="2024-01-08"
    )
    orders = OrderTable(spark, str(tmp_path))
    for row_id in (1, 2, 1):
        merge_sequentially(orders, sheet, export_df.where(export_df.row_id == row_id))
        merge_backlog(orders, export_df.where(export_df.row_id == row_id + 2))
    assert len(orders.updates()) == 5
    assert rows_of(orders.read().where("change = 'inserted'"), "order_id") == list(
        zip("WXYZ")
    )


def test_correction_collapses_versions_without_shuffling_stored_observations(
    spark, sheet, tmp_path, capsys
):
    common_fields = {
        "customer_id": 1,
        "sale_ts": "2023-10-20",
        "export_date": "2024-01-08",
    }
    export_df = make_dataframe(
        spark, "sales_updates", "address", ("home",), ("away",), **common_fields
    )
    history = CustomerHistory(spark, str(tmp_path))
    history.merge(sheet, SHEET_LOAD_NAME)
    for address, version_count in (("away", 3), ("home", 1)):
        merge_backlog(history, export_df.where(export_df.address == address))
        assert history.read().count() == version_count

    history.sightings_of(export_df).explain()
    downstream_plan, scan_plan = capsys.readouterr().out.split("FileScan")
    assert "Bucketed: true" in scan_plan and "Exchange" not in downstream_plan


def test_exports_are_appended_once_and_logged_across_runs(spark, export, tmp_path):
    next_week_df = make_dataframe(
        spark,
        "sales_updates",
        "row_id currency",
        (8, ""),
        (9, "XTS"),
        order_id="O3",
        export_date="2024-01-15",
    )
    ExportLoad(spark, str(tmp_path)).append(export)
    load = ExportLoad(spark, str(tmp_path))
    load.append(export.union(next_week_df))
    assert rows_of(load.sales.read(), "order_id", "currency") == [
        ("O2", ""),
        ("O3", ""),
        ("O3", "XTS"),
    ]
    assert [row[1:] for row in rows_of(load.load_log.read())] == [
        (2, 0, 0, 2, 2, 2),
        (2, 1, 1, 1, 0, 3),
    ]
