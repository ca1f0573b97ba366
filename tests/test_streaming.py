"""Streaming recovery tests. Each job receives out-of-order micro-batches, is interrupted after writing a batch that
Spark has not yet committed, and must match its equivalent batch SQL query after a restart.
"""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables, write_tables
from tests.builders import SALES_HEADERS, make_arrow_table, rows_of, make_workbook
from tests.comparing import assert_same_table, run_sql
from tillstar.operators.relational import union_all
from tillstar.queries import EXPORTS_REPORTING_DATE, streams
from tillstar.sources.landed import Landed
from tillstar.streaming import sales
from tillstar.streaming.workbooks import WorkbookIntake


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    return Landed(
        spark,
        write_tables(
            tmp_path_factory.mktemp("feed"), generate_edge_case_tables(seed=2)
        ),
    )


def stop_after(job, batch_name):
    original_store = job.store

    def store_then_stop(batch_df, name):
        original_store(batch_df, name)
        if name == batch_name:
            raise InterruptedError("made-up stop")

    job.store = store_then_stop
    return job


@pytest.mark.parametrize(
    ("kind", "tables", "statement"),
    [
        (sales.LatestOrders, ["sales_raw"], streams.STREAM_LATEST_ORDERS_SQL),
        (sales.DailySales, ["sales_updates"], streams.STREAM_DAILY_SALES_SQL),
        (sales.CustomerRfm, ["sales_raw"], streams.STREAM_CUSTOMER_RFM_SQL),
        (
            sales.StatusTotals,
            ["sales_raw", "sales_updates"],
            streams.STREAM_STATUS_TOTALS_SQL,
        ),
        (sales.SkuMovement, ["sales_updates"], streams.STREAM_SKU_MOVEMENT_SQL),
        (sales.OrderFulfilment, ["sales_raw"], streams.STREAM_ORDER_FULFILMENT_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_matches_batch_result(
    spark, landed, tmp_path, kind, tables, statement
):
    def create_job():
        if kind is not sales.SkuMovement:
            return kind(spark, str(tmp_path))
        job = kind(spark, str(tmp_path), EXPORTS_REPORTING_DATE)
        job.start_from(landed.sales, landed.products)
        return job

    stream_df = union_all(landed.stream(name, files_per_batch=1) for name in tables)
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        stop_after(create_job(), "batch-1").catch_up(stream_df)
    assert_same_table(
        create_job().catch_up(stream_df).toArrow(), run_sql(statement, landed.data_dir)
    )


def test_sharding_bounds_state_rows_and_updates_orders_individually(spark, tmp_path):
    folder = tmp_path / "sales_raw.parquet"
    folder.mkdir()
    job = sales.StatusTotals(spark, str(tmp_path / "totals"))
    job.shards = 4
    for status, day, order_numbers in (
        ("Pending", "2023-05-02", range(200)),
        ("Shipped", "2023-06-01", range(150, 210)),
    ):
        rows = [
            {
                "order_id": f"O{n}",
                "status": status,
                "sale_ts": day,
                "qty": 2,
                "amount": 3,
            }
            for n in order_numbers
        ]
        pq.write_table(
            make_arrow_table("sales_raw", rows), folder / f"{status}.parquet"
        )
        query = (
            job.writer(Landed(spark, str(tmp_path)).stream("sales_raw"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 4
    assert rows_of(job.result()) == [
        ("2023-05", "Pending", 150, 300, 450),
        ("2023-06", "Shipped", 60, 120, 180),
    ]


def test_ingests_each_distinct_workbook_exactly_once(spark, tmp_path):
    def upload(name, qty):
        sale = ["O1", 45292, "Pending", "A", qty, "XTS", 2.5, 1, "Retail", "Land"]
        (folder / name).write_bytes(
            make_workbook({"Sales": [SALES_HEADERS, sale, sale]})
        )

    folder = tmp_path / "uploads"
    target = str(tmp_path / "landed")
    folder.mkdir()
    upload("m.xlsx", 1)
    upload("n.xlsx", 1)
    (folder / "x.xlsx").write_bytes(b"not a workbook")
    (folder / "y.xlsx").touch()
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        stop_after(WorkbookIntake(spark, target), "batch-0").catch_up_with_folder(
            str(folder)
        )
    WorkbookIntake(spark, target).catch_up_with_folder(str(folder))

    shutil.copy(folder / "m.xlsx", folder / "a.xlsx")
    upload("_b.xlsx", 7)
    (folder / "z.xlsx").touch()
    intake = WorkbookIntake(spark, target)
    assert [
        (Path(path).name, *rest)
        for path, *rest in rows_of(intake.catch_up_with_folder(str(folder)))
    ] == [
        ("_b.xlsx", 1, True, 2, 14, 5),
        ("a.xlsx", 3, True, 2, 2, 5),
        ("x.xlsx", 1, False, 0, 0, 0),
        ("y.xlsx", 2, False, 0, 0, 0),
    ]
    assert intake.sales.read().count() == 4
