import math

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, lit, nullif, raise_error, when

from tests.builders import rows_of, sales
from tillstar.operators.relational import create_literal_table
from tillstar.schemas import SchemaError
from tillstar.sinks.keyed import KeyedTable
from tillstar.sinks.tables import AppendTable, SnapshotTable
from tillstar.sinks.warehouse import Warehouse, WarehouseError


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") < 3, col("id")).otherwise(raise_error("made-up failure"))
    )


def test_append_is_idempotent_per_load_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "numbers"))
    assert table.append(spark.range(0)) == 0
    assert table.read().columns == ["id"]
    assert [
        table.append(spark.range(5), load_name)
        for load_name in ("monday", "tuesday", "monday")
    ] == [5, 5, None]
    assert table.read().count() == spark.read.parquet(table.path).count() == 10


def test_failed_append_raises_and_exposes_no_partial_data(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(PySparkException, match="made-up failure"):
        table.append(inject_failure(spark.range(8)), "retried")
    assert table.read().count() == spark.read.parquet(table.path).count() == 2
    assert table.append(spark.range(8), "retried") == 8


@pytest.mark.parametrize(
    ("columns", "key"), [(["text", "real", "whole"], "real"), (["text"], "text")]
)
def test_files_are_sorted_by_first_numeric_column(spark, tmp_path, columns, key):
    df = create_literal_table(
        spark,
        [("b", 3.0, 1), ("c", 1.0, 2), ("a", 2.0, 3)],
        "text string, real double, whole int",
    )
    AppendTable(spark, str(tmp_path)).append(df.select(columns).coalesce(1))
    (parquet_path,) = tmp_path.glob("load=*/*.parquet")
    stored_values = pq.ParquetFile(parquet_path).read()[key].to_pylist()
    assert stored_values == sorted(stored_values)


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(create_literal_table(spark, [("a", 1)], "sku string, `2023-12` int"))
    table.append(create_literal_table(spark, [(2, "b")], "`2024-01` int, sku string"))
    assert rows_of(table.read()) == [("a", 1, None), ("b", None, 2)]
    with pytest.raises(SchemaError, match="sku as string"):
        table.append(create_literal_table(spark, [(1,)], "sku int"))


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    df = spark.range(4).select(when(col("id") > 0, "2023-12").alias("month"), "id")
    table.replace(df, partition_by=["month"])
    table.replace(df.where("id < 2"), partition_by=["month"])
    with pytest.raises(PySparkException, match="made-up failure"):
        table.replace(inject_failure(df))
    assert rows_of(table.read()) == [(None, 0), ("2023-12", 1)]
    assert any(tmp_path.glob("load=*/month=2023-12/*.parquet"))


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string", "value int", compact_after=2)
    assert table.read().isEmpty()
    expected = {}
    for i, changes in enumerate(
        [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {"b": 4}]
    ):
        table.upsert(
            create_literal_table(spark, changes.items(), table.definition),
            f"update-{i}",
        )
        expected |= changes
        assert dict(table.read().collect()) == expected
    assert (
        table.upsert(
            create_literal_table(spark, [("a", 9)], table.definition), "update-0"
        )
        is None
    )
    assert len(table.loads()) == len(table.updates()) + 1 == 5


def test_large_keyed_table_is_bucketed_to_avoid_shuffles(
    spark, tmp_path, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    table = KeyedTable(
        spark,
        str(tmp_path / "it's 100%"),
        "key bigint",
        "value bigint",
        bucket_bytes=500,
    )
    key = nullif("id", lit(0)).alias("key")
    table.upsert(spark.range(1000).select(key, lit(1).alias("value")))
    for count in (10, 5):
        grouped_df = table.group_with_stored(spark.range(-1, count).select(key))
        table.upsert(
            grouped_df.withColumn("value", coalesce("stored.value", lit(0)) + 1)
        )
    assert rows_of(table.read()) == [
        (None, 3),
        (-1, 2),
        *((n, 1 + (n < 10) + (n < 5)) for n in range(1, 1000)),
    ]

    for df in (table.read(), grouped_df):
        df.explain()
        # Spark disables a bucketed scan whenever it would have to shuffle the result anyway.
        assert "Bucketed: true" in capsys.readouterr().out
    assert not spark.catalog.listTables()


def test_merge_does_not_shuffle_table_slightly_larger_than_one_bucket(
    spark, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = KeyedTable(
        spark, str(tmp_path), "key bigint", "value bigint", bucket_bytes=20_000
    )
    table.upsert(spark.range(5000).selectExpr("id AS key", "-id AS value"), "start")
    assert list(table.loads()) == ["start"]

    grouped_df = table.group_with_stored(spark.range(4999, 5001).toDF("key"))
    grouped_df.explain()
    assert "Bucketed: true" in capsys.readouterr().out
    assert rows_of(grouped_df, "key", "stored.value") == [(4999, -4999), (5000, None)]
    assert table.updates() == ["start"]
    assert rows_of(table.read()) == [(key, -key) for key in range(5000)]


def test_prefetched_subset_stays_current_across_upserts_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string", "value int", compact_after=2)
    table.upsert(
        create_literal_table(
            spark, [("a", 1), (None, 5), ("other", 9)], table.definition
        )
    )
    subset = table.excerpt(
        create_literal_table(spark, zip(["a", "b", None]), "key string")
    )
    for expected in ({"a": 1, "b": None}, {"a": 2, None: 5}, {"a": 3, "b": 1, None: 6}):
        grouped_df = table.group_with_stored(
            create_literal_table(spark, zip(expected), "key string"), subset
        )
        assert dict(rows_of(grouped_df, "key", "stored.value")) == expected
        table.upsert(
            grouped_df.withColumn("value", coalesce("stored.value", lit(0)) + 1)
        )
    assert len(table.loads()) == len(table.updates()) + 1


def test_warehouse_round_trip_preserves_rows(spark, configure):
    with pytest.raises(WarehouseError, match="spark.tillstar.warehouse.url"):
        Warehouse.from_session(spark)
    configure({"spark.tillstar.warehouse.url": "jdbc:derby:memory:trip;create=true"})
    warehouse = Warehouse.from_session(spark)
    sales_df = sales(
        spark,
        "sku sale_ts amount customer_id",
        ("ü " * 20_000, "2023-05-06 07:08:09.123", "-0.01", 9),
        (None,) * 4,
    )
    assert [
        warehouse.append(batch_df, "sales")
        for batch_df in (sales_df.limit(0), sales_df, sales_df)
    ] == [0, 2, 2]
    assert rows_of(warehouse.read("sales", split_by="customer_id")) == rows_of(
        sales_df.union(sales_df)
    )


def test_task_retry_does_not_duplicate_warehouse_rows(spark, monkeypatch):
    original_write = Warehouse._write
    retry_flags = iter([True])

    def write_with_simulated_retry(self, df, table, **options):
        original_write(self, df, table, **options)
        if not df.isEmpty() and next(retry_flags, False):
            original_write(self, df.limit(2), table)

    monkeypatch.setattr(Warehouse, "_write", write_with_simulated_retry)
    warehouse = Warehouse.embedded(spark)
    assert warehouse.append(spark.range(5), "numbers") == 5
    assert rows_of(warehouse.read("numbers")) == [(i,) for i in range(5)]
