"""Parquet tables written incrementally as named loads.

    <table>/load=00000001-<name>/part-*.parquet
    <table>/_staging/...

A load is written under `_staging`, which Parquet readers skip, and published atomically by renaming its directory.
The directory also serves as the commit record, which makes writes idempotent: rerunning a job with the same load name
writes nothing. Published files are immutable and never deleted. A table supports only one writer at a time.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod
from pyspark.sql.types import NumericType, StructType

from tillstar.files import SharedPath
from tillstar.functions import quoted
from tillstar.schemas import SchemaError

log = logging.getLogger(__name__)

LOAD_NAME_PATTERN = re.compile(r"[\w.-]+")
LOAD_FOLDER_PATTERN = re.compile(rf"load=\d+-({LOAD_NAME_PATTERN.pattern})")
SCHEMA_FILE = "_schema.json"
BUCKETS_FILE = "_buckets"

Audit = Callable[[DataFrame], None]


def sort_key(schema: StructType) -> str:
    """Return the table's sort key: its first numeric column, or its first column if none is numeric."""
    return next(
        (field.name for field in schema if isinstance(field.dataType, NumericType)),
        schema.names[0],
    )


def resolve_load_name(name: str | None) -> str:
    """Validate that `name` is path-safe and return it, or generate a unique name if none is given."""
    if name and not LOAD_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a load name holds only letters, digits, '_', '.' and '-', unlike {name!r}"
        )
    return name or uuid.uuid4().hex


class StoredTable:
    """Base class for listing, reading and publishing a table's loads."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def loads(self) -> dict[str, str]:
        """Map each published load's name to its directory, oldest first."""
        matches = map(
            LOAD_FOLDER_PATTERN.fullmatch,
            sorted(SharedPath(self.spark, self.path).children()),
        )
        return {match[1]: f"{self.path}/{match[0]}" for match in matches if match}

    def exists(self) -> bool:
        return bool(self.loads())

    def read_load(self, name: str) -> DataFrame:
        return self._read([self.loads()[name]])

    def read_loads(self, names: Sequence[str]) -> DataFrame:
        folders = self.loads()
        return self._read([folders[name] for name in names])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.read.schema(self._schema(folders[-1])).parquet(*folders)

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(
            json.loads(SharedPath(self.spark, f"{folder}/{SCHEMA_FILE}").read_text())
        )

    def _publish(
        self,
        rows: DataFrame,
        name: str | None,
        sort_by: Sequence[str],
        partition_by: Sequence[str] = (),
        audit: Audit | None = None,
    ) -> int | None:
        name = resolve_load_name(name)
        if name in self.loads():
            log.info("%s already holds load %s", self.path, name)
            return None

        observation = Observation()
        observed_df = rows.observe(observation, count("*").alias("rows"))
        with self._staged(name) as staging_dir:
            sorted_df = observed_df.sortWithinPartitions(
                *partition_by, *map(quoted, sort_by)
            )
            sorted_df.write.partitionBy(*partition_by).parquet(staging_dir)
            SharedPath(self.spark, f"{staging_dir}/{SCHEMA_FILE}").write_text(
                rows.schema.json()
            )
            if audit:
                audit(self._read([staging_dir]))
        row_count = observation.get["rows"]
        log.info("wrote %d rows to %s as load %s", row_count, self.path, name)
        return row_count

    @contextmanager
    def _staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging directory, then publish it as load `name` unless an exception is raised."""
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        yield staging_dir
        load_dir = f"{self.path}/load={len(self.loads()) + 1:08d}-{name}"
        SharedPath(self.spark, staging_dir).rename(SharedPath(self.spark, load_dir))

    def _read_buckets(
        self, folder: str, schema: StructType, key: str, num_buckets: int
    ) -> DataFrame:
        layout = f"USING parquet OPTIONS (recursiveFileLookup true) CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS"
        with self._catalog_entry() as table:
            sql_args = {"folder": SharedPath(self.spark, folder).uri()}
            self.spark.sql(
                f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) {layout} LOCATION :folder",
                sql_args,
            )
            return self.spark.table(table)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary catalog table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog. The table is external, so dropping it preserves the files.
        """
        table = f"tillstar_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")


class AppendTable(StoredTable):
    """An append-only table with schema evolution: a load may add new columns."""

    def append(
        self, rows: DataFrame, name: str | None = None, audit: Audit | None = None
    ) -> int | None:
        """Append rows, creating the table if needed. Return the row count, or None if the load name already exists.

        `audit` runs on the staged rows before they are published and can reject the load by raising an exception.
        """
        rows = self._with_stored_columns(rows)
        return self._publish(rows, name, [sort_key(rows.schema)], audit=audit)

    def read(self) -> DataFrame:
        return self._read(list(self.loads().values()))

    def _with_stored_columns(self, rows: DataFrame) -> DataFrame:
        """Align `rows` with the table schema: existing columns first (null if missing), then any new columns."""
        folders = list(self.loads().values())
        table_schema = self._schema(folders[-1]) if folders else rows.schema
        incoming_types = dict(rows.dtypes)
        for field in table_schema:
            expected_type = field.dataType.simpleString()
            if incoming_types.get(field.name, expected_type) != expected_type:
                raise SchemaError(
                    f"{self.path} holds {field.name} as {expected_type}, not {incoming_types[field.name]}"
                )
        if table_schema.names == rows.columns:
            return rows
        return (
            self._read(folders[-1:])
            .limit(0)
            .unionByName(rows, allowMissingColumns=True)
        )


class BucketedTable(StoredTable):
    """An append-only table bucketed by `key`, so that joins on that key do not shuffle it.

    The bucket count is fixed to the value of `spark.sql.shuffle.partitions` at the first load.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        super().__init__(spark, path)
        self.key = key

    def append(self, rows: DataFrame, name: str | None = None) -> None:
        """Append rows unless the load name already exists."""
        if (name := resolve_load_name(name)) in self.loads():
            return
        num_buckets = (
            self._buckets()
            if self.exists()
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        # Write one file per bucket, while letting Spark split a skewed bucket across tasks.
        rebalanced_df = rows.withColumn(
            "_bucket", pmod(F.hash(self.key), lit(num_buckets))
        ).hint("rebalance", "_bucket")
        with self._staged(name) as staging_dir, self._catalog_entry() as table:
            writer = rebalanced_df.drop("_bucket").write.bucketBy(num_buckets, self.key)
            writer.saveAsTable(
                table, "parquet", path=SharedPath(self.spark, staging_dir).uri()
            )
            SharedPath(self.spark, f"{staging_dir}/{SCHEMA_FILE}").write_text(
                rows.schema.json()
            )
            SharedPath(self.spark, f"{staging_dir}/{BUCKETS_FILE}").write_text(
                str(num_buckets)
            )

    def read(self) -> DataFrame:
        schema = self._schema(next(iter(self.loads().values())))
        return self._read_buckets(self.path, schema, self.key, self._buckets())

    def _buckets(self) -> int:
        return int(
            SharedPath(
                self.spark, f"{next(iter(self.loads().values()))}/{BUCKETS_FILE}"
            ).read_text()
        )


class SnapshotTable(StoredTable):
    """A table where each load is a full snapshot and reads return the latest one."""

    def replace(
        self, rows: DataFrame, name: str | None = None, partition_by: Sequence[str] = ()
    ) -> int | None:
        """Publish a snapshot partitioned by `partition_by`. Return the row count, or None if the load name exists."""
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            rows = rows.hint("rebalance", *partition_by)
        return self._publish(rows, name, [sort_key(rows.schema)], partition_by)

    def read(self) -> DataFrame:
        folders = list(self.loads().values())[-1:]
        return self._read(folders).select(*map(quoted, self._schema(folders[0]).names))
