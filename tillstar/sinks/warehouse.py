"""Parallel, exactly-once appends to an SQL warehouse over JDBC."""

import logging
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, encode
from pyspark.sql.types import StringType, StructField, StructType

from tillstar.operators.relational import create_literal_table
from tillstar.scratch import materialize_and_measure
from tillstar.sinks.tables import resolve_load_name, sort_key
from tillstar.sinks.types import clickhouse_types

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillstar.warehouse."
DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}

# The warehouse table that records which named loads have been appended.
LEDGER_TABLE = "tillstar_loads"
LEDGER_SCHEMA = StructType([StructField("entry", StringType())])
MAX_STAGING_ATTEMPTS = 3
CLICKHOUSE_URLS = ("jdbc:clickhouse:", "jdbc:ch:")


class WarehouseError(RuntimeError):
    """Raised when the warehouse is not configured or the staged row count does not match the source."""


def build_clickhouse_ddl(table: str, conformed_schema: StructType) -> str:
    """Build a CREATE TABLE IF NOT EXISTS statement with ClickHouse column types, ordered by `sort_key`."""

    def quote(name: str) -> str:
        return "`" + re.sub(r"[`\\]", r"\\\g<0>", name) + "`"

    columns = ", ".join(
        f"{quote(name)} {dtype}"
        for name, dtype in clickhouse_types(conformed_schema).items()
    )
    table_options = f"ENGINE = MergeTree ORDER BY {quote(sort_key(conformed_schema))} SETTINGS allow_nullable_key = 1"
    return f"CREATE TABLE IF NOT EXISTS {table} ({columns}) {table_options}"


@dataclass(frozen=True)
class Warehouse:
    """A database client configured with Spark JDBC options such as `url`, `user` and `password`.

    In `createTableOptions`, `{sort_key}` is replaced with the table's first numeric column, or else its first column.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @staticmethod
    def is_configured(spark: SparkSession) -> bool:
        return bool(spark.conf.get(f"{SETTINGS_PREFIX}url", None))

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse from the session's `spark.tillstar.warehouse.<JDBC option>` settings."""
        if not cls.is_configured(spark):
            raise WarehouseError(
                f"set {SETTINGS_PREFIX}url to the JDBC address of the warehouse"
            )
        settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls(
            spark,
            {
                key.removeprefix(SETTINGS_PREFIX): value
                for key, value in settings.items()
            },
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Warehouse":
        """Create a warehouse backed by an in-memory Derby database. Tasks can only access it in local mode."""
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls(spark, {"url": "jdbc:derby:memory:tillstar;create=true"})

    def append_conformed(
        self, df: DataFrame, table: str, name: str | None = None
    ) -> int | None:
        """Append the output of `conform_or_fail`. ClickHouse tables are created here, as Spark lacks that dialect."""
        if self.options["url"].startswith(CLICKHOUSE_URLS):
            self._execute(
                *(
                    build_clickhouse_ddl(*spec)
                    for spec in ((table, df.schema), (LEDGER_TABLE, LEDGER_SCHEMA))
                )
            )
        return self.append(df, table, name)

    def append(self, df: DataFrame, table: str, name: str | None = None) -> int | None:
        """Append rows, creating the table if needed. Return the row count, or None if the load name already exists.

        Tasks insert into a staging table. A task that fails after committing but before reporting success is retried
        and writes duplicates, so the staged row count is validated before one transaction copies it all to the target.
        """
        ledger_inserts = []
        if name:
            entry = f"{table}/{resolve_load_name(name)}"
            if self._is_recorded(entry):
                return None
            ledger_inserts.append(f"INSERT INTO {LEDGER_TABLE} VALUES ('{entry}')")

        df, metrics = materialize_and_measure(df, rows=count("*"))
        columns = ", ".join(map(self._dialect().quoteIdentifier, df.columns))
        self._write(df.limit(0), table)
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
            self._write(df.limit(0), staging, mode="errorifexists")
            try:
                self._write(df, staging)
                if (
                    self._query(f"SELECT COUNT(*) AS row_count FROM {staging}")[0]
                    == metrics["rows"]
                ):
                    self._execute(
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}",
                        *ledger_inserts,
                    )
                    log.info(
                        "wrote %d rows to warehouse table %s", metrics["rows"], table
                    )
                    return metrics["rows"]
            finally:
                self._execute(f"DROP TABLE {staging}")
        raise WarehouseError(
            f"the rows staged for {table} never matched the number sent"
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, using parallel range partitions on the numeric column `split_by` if it is given."""
        reader = self.spark.read.format("jdbc").options(**self._options(dbtable=table))
        if split_by:
            column = self._dialect().quoteIdentifier(split_by)
            low, high = self._query(
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=str(low), upperBound=str(high)
                )
        return reader.load()

    def _is_recorded(self, entry: str) -> bool:
        self._write(
            create_literal_table(self.spark, [], LEDGER_SCHEMA.toDDL()), LEDGER_TABLE
        )
        # Compare as bytes to prevent predicate pushdown, because some databases cannot compare long text columns.
        return (
            not self.read(LEDGER_TABLE)
            .where(encode("entry", "UTF-8") == entry.encode())
            .isEmpty()
        )

    def _options(self, **overrides: str) -> dict[str, str]:
        return DEFAULT_OPTIONS | dict(self.options) | overrides

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        key = self._dialect().quoteIdentifier(sort_key(df.schema))
        table_options = self.options.get("createTableOptions", "").replace(
            "{sort_key}", key
        )
        df.write.format("jdbc").options(
            **self._options(dbtable=table, createTableOptions=table_options)
        ).mode(mode).save()

    def _query(self, statement: str) -> tuple:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(query=statement))
            .load()
            .first()
        )

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _execute(self, *statements: str) -> None:
        """Execute statements using Spark's JDBC connection factory, in one transaction if the database supports it."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(self._options(dbtable=LEDGER_TABLE))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            supports_transactions = connection.getMetaData().supportsTransactions()
            connection.setAutoCommit(not supports_transactions)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                if supports_transactions:
                    connection.commit()
            finally:
                if supports_transactions:
                    connection.rollback()
