"""Parquet tables that support upserts by key."""

import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, isnull, lit, max_by, struct, substring_index
from pyspark.sql.types import DataType, StructType

from tillstar.files import SharedPath
from tillstar.functions import alias_columns
from tillstar.operators.relational import create_literal_table, union_all
from tillstar.scratch import materialize
from tillstar.sinks.tables import StoredTable

COMPACTED_LOAD_PATTERN = re.compile(r"compacted-(?P<buckets>\d+)-\w+")
# Target bucket size on disk. A task sorts a bucket in memory, where it is about ten times as large.
BUCKET_BYTES = 16 * 2**20
COMPACTION_THRESHOLD = 0.25
MIN_BUCKETS, MAX_BUCKETS = 16, 100_000

# Null-safe join key: a struct of all key columns, which is never null and whose null fields compare as equal.
KEY_COLUMN = "_key"


@dataclass(frozen=True)
class KeyLookupResult:
    """The stored row `versions` for a subset of keys, and the load `folders` they were read from."""

    versions: DataFrame
    folders: Sequence[str]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Loads hold only changed rows, and reads return the latest per key.

    An upsert writes only the changed rows, regardless of table size. Every `compact_after` updates, the table is
    compacted if these deltas have reached a quarter of the base load's size, and reads then start from the new base.
    A base larger than `bucket_bytes` is compacted into Spark buckets on the next upsert or key lookup, so that joins
    shuffle only the updates. `keys` and `values` are DDL strings such as "sku string".
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        values: str,
        compact_after: int = 32,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        super().__init__(spark, path)
        self.definition = f"{keys}, {values}"
        self.schema = DataType.fromDDL(self.definition)
        self.keys = DataType.fromDDL(keys).names
        self.values = self.schema.names[len(self.keys) :]
        self.compact_after = compact_after
        self.bucket_bytes = bucket_bytes

    def updates(self) -> list[str]:
        """Return the names of the loads written by `upsert`, oldest first."""
        return [
            name for name in self.loads() if not COMPACTED_LOAD_PATTERN.fullmatch(name)
        ]

    def behind(self, source: StoredTable) -> list[str]:
        """Return the loads of the upstream table `source` not yet applied to this table, matched by name."""
        applied = self.loads()
        return [
            name
            for name in source.loads()
            if name not in applied and not COMPACTED_LOAD_PATTERN.fullmatch(name)
        ]

    def upsert(self, rows: DataFrame, name: str | None = None) -> int | None:
        """Insert or replace one row per key. Return the row count, or None if the load name already exists."""
        row_count = self._publish(
            rows.select(*self.schema.names).to(self.schema), name, self.keys
        )
        base, *deltas = self._live_folders()
        is_check_due = deltas and len(deltas) % self.compact_after == 0
        threshold_reached = is_check_due and self._size(
            deltas
        ) >= COMPACTION_THRESHOLD * self._size([base])
        if threshold_reached or (deltas and self._lacks_buckets()):
            self._compact()
        return row_count

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame before the first upsert."""
        current_df, *deltas = self._versions()
        if deltas:
            changed_df = (
                deltas[0]
                .groupBy(*self.keys)
                .agg(max_by("stored", "_load").alias("stored"))
            )
            current_df = union_all(
                [
                    current_df.join(
                        self._key_structs(changed_df), KEY_COLUMN, "left_anti"
                    ),
                    changed_df,
                ]
            )
        return current_df.select(*self.keys, "stored.*")

    def excerpt(self, rows: DataFrame) -> KeyLookupResult:
        """Prefetch the stored versions for the keys in `rows`, so that repeated updates to them scan the table once.

        Only the table's writer may call this, because it can trigger compaction.
        """
        versions_df = union_all(self._versions_of(rows)).drop(KEY_COLUMN)
        return KeyLookupResult(materialize(versions_df), self._live_folders())

    def group_with_stored(
        self,
        rows: DataFrame,
        lookup: KeyLookupResult | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Aggregate incoming rows by key, and add the key's current values as `stored`, which is null for a new key.

        Stored rows for those keys are unioned with the incoming rows, so `aggregates` see them as rows of nulls.
        Given a `lookup` that covers the keys, only it and subsequent updates are read, until the next compaction.
        Only the table's writer may call this, because it can trigger compaction.
        """
        agg_exprs = alias_columns(**aggregates, stored=max_by("stored", "_load"))
        if (
            lookup is None
            or (folders := self._live_folders())[:1] != lookup.folders[:1]
        ):
            return (
                union_all([rows, *self._versions_of(rows)])
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )

        versions = [
            lookup.versions,
            *self._later_versions(folders[len(lookup.folders) :]),
        ]
        is_incoming = bool_or(isnull("_load")).alias("_is_incoming")
        aggregated_df = (
            union_all([rows, *versions])
            .groupBy(*self.keys)
            .agg(*agg_exprs, is_incoming)
        )
        return aggregated_df.where("_is_incoming").drop("_is_incoming")

    def _schema(self, folder: str) -> StructType:
        return self.schema

    def _key_structs(self, rows: DataFrame) -> DataFrame:
        return rows.select(struct(*self.keys).alias(KEY_COLUMN))

    def _live_folders(self) -> list[str]:
        loads = self.loads()
        start = max(
            (
                index
                for index, name in enumerate(loads)
                if COMPACTED_LOAD_PATTERN.fullmatch(name)
            ),
            default=0,
        )
        return list(loads.values())[start:]

    def _versions_of(self, rows: DataFrame) -> list[DataFrame]:
        if self._lacks_buckets():
            self._compact()
        keys_df = self._key_structs(rows.select(*self.keys).distinct())
        return [df.join(keys_df, KEY_COLUMN, "left_semi") for df in self._versions()]

    def _versions(self) -> list[DataFrame]:
        """Return the base load, which is usually most of the table, followed by any delta loads as one DataFrame."""
        folders = self._live_folders()
        key = struct(*self.keys)
        stored = struct(*self.values)
        base_df = (
            self._read(folders[:1])
            if folders
            else create_literal_table(self.spark, [], self.definition)
        )
        base_df = base_df.withColumn(KEY_COLUMN, key)
        if folders and (num_buckets := _parse_bucket_count(folders[0])):
            base_df = self._read_buckets(
                folders[0], base_df.schema, KEY_COLUMN, num_buckets
            )
        base_df = base_df.withColumns({"stored": stored, "_load": lit(0)}).drop(
            *self.values
        )
        return [base_df, *self._later_versions(folders[1:])]

    def _later_versions(self, folders: Sequence[str]) -> list[DataFrame]:
        """Return a list with one DataFrame covering the given delta loads, or an empty list if there are none."""
        if not folders:
            return []
        key = struct(*self.keys)
        stored = struct(*self.values)
        load_id = substring_index(
            substring_index("_metadata.file_path", "/load=", -1), "-", 1
        ).cast("int")
        return [
            self._read(folders)
            .withColumns({KEY_COLUMN: key, "stored": stored, "_load": load_id})
            .drop(*self.values)
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(SharedPath(self.spark, folder).size() for folder in folders)

    def _buckets_for(self, folders: Sequence[str]) -> int:
        """Return the bucket count for the given loads, or 0 if they fit in a single bucket."""
        num_buckets = math.ceil(self._size(folders) / self.bucket_bytes)
        return min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS) if num_buckets > 1 else 0

    def _lacks_buckets(self) -> bool:
        return any(
            not _parse_bucket_count(base) and self._buckets_for([base])
            for base in self._live_folders()[:1]
        )

    def _compact(self) -> None:
        current_df = self.read()
        num_buckets = self._buckets_for(self._live_folders())
        with self._staged(f"compacted-{num_buckets}-{uuid.uuid4().hex}") as staging_dir:
            if not num_buckets:
                current_df.write.parquet(staging_dir)
                return
            with self._catalog_entry() as table:
                keyed_df = current_df.withColumn(
                    KEY_COLUMN, struct(*self.keys)
                ).repartition(num_buckets, KEY_COLUMN)
                location = SharedPath(self.spark, staging_dir).uri()
                keyed_df.write.bucketBy(num_buckets, KEY_COLUMN).sortBy(
                    KEY_COLUMN
                ).saveAsTable(table, "parquet", path=location)


def _parse_bucket_count(folder: str) -> int:
    match = COMPACTED_LOAD_PATTERN.search(folder.rpartition("/")[2])
    return int(match["buckets"]) if match else 0
