"""Tables updated incrementally from weekly exports. A merge writes only the rows that it changes.

Every `merge` takes a load name that identifies its batch. Merges are idempotent per load name, and rerunning an
interrupted merge completes it. After the initial sheet load, export rows may arrive in any batches, in any order and
any number of times; the result matches a full rebuild.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillstar.functions import alias_columns, quoted
from tillstar.functions.rules import first_match
from tillstar.functions.text import is_blank
from tillstar.functions.totals import MONEY_TYPE, total
from tillstar.operators.catalogue import with_normalised_sku
from tillstar.operators.customers import (
    get_customer_observations,
    build_customer_versions,
    filter_identified_customers,
)
from tillstar.operators.demand import MonthlyDemand, demand_measures, demand_keys
from tillstar.operators.orders import deduplicate_deliveries, precedence
from tillstar.operators.relational import fill_null_strings, join_lookup
from tillstar.session import run_concurrently
from tillstar.sinks.keyed import KeyLookupResult, KeyedTable
from tillstar.sinks.tables import AppendTable, BucketedTable, SnapshotTable

# The load name of the initial sheet.
SHEET_LOAD_NAME = "sheet"


class Mergeable(Protocol):
    def merge(self, df: DataFrame, load_name: str) -> None: ...


@runtime_checkable
class SequentiallyMergeable(Protocol):
    """A table that can merge a sequence of batches more efficiently than with separate `merge` calls."""

    def merge_each(self, batches: Iterable[tuple[DataFrame, str]]) -> None: ...


def _content_digest(df: DataFrame) -> Column:
    """Return an aggregate expression that hashes a batch's contents, independent of row order."""
    hashes = xxhash64(to_json(struct(*map(quoted, df.columns)))).cast("decimal(20,0)")
    return F.hex(pmod(F.sum(hashes), lit(2**62)).cast("bigint"))


def iter_exports(exports: DataFrame) -> Iterator[tuple[DataFrame, str]]:
    """Yield each export's rows and load name, oldest first. An additional part of an export gets a new name."""
    for export_date, digest in sorted(
        exports.groupBy("export_date").agg(_content_digest(exports)).collect()
    ):
        yield exports.where(
            col("export_date") == export_date
        ), f"{export_date}_{digest}"


def merge_sequentially(table: Mergeable, sheet: DataFrame, exports: DataFrame) -> None:
    """Merge the initial sheet and then each export in order, skipping batches that are already loaded."""
    table.merge(sheet, SHEET_LOAD_NAME)
    if isinstance(table, SequentiallyMergeable):
        table.merge_each(iter_exports(exports))
        return
    for df, load_name in iter_exports(exports):
        table.merge(df, load_name)


def merge_backlog(table: Mergeable, exports: DataFrame) -> None:
    """Merge several exports as one batch. Rows already merged under another load name have no effect."""
    min_date, max_date, digest = exports.agg(
        F.min("export_date"), F.max("export_date"), _content_digest(exports)
    ).first()
    if digest:
        table.merge(exports, f"{min_date}_{max_date}_{digest}")


def with_export_date(df: DataFrame) -> DataFrame:
    """Add a null `export_date` column if it is missing, as it is in the initial sheet."""
    return (
        df
        if "export_date" in df.columns
        else df.withColumn("export_date", lit(None).cast("date"))
    )


def add_stored_totals(columns: Iterable[str]) -> dict[str, Column]:
    """Return expressions that add the stored totals to the batch totals from `group_with_stored`."""
    return {name: col(name) + coalesce(col("stored")[name], lit(0)) for name in columns}


class OrderTable(KeyedTable):
    """The current row of every order. `change` holds the change type, and `replaced` holds the previous row."""

    STATE = (
        "row_id bigint, sale_ts timestamp_ntz, status string, sku string, qty bigint, currency string, "
        "amount decimal(18,2), customer_id bigint, export_date date"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "order_id string",
            f"{self.STATE}, change string, replaced struct<{self.STATE}>",
        )
        self.state = self.schema["replaced"].dataType.names

    def merge(self, df: DataFrame, load_name: str) -> None:
        """Insert new orders, and update existing ones when the incoming row has higher `precedence`."""
        df = fill_null_strings(with_export_date(df).select("order_id", *self.state))
        rank = when(col("row_id").isNotNull(), precedence(df))
        candidates = self.group_with_stored(
            df, offered=max_by(struct(*self.state), rank)
        )
        is_new = col("stored").isNull()
        change_type = first_match(
            [
                (col("offered.export_date").isNull(), "unchanged"),
                (is_new | (col("stored.change") == "inserted"), "inserted"),
            ],
            "updated",
        )
        previous_state = col("stored").dropFields("change", "replaced")
        changes = candidates.where(
            is_new | (precedence(df, "offered") > precedence(df, "stored"))
        )
        self.upsert(
            changes.select(
                "order_id",
                "offered.*",
                *alias_columns(change=change_type, replaced=previous_state),
            ),
            load_name,
        )

    def movements(self, load_name: str) -> DataFrame:
        """Return one merge's changelog: new states with `sign` 1 and retracted states with `sign` -1."""
        added = struct(*self.state, lit(1).alias("sign"))
        retracted = col("replaced").withField("sign", lit(-1))
        return (
            self.read_load(load_name)
            .select(inline(array(added, retracted)))
            .where(col("sign").isNotNull())
        )


class OrderTotals(KeyedTable):
    """Totals over an `OrderTable`, maintained incrementally by adding new states and retracting replaced ones."""

    def follow(
        self, orders: OrderTable, keys: dict[str, Column], measures: dict[str, Column]
    ) -> None:
        """Apply pending merges from `orders` to the totals. Only the affected totals are written."""
        for load_name in self.behind(orders):
            signed_measures = {
                column: measure * col("sign") for column, measure in measures.items()
            }
            deltas = orders.movements(load_name).select(
                *alias_columns(**keys, **signed_measures)
            )
            sums = self.group_with_stored(
                deltas, **{column: total(column) for column in measures}
            )
            self.upsert(sums.withColumns(add_stored_totals(measures)), load_name)


class DemandStore:
    """Monthly demand per SKU, its source orders, and the derived XYZ variability table."""

    def __init__(self, spark: SparkSession, target: str):
        self.orders = OrderTable(spark, f"{target}/orders")
        self.demand = OrderTotals(
            spark,
            f"{target}/demand",
            "sku string, month string",
            "order_count bigint, qty bigint, first_day_orders bigint",
        )
        self.xyz = SnapshotTable(spark, f"{target}/sku_analysis_xyz")

    def merge(self, df: DataFrame, load_name: str) -> None:
        self.orders.merge(df, load_name)
        self.demand.follow(self.orders, demand_keys(), demand_measures())

    def refresh_xyz(self) -> None:
        """Rebuild the variability table from stored demand alone, overwriting it because its month columns change."""
        demand = MonthlyDemand.of_totals(
            self.demand.read().where(col("order_count") > 0)
        )
        self.xyz.replace(
            demand.xyz_classes(with_months=True), self.demand.updates()[-1]
        )


class ProductStore:
    """One row per normalised SKU with its last known values, and a quarantine table for rows without a SKU."""

    ATTRIBUTES = ("design_no", "category", "color", "size")
    VALUES = (*ATTRIBUTES, "stock")

    def __init__(self, spark: SparkSession, target: str):
        values_ddl = ", ".join(
            [*(f"{name} string" for name in self.ATTRIBUTES), "stock int"]
        )
        origins_ddl = ", ".join(
            f"{name} struct<export_date date, row_id bigint>" for name in self.VALUES
        )
        metadata_ddl = f"last_export date, is_new boolean, set_by struct<{origins_ddl}>"
        self.spark = spark
        self.products = KeyedTable(
            spark, f"{target}/products", "sku string", f"{values_ddl}, {metadata_ddl}"
        )
        self.quarantine = KeyedTable(
            spark,
            f"{target}/quarantine",
            "export_date date, row_id bigint",
            f"sku_code string, {values_ddl}",
        )

    def merge(self, df: DataFrame, load_name: str) -> None:
        """Upsert rows as if ordered by `export_date` and `row_id`. A blank cell never overwrites a known value.

        `set_by` tracks each value's source row, so an older row that arrives late or is replayed cannot overwrite it.
        """
        df = with_export_date(df)
        origin = struct("export_date", "row_id")
        has_value = {column: ~is_blank(column) for column in self.ATTRIBUTES} | {
            "stock": col("stock").isNotNull()
        }
        latest_in_batch = {
            column: F.max(
                when(is_present, struct(*alias_columns(origin=origin, value=column)))
            )
            for column, is_present in has_value.items()
        }
        changes = self.products.group_with_stored(
            with_normalised_sku(df, "sku_code").withColumn(
                "is_new", isnotnull("export_date")
            ),
            **latest_in_batch,
            last_export=F.max("export_date"),
            is_new=F.min("is_new"),
        )
        latest_overall = {
            column: greatest(
                column,
                struct(
                    *alias_columns(
                        origin=f"stored.set_by.{column}", value=f"stored.{column}"
                    )
                ),
            )
            for column in has_value
        }
        merged_columns = {
            column: entry["value"] for column, entry in latest_overall.items()
        } | {
            "set_by": struct(
                *alias_columns(
                    **{
                        column: entry["origin"]
                        for column, entry in latest_overall.items()
                    }
                )
            ),
            "last_export": greatest("last_export", "stored.last_export"),
            "is_new": least("is_new", "stored.is_new"),
        }
        run_concurrently(
            self.spark,
            partial(
                self.products.upsert,
                fill_null_strings(changes.withColumns(merged_columns)),
                load_name,
            ),
            partial(
                self.quarantine.upsert,
                deduplicate_deliveries(df.where(is_blank("sku_code"))),
                load_name,
            ),
        )

    def read(self) -> DataFrame:
        return self.products.read().drop("set_by")


class CustomerHistory:
    """SCD Type 2 history of customer type and address. `sightings` stores the observations needed to merge late rows."""

    def __init__(self, spark: SparkSession, target: str):
        self.sightings = BucketedTable(spark, f"{target}/sightings", "customer_id")
        self.versions = KeyedTable(
            spark,
            f"{target}/versions",
            "customer_id bigint, version int",
            "customer_type string, address string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        )

    def merge(self, df: DataFrame, load_name: str) -> None:
        """Append the batch's observations, and rebuild the history of the affected customers only."""
        self.sightings.append(
            get_customer_observations(with_export_date(df)), load_name
        )
        for pending_load in self.versions.behind(self.sightings):
            self.versions.upsert(
                build_customer_versions(
                    self.sightings_of(self.sightings.read_load(pending_load))
                ),
                pending_load,
            )

    def sightings_of(self, customers: DataFrame) -> DataFrame:
        """Return one observation per timestamp for each given customer, joining and aggregating within buckets."""
        customer_ids = customers.select("customer_id").distinct().hint("shuffle_hash")
        return get_customer_observations(
            self.sightings.read().join(customer_ids, "customer_id", "left_semi")
        )

    def read(self) -> DataFrame:
        """Return each customer's versions up to the current one. Higher ones are stale rows from before a correction."""
        versions = self.versions.read()
        current = (
            versions.where("valid_to is null")
            .groupBy("customer_id")
            .agg(F.min("version").alias("current"))
        )
        return (
            join_lookup(versions, current, "customer_id")
            .where("version <= current")
            .drop("current")
        )


class RfmStore:
    """Each customer's last sale, order count and spend, updated incrementally from each merge into `orders`."""

    def __init__(self, spark: SparkSession, target: str):
        measures_ddl = f"last_sale_ts timestamp_ntz, frequency bigint, monetary {MONEY_TYPE}, is_new boolean"
        self.lines = AppendTable(spark, f"{target}/lines")
        self.orders = KeyedTable(
            spark,
            f"{target}/orders",
            "customer_id bigint, order_id string",
            measures_ddl,
        )
        self.customers = KeyedTable(
            spark, f"{target}/customers", "customer_id bigint", measures_ddl
        )

    def merge(self, df: DataFrame, load_name: str) -> None:
        """Merge the rows not yet in `lines`. Each adds its amount, but an existing order is not counted again."""
        self.merge_each([(df, load_name)])

    def merge_each(self, batches: Iterable[tuple[DataFrame, str]]) -> None:
        """Merge named batches in order. Each is a separate update, but they share one scan of the stored orders."""
        for df, load_name in batches:
            self._add_to_lines(df, load_name)
        pending_loads = self.orders.behind(self.lines)
        prefetched_orders = (
            self.orders.excerpt(self.lines.read_loads(pending_loads))
            if len(pending_loads) > 1
            else None
        )
        for pending_load in pending_loads:
            self._add_to_orders(pending_load, prefetched_orders)
        for pending_load in self.customers.behind(self.orders):
            self._add_to_customers(pending_load)

    def _add_to_lines(self, df: DataFrame, load_name: str) -> None:
        is_new = isnotnull("export_date").alias("is_new")
        df = with_export_date(df).select(
            "row_id", is_new, "customer_id", "order_id", "sale_ts", "amount"
        )
        self.lines.append(
            deduplicate_deliveries(
                self._unseen(fill_null_strings(filter_identified_customers(df)))
            ),
            load_name,
        )

    def _unseen(self, df: DataFrame) -> DataFrame:
        if not self.lines.exists():
            return df
        # Row ids increase over time and files are sorted by them, so this bound prunes nearly all stored rows.
        min_row_id = df.agg(F.min("row_id")).first()[0]
        return df.join(
            self.lines.read().where(col("row_id") >= lit(min_row_id)),
            ["row_id", "is_new"],
            "left_anti",
        )

    def _add_to_orders(
        self, load_name: str, prefetched_orders: KeyLookupResult | None
    ) -> None:
        lines = self.lines.read_load(load_name)
        orders = self.orders.group_with_stored(
            lines,
            prefetched_orders,
            last_sale_ts=F.max("sale_ts"),
            monetary=total("amount"),
            is_new=F.min("is_new"),
        )
        self.orders.upsert(
            orders.withColumn("frequency", col("stored").isNull().cast("int")),
            load_name,
        )

    def _add_to_customers(self, load_name: str) -> None:
        sums = {name: total(name) for name in ("frequency", "monetary")}
        deltas = self.customers.group_with_stored(
            self.orders.read_load(load_name),
            **sums,
            last_sale_ts=F.max("last_sale_ts"),
            is_new=F.min("is_new"),
        )
        merged_columns = add_stored_totals(sums) | {
            "last_sale_ts": greatest("last_sale_ts", "stored.last_sale_ts"),
            "is_new": least("stored.is_new", "is_new"),
        }
        self.customers.upsert(deltas.withColumns(merged_columns), load_name)
