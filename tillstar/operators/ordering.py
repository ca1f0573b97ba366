"""Skew-tolerant running sums, row numbers and lag/lead.

A plain window sorts each group, or the whole table, in a single task. Here, oversized groups are range-partitioned
into slices of equal size, windows run within each slice, and only boundary values and subtotals are exchanged between
slices. These amount to a few rows per shuffle partition, so they are safe to broadcast.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from tillstar.functions import ColumnLike, as_column, alias_columns
from tillstar.operators.relational import join_lookup, union_all
from tillstar.scratch import materialize, materialize_and_measure

# A group with up to this many rows is never sliced.
SLICE_ROWS_SETTING = "spark.tillstar.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 100

SLICE_COLUMN = "_slice"
GLOBAL_KEY_COLUMN = "_whole_table"
FIRST_ROW, LAST_ROW = 0, 1


@dataclass(frozen=True)
class Ordered:
    """A DataFrame grouped by `keys` and ordered ascending by `order`, which must be unique within a group."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Ordered":
        """Materialize `df` and slice the large groups found by sampling. Sampling affects balance, not results."""
        if not keys:
            df = df.withColumn(GLOBAL_KEY_COLUMN, lit(True))
            keys = [GLOBAL_KEY_COLUMN]
        df, stats = materialize_and_measure(df, rows=count("*"))
        slice_size = _compute_slice_size(df.sparkSession, stats["rows"])
        if stats["rows"] <= slice_size:
            return cls(df, keys, order)

        fraction = min(1.0, SAMPLES_PER_SLICE / slice_size)
        group_sizes = (
            df.sample(fraction, seed=0)
            .groupBy(*keys)
            .agg((count("*") / fraction).alias("_rows"))
        )
        large_groups, stats = materialize_and_measure(
            group_sizes.where(col("_rows") > slice_size), rows=F.sum("_rows")
        )
        if not stats["rows"]:
            return cls(df, keys, order)

        # Safe to broadcast: each large group fills at least one slice, so there are no more keys than slices.
        large_keys = broadcast(large_groups)
        num_slices = math.ceil(stats["rows"] / slice_size)
        sliced = join_lookup(df, large_keys, keys, "left_semi").repartitionByRange(
            num_slices, *keys, *order
        )
        sliced = materialize(sliced.withColumn(SLICE_COLUMN, spark_partition_id()))
        return cls(
            union_all([sliced, join_lookup(df, large_keys, keys, "left_anti")]),
            keys,
            order,
        )

    def where(self, condition: Column) -> "Ordered":
        return replace(self, rows=self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> "Ordered":
        return replace(self, rows=self.rows.withColumn(name, value))

    def with_previous(self, name: str, value: ColumnLike) -> "Ordered":
        """Add a column with `value` from the previous row in the group (lag)."""
        return self._with_neighbour(name, as_column(value), lag, FIRST_ROW)

    def with_next(self, name: str, value: ColumnLike) -> "Ordered":
        """Add a column with `value` from the next row in the group (lead)."""
        return self._with_neighbour(name, as_column(value), lead, LAST_ROW)

    def with_running_sums(self, **amounts: ColumnLike) -> "Ordered":
        """Add `<name>`, the group's running sum including the current row, and `<name>_total`, the group total."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        sums |= {
            f"{name}_total": F.sum(amount).over(full_window)
            for name, amount in amounts.items()
        }
        if not self._is_sliced():
            return replace(self, rows=self.rows.withColumns(sums))

        all_slices = Window.partitionBy(*self.keys)
        preceding_slices = all_slices.orderBy(SLICE_COLUMN).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_columns = {}
        for name in amounts:
            carry_columns |= {
                f"_{name}_before": F.sum(name).over(preceding_slices),
                f"_{name}_all": F.sum(name).over(all_slices),
            }
            sums[name] += coalesce(f"_{name}_before", lit(0))
            sums[f"{name}_total"] = coalesce(f"_{name}_all", sums[f"{name}_total"])
        subtotals = [F.sum(amount).alias(name) for name, amount in amounts.items()]
        carry_df = (
            self._sliced_rows()
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*subtotals)
            .select(*self.keys, SLICE_COLUMN, *alias_columns(**carry_columns))
        )
        return replace(
            self, rows=self._with_carry(carry_df).withColumns(sums).drop(*carry_columns)
        )

    def _with_neighbour(
        self, name: str, value: Column, shift: Callable, boundary: int
    ) -> "Ordered":
        if not self._is_sliced():
            return self.with_column(name, shift(value).over(self._window()))

        # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
        wrapped = struct(value.alias("value"))
        entry = struct(*self.keys, *self.order, wrapped.alias("_boxed"))
        carry_df = (
            self._sliced_rows()
            .groupBy(SLICE_COLUMN)
            .agg(array(F.min(entry), F.max(entry)).alias("_ends"))
            .select(SLICE_COLUMN, posexplode("_ends").alias("_end", "_entry"))
            .select(SLICE_COLUMN, "_end", "_entry.*")
            .withColumn(
                "_carried",
                shift("_boxed").over(
                    Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN, "_end")
                ),
            )
            .where(col("_end") == boundary)
            .select(*self.keys, SLICE_COLUMN, "_carried")
        )
        adjacent_value = coalesce(shift(wrapped).over(self._window()), "_carried")[
            "value"
        ]
        return replace(
            self,
            rows=self._with_carry(carry_df)
            .withColumn(name, adjacent_value)
            .drop("_carried"),
        )

    def _is_sliced(self) -> bool:
        return SLICE_COLUMN in self.rows.columns

    def _sliced_rows(self) -> DataFrame:
        return self.rows.where(col(SLICE_COLUMN).isNotNull())

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            *self.keys, *([SLICE_COLUMN] if self._is_sliced() else [])
        ).orderBy(*self.order)

    def _with_carry(self, carry_df: DataFrame) -> DataFrame:
        return join_lookup(self.rows, broadcast(carry_df), [*self.keys, SLICE_COLUMN])


def _compute_slice_size(spark: SparkSession, row_count: int) -> float:
    """Return the rows per slice, scaled with table size so the shuffle partition count bounds the slice count."""
    max_slices = SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        row_count / max_slices,
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if `keys` is empty."""
    return (
        Ordered.of(df, keys, order)
        .with_running_sums(**{name: lit(1)})
        .rows.select(*df.columns, name)
    )


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return each group's distinct values with their positions in ascending order, for computing exact quantiles.

    A value, which may span several columns, occupies positions `first_position` to `last_position` among the group's
    `group_rows` rows.
    """
    counts = (
        Ordered.of(df.groupBy(*keys, *columns).count(), keys, columns)
        .with_running_sums(seen="count")
        .rows
    )
    positions = alias_columns(
        first_position=col("seen") - col("count") + 1,
        last_position="seen",
        group_rows="seen_total",
    )
    return counts.select(*keys, *columns, *positions)


def contains_position(position: Column) -> Column:
    """Return whether `position` falls within the range of a `compute_value_positions` row."""
    return position.between(col("first_position"), col("last_position"))
