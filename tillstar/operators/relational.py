"""Skew-tolerant joins, per-key row selection and related DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, min_by, struct
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.functions import ColumnLike


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null strings with ''. Nulls in numeric and timestamp columns are preserved."""
    return df.fillna("")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup table with one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions across tasks. Skew
    handling only applies to a join directly above two shuffles whose partitioning is not reused, which is not the
    case when the lookup table was just aggregated by the same key. Null-safe equality is planned on derived keys, so
    the join always gets its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def get_first_row_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the row with the lowest `row_id` per key, using map-side aggregation."""
    first_row = min_by(struct(*columns), "row_id")
    return df.groupBy(key).agg(first_row.alias("first")).select(key, "first.*")


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a scalar subquery, usable in any DataFrame."""
    return df.agg(aggregate).scalar()


def stack_columns(
    name_column: str, value_column: str, columns: dict[str, ColumnLike]
) -> Column:
    """Return a generator column that unpivots `columns` into one (name, value) row each."""
    entries = create_map(
        *(part for label, column in columns.items() for part in (lit(label), column))
    )
    return explode(entries).alias(name_column, value_column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that Spark knows its size and needs no Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
