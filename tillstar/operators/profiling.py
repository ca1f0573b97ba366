"""Column-level data profiling for raw sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, when

from tillstar.functions import alias_columns, quoted
from tillstar.functions.text import strip
from tillstar.functions.totals import total
from tillstar.operators.relational import create_literal_table, stack_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count, padded count and max length for strings."""
    cells = df.select(
        stack_columns(
            "column_name",
            "value",
            {name: quoted(name).cast("string") for name in df.columns},
        )
    )
    # Add a zero-count null per column so that every column is profiled even when the table is empty.
    placeholders = create_literal_table(
        df.sparkSession,
        [(name, None, 0) for name in df.columns],
        "column_name string, value string, count bigint",
    )
    value, count = col("value"), col("count")
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        cells.groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .withColumn("stripped", strip(value))
        .groupBy("column_name")
        .agg(
            *alias_columns(
                row_count=total(count),
                null_count=total(when(value.isNull(), count)),
                distinct_count=F.count(value),
                blank_count=when(is_string, total(when(col("stripped") == "", count))),
                padded_count=when(
                    is_string, total(when(~col("stripped").isin("", value), count))
                ),
                max_length=when(is_string, coalesce(F.max(length(value)), lit(0))),
            )
        )
    )
