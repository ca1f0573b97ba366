"""Column expressions. All use only built-in Spark functions and run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or spaces (as in spreadsheet headers)."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(**columns: ColumnLike) -> list[Column]:
    return [as_column(column).alias(name) for name, column in columns.items()]
