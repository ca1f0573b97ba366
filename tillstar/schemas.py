"""Schemas for the Sales and Product sheets."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has an unexpected type."""


class SheetColumn(NamedTuple):
    header: str
    name: str
    type: DataType
    required: bool = True


@dataclass(frozen=True)
class Sheet:
    """A sheet's title and columns. The landed table also has a unique `row_id` that preserves the sheet's row order."""

    title: str
    columns: tuple[SheetColumn, ...]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    def extended(self, *columns: SheetColumn) -> "Sheet":
        """Return a copy of this sheet definition with additional columns."""
        return Sheet(self.title, (*self.columns, *columns))

    def schema(self, *leading_fields: StructField) -> StructType:
        return StructType(
            [
                *leading_fields,
                *(StructField(column.name, column.type) for column in self.columns),
            ]
        )

    def check(self, df: DataFrame) -> None:
        """Raise `SchemaError` unless `df` matches this sheet's landed schema. Extra columns are allowed."""
        actual = {field.name: field.dataType for field in df.schema}
        expected = {ROW_ID.name: ROW_ID.dataType}
        expected |= {
            column.name: column.type
            for column in self.columns
            if column.required or column.name in actual
        }
        mismatches = [
            f"{name} {dtype.simpleString()}"
            for name, dtype in expected.items()
            if actual.get(name) != dtype
        ]
        if mismatches:
            raise SchemaError(
                f"the {self.title} sheet needs {', '.join(mismatches)}; it has {df.schema.simpleString()}"
            )


ROW_ID = StructField("row_id", LongType())
EXPORT_DATE = StructField("export_date", DateType())

SALES = Sheet(
    "Sales",
    (
        SheetColumn("Order ID", "order_id", StringType()),
        SheetColumn("Date", "sale_ts", TimestampNTZType()),
        SheetColumn("Status", "status", StringType(), required=False),
        SheetColumn("SKU", "sku", StringType()),
        SheetColumn("Qty", "qty", LongType()),
        SheetColumn("currency", "currency", StringType()),
        SheetColumn("Amount", "amount", DecimalType(18, 2)),
        SheetColumn("Customer ID", "customer_id", LongType()),
        SheetColumn("Type", "customer_type", StringType()),
        SheetColumn("Address", "address", StringType()),
    ),
)

PRODUCT = Sheet(
    "Product",
    (
        SheetColumn("SKU Code", "sku_code", StringType()),
        SheetColumn("Design No.", "design_no", StringType()),
        SheetColumn("Category", "category", StringType()),
        SheetColumn("Color", "color", StringType()),
        SheetColumn("Size", "size", StringType()),
        SheetColumn("Stock", "stock", IntegerType(), required=False),
    ),
)
