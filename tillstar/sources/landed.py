"""Readers for the landing directory, which holds one Parquet file or directory per table, named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.schemas import EXPORT_DATE, PRODUCT, ROW_ID, SALES
from tillstar.sources import UNLIMITED_FILE_AGE

SCHEMAS: dict[str, StructType | str] = {
    "sales_raw": SALES.schema(ROW_ID),
    "product_raw": PRODUCT.schema(ROW_ID),
    "sales_updates": SALES.schema(ROW_ID, EXPORT_DATE),
    "product_updates": PRODUCT.schema(ROW_ID, EXPORT_DATE),
    "workbooks": "workbook_id bigint, file_name string, content binary",
    "csv_lines": "line_id bigint, file_name string, line string",
}


@dataclass(frozen=True)
class Landed:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, for jobs that validate it and pass extra columns through."""
        return self.spark.read.parquet(f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        # A streaming source cannot point at a single file, but a glob pattern matches both files and directories.
        pattern = f"{self.data_dir}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(pattern)

    @property
    def sales(self) -> DataFrame:
        """The Sales sheet: one row per exported order line."""
        return self.table("sales_raw")

    @property
    def products(self) -> DataFrame:
        """The Product sheet: one row per listed variant."""
        return self.table("product_raw")

    @property
    def sales_updates(self) -> DataFrame:
        """The weekly sales exports received after the initial Sales sheet. Rows are delivered at least once."""
        return self.table("sales_updates")

    @property
    def product_updates(self) -> DataFrame:
        """The weekly catalogue changes and stock counts."""
        return self.table("product_updates")
