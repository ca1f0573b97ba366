"""Reader for Sales sheets exported as CSV by shop tills.

Spark's CSV reader repairs stray quotes and rounds malformed numbers. That is unsafe for monetary values, so lines are
validated against a strict format instead, and invalid lines are retained with an error code.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

from tillstar.functions import alias_columns
from tillstar.functions.parsing import full_match_or_null, parse_text_timestamp
from tillstar.functions.rules import first_match
from tillstar.operators.ordering import with_row_number
from tillstar.schemas import SALES

HEADER = ",".join(column.header for column in SALES.columns)

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
INTEGER_PATTERN = r"-?[0-9]{1,18}"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"

# Error code for each field that fails to parse as its type, in validation order.
FIELD_ERROR_CODES = {
    "sale_ts": "bad_date",
    "qty": "bad_qty",
    "amount": "bad_amount",
    "customer_id": "bad_customer_id",
}


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as (`line_id`, `file_name`, `line`), numbered in file and line order."""
    order_columns = alias_columns(
        path="_metadata.file_path",
        block="_metadata.file_block_start",
        position=monotonically_increasing_id(),
    )
    lines_df = spark.read.text(input_dir).select(
        *alias_columns(file_name="_metadata.file_name", line="value"), *order_columns
    )
    return with_row_number(lines_df, "line_id", ["path", "block", "position"]).select(
        "line_id", "file_name", "line"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines into typed Sales columns, dropping headers and empty lines.

    Invalid lines get an error code in `problem` and null in every Sales column.
    """
    line, error = col("line"), col("problem")
    record = full_match_or_null(
        line, f"(?:{FIELD_PATTERN},){{{len(SALES.columns) - 1}}}{FIELD_PATTERN}"
    )
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    text = {name: col(f"{name}_text") for name in SALES.names}
    error_rules = [
        (text[name].isNotNull() & col(name).isNull(), code)
        for name, code in FIELD_ERROR_CODES.items()
    ]
    return (
        lines_df.where((line != "") & (line != HEADER))
        .withColumn("fields", fields)
        .withColumns(
            {
                f"{name}_text": _unquote(col("fields")[index])
                for index, name in enumerate(SALES.names)
            }
        )
        .withColumns(
            {
                column.name: _cast_field(text[column.name], column.type)
                for column in SALES.columns
            }
        )
        .withColumn(
            "problem",
            first_match([(col("fields").isNull(), "malformed"), *error_rules]),
        )
        .select(
            *lines_df.columns,
            error,
            *(when(error.isNull(), col(name)).alias(name) for name in SALES.names),
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(text: Column, dtype: DataType) -> Column:
    match dtype:
        case TimestampNTZType():
            return parse_text_timestamp(text)
        case IntegralType():
            return full_match_or_null(text, INTEGER_PATTERN).cast(dtype)
        case DecimalType():
            return full_match_or_null(text, AMOUNT_PATTERN).cast(dtype)
        case _:
            return text
