"""Strict parsing of spreadsheet cells and text fields into typed values. Invalid input becomes null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, make_dt_interval, when
from pyspark.sql.types import DataType

from tillstar.functions.dates import midnight

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"

# Excel serial dates count days from this epoch and include the nonexistent 29 February 1900 as day 60.
SERIAL_EPOCH = date(1899, 12, 31)
EXCEL_LEAP_BUG_SERIAL = 60
MAX_SERIAL_DAY = 2_958_465
SECONDS_PER_DAY = 86_400


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return `text` if it fully matches `pattern`, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_text_timestamp(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss` string into a timestamp."""
    return full_match_or_null(text, DATE_PATTERN).try_cast("timestamp_ntz")


def parse_serial_timestamp(serial: Column) -> Column:
    """Convert an Excel serial date (1900 date system) to a timestamp, rounded to the nearest second."""
    seconds = F.round(when(serial >= 0, serial) * SECONDS_PER_DAY).try_cast("bigint")
    day = floor(seconds / SECONDS_PER_DAY)
    elapsed = make_dt_interval(
        (day - (day > EXCEL_LEAP_BUG_SERIAL).cast("int")).cast("int"),
        secs=seconds % SECONDS_PER_DAY,
    )
    return when(
        (day <= MAX_SERIAL_DAY) & (day != EXCEL_LEAP_BUG_SERIAL),
        midnight(SERIAL_EPOCH) + elapsed,
    )


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer-valued string, such as `7`, `7.0` or `7E+2`, as `data_type`."""
    number = text.try_cast("decimal(38,18)")
    return when(number == floor(number), number.try_cast(data_type))
