"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    extract,
    floor,
    lit,
    make_date,
    make_dt_interval,
    month,
    to_date,
    year,
)

from tillstar.functions import ColumnLike, as_column

# Default as-of date for recency and stock movement, which are measured up to the start of this day.
REPORTING_DATE = date(2024, 1, 1)


def midnight(day: date | Column) -> Column:
    return lit(day).cast("timestamp_ntz")


def days_elapsed(timestamp: ColumnLike, as_of: date | Column) -> Column:
    """Return days from `timestamp` to the start of `as_of`, floored: noon the day before is 0, noon that day is -1."""
    day = to_date(timestamp)
    return datediff(lit(as_of), day) - (as_column(timestamp) > midnight(day)).cast(
        "int"
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def truncate_to_seconds(timestamp: ColumnLike) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return as_column(timestamp) - make_dt_interval(
        secs=extract(lit("SECOND"), timestamp) % 1
    )


def month_key(timestamp: ColumnLike) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_number(timestamp: ColumnLike) -> Column:
    """Return the number of months since January of year 0, so that differences are in calendar months."""
    return year(timestamp) * 12 + month(timestamp) - 1


def date_to_month_number(day: date) -> int:
    return day.year * 12 + day.month - 1


def month_start(month_index: ColumnLike) -> Column:
    """Convert a `month_number` to the first day of that month."""
    month_index = as_column(month_index)
    return make_date(floor(month_index / 12), month_index % 12 + 1, lit(1))


def month_keys(start_month: str, end_month: str) -> list[str]:
    """Return every `yyyy-MM` key from `start_month` to `end_month`, inclusive."""
    start, end = (
        date_to_month_number(date.fromisoformat(f"{key}-01"))
        for key in (start_month, end_month)
    )
    return [
        f"{month_index // 12:04d}-{month_index % 12 + 1:02d}"
        for month_index in range(start, end + 1)
    ]
