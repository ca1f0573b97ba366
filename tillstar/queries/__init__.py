"""Predefined queries over a folder of landed exports. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write tables do so in a new folder under `spark.checkpoint.dir` and return the data read back from it; use
`tillstar.plans` and `tillstar.streaming` to choose the target. Where a query can be expressed in SQL, the adjacent
`<QUERY>_SQL` constant holds the DuckDB equivalent, and the tests compare the two results.
"""

from datetime import date

# The reporting date for queries that include the weekly exports.
EXPORTS_REPORTING_DATE = date(2024, 2, 26)
