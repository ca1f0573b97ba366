"""Readers for landed Parquet tables, xlsx workbooks and CSV exports."""

# By default, file streams skip files over a week older than the newest one seen (`maxFileAge`), which would drop
# files copied with their original modification time.
UNLIMITED_FILE_AGE = "36500d"
