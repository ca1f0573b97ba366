"""Writers for Parquet tables and SQL warehouses."""
