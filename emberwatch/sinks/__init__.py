"""Output sinks: Parquet tables and search indexes."""
