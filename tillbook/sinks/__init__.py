"""Output sinks: Parquet table stores, and user-facing CSV files and workbooks."""
