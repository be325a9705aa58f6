"""Table storage: Parquet folders, keyed tables and their catalog entries."""
