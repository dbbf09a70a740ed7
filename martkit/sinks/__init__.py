"""Output sinks: JDBC and Parquet table stores, CSV folders, and keyed tables with upsert support."""
