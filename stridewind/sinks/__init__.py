"""Output sinks for Parquet tables, search indexes and a document store."""
