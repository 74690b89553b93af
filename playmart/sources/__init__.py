"""Data sources and sinks: raw JSON, Parquet datasets and catalog tables."""
