"""Data sinks: Parquet directories and catalog tables."""
