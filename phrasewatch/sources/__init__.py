"""Data sources and sinks: Parquet tables, log files, topics and databases."""
