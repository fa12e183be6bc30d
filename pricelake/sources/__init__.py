"""Data sources and sinks: the paginated API, Parquet tables, record files and databases."""
