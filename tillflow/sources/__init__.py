"""Data sources and sinks: Parquet tables, HTTP feeds and JDBC databases."""
