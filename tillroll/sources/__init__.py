"""Table sources and sinks: Parquet folders, catalog databases and JDBC databases."""
