"""Sources and sinks: parquet tables, CSV files, JDBC databases and landed transaction files."""
