"""Sources and sinks: Parquet tables, header CSV, JDBC and the landed place feed."""
