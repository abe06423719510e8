"""Sources and sinks: Parquet tables, landed JSON-lines logs, JDBC, partitioned outputs."""
