"""Sources and sinks: Parquet and CSV exports in, CSV, JSON lines and JDBC tables out."""
