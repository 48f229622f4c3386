"""Sources and sinks: Parquet tables, the quality store, CSV files and landed lines."""
