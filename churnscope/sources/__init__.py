"""Sources and sinks: Parquet and CSV tables, CSV export lines, typed layer tables."""
