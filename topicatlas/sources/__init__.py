"""Sources and sinks: raw CSV exports in, Parquet and JSON records out."""
