"""Output sinks: Parquet tables and CSV exports."""
