"""Sources and sinks: Parquet tables, CSV directories, uploaded files and message topics."""
