"""Sources and sinks: tables, the landing zone, the ingest log and CSV files."""
