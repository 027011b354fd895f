"""Sources and sinks: raw Parquet tables, raw text files, written tables."""
