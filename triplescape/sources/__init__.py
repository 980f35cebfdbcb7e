"""Data sources and sinks: triple files, Parquet tables, output folders and databases."""
