"""Data sources and sinks: landing-zone Parquet, CSV files, stored tables, databases and scratch storage."""
