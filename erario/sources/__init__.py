"""Readers and writers for Parquet extracts, stored tables, remote databases and intermediate results."""
