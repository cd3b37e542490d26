"""Batch jobs and reports, organized by subject area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Each subject area also has a
`sql.py` with equivalent DuckDB SQL queries, which the tests use as the reference implementation.
"""
