"""Helpers for comparing job output with reference SQL or hand-calculated expected rows."""

import importlib
import importlib.util
from collections import Counter

import duckdb
import pytest

from erario.schemas import TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir):
    """Open a DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def get_reference_sql(job):
    """Return the job's reference query from its sibling `sql` module, or None if there is none."""
    module_name = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def collect_sorted(df, *columns):
    """Collect rows as a sorted list of tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets. Floats use a relative tolerance; other values must match exactly."""
    actual, expected = sort_rows(actual), sort_rows(expected)
    if len(actual) == len(expected) and any(
        isinstance(value, float) for row in expected for value in row
    ):
        for actual_row, expected_row in zip(actual, expected):
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    elif actual != expected:
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        pytest.fail(
            f"{extra.total()} extra: {list(extra)[:3]}\n{missing.total()} missing: {list(missing)[:3]}"
        )


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match the result of running the SQL on the extract."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in expected.types)
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())
