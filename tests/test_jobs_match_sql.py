"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from erario.catalog import discover_jobs
from erario.operators.ordered import MIN_SLICE_ROWS_CONF_KEY
from tests.support.compare import assert_matches_sql, get_reference_sql

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if get_reference_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_extract(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), get_reference_sql(job), sample_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, settings, awkward_dir, job):
    """Run with groups split into very small slices and a session time zone that observes daylight saving time."""
    settings(
        {MIN_SLICE_ROWS_CONF_KEY: "5", "spark.sql.session.timeZone": "America/Santiago"}
    )
    assert_matches_sql(job(spark, awkward_dir), get_reference_sql(job), awkward_dir)
