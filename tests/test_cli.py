from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from erario import cli
from erario.catalog import discover_jobs
from tests.support.compare import collect_sorted

JOBS = discover_jobs()


def parse_job_arguments(command_line):
    options = cli.build_parser(JOBS).parse_args(command_line.split())
    return cli.build_job_kwargs(JOBS[options.job], vars(options))


def test_run_time_defaults_to_now():
    assert (
        datetime.now()
        <= parse_job_arguments("load_filing_headers in")["run_time"]
        <= datetime.now()
    )


def test_help_lists_every_job():
    help_text = cli.build_parser(JOBS).format_help()
    assert all(name in help_text for name in JOBS)


def test_writes_output_and_fails_if_path_exists(spark, extract, tmp_path):
    command = [
        "withholding_taxpayers",
        extract(withholdings=[{"cuit_a": 7}, {}]),
        "--output",
        f"{tmp_path}/result",
    ]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/result")) == [(None,), (7,)]
