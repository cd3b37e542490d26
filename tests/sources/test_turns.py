import time
from functools import partial
from pathlib import Path

import pytest

from erario.sources.scratch import create_scratch_folder, scratch_scope
from erario.sources.stored import StoredTable
from erario.sources.turns import commit_in_order


@pytest.fixture
def tables(spark, store_dir):
    return [StoredTable(spark, f"{store_dir}/{name}") for name in ("first", "second")]


def wait_until_written(table):
    deadline = time.monotonic() + 60
    while not any(Path(table.path).glob("data/*/_SUCCESS")):
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_steps_write_concurrently_but_commit_in_order(spark, tables):
    first, second = tables

    def slow_step():
        wait_until_written(second)
        first.overwrite(spark.range(1))
        assert not StoredTable(spark, second.path).exists()

    commit_in_order(spark, slow_step, partial(second.overwrite, spark.range(2)))
    assert [table.read().count() for table in tables] == [1, 2]


def test_failed_step_preserves_earlier_commits_and_aborts_later_commits(spark, tables):
    first, second = tables

    def failing_step():
        wait_until_written(second)
        raise OSError("disk full")

    df = spark.range(1)
    with pytest.raises(OSError, match="disk full"):
        commit_in_order(
            spark,
            partial(first.overwrite, df),
            failing_step,
            partial(second.overwrite, df),
        )
    assert [table.exists() for table in tables] == [True, False]


def test_steps_inherit_scheduler_pool_and_scratch_scope_from_caller(spark):
    context, captured = spark.sparkContext, []

    def step():
        folder = create_scratch_folder(spark)
        folder.publish("note", b"")
        captured.extend([context.getLocalProperty("spark.scheduler.pool"), folder])

    context.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        with scratch_scope():
            commit_in_order(spark, step)
            pool, folder = captured
            assert (pool, folder.names()) == ("loads", ["note"])
    finally:
        context.setLocalProperty("spark.scheduler.pool", None)
    assert folder.names() == []
