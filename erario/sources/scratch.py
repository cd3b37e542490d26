"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from erario.sources.folders import TemporaryFolder

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="erario-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` exits, or else on application exit."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove)
    return folder


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    into: TemporaryFolder | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read them back, using the `spark` session if given.

    This computes the rows once, truncates the lineage, gives the planner accurate size statistics and enables
    column pruning. `into` must be an empty folder and defaults to a new one from `create_scratch_folder`.
    """
    spark = spark or rows.sparkSession
    folder = into or create_scratch_folder(spark)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized inside a `with` block or decorated function when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield
