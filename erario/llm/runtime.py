"""Helpers for running Python functions on executors and materializing intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erario.sources.folders import TemporaryFolder
from erario.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)

Batches = Iterator[pa.RecordBatch]

_MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A query's shuffle files are unused once its result is materialized, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_LIBRARY_ARCHIVE_NAME = "erario-tasks.zip"
_shipped_application_ids: set[str] = set()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow`, first shipping this library in case it is not installed on the executors."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but for two DataFrames cogrouped by `key`. Each cogroup must fit in memory."""
    _ship_library(left.sparkSession)
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(function, schema)


def store(df: DataFrame, into: TemporaryFolder | None = None) -> DataFrame:
    """Materialize `df` to the cluster's shared storage and read it back, using settings that minimize disk usage."""
    with _with_materialize_conf(df.sparkSession):
        return materialize(df, into=into)


def materialize_bucketed(
    df: DataFrame, key: str, num_groups: int, into: TemporaryFolder
) -> DataFrame:
    """Like `store`, but bucketed by `key` so that later queries can form the `num_groups` groups without a shuffle.

    Each task writes one file per bucket it has rows for, so the rows of a group should already be colocated.
    """
    spark = df.sparkSession
    table_name = f"erario_scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        max(num_groups, 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    try:
        with _with_materialize_conf(spark):
            df.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, format="parquet", path=into.path
            )
        return spark.table(table_name)
    finally:
        # Bucketing requires a table. The table is external, so its files and the DataFrame stay valid after the drop.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its intermediate results."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return store(step(df, *args, **kwargs), result_folder)

    return wrapper


@contextmanager
def _with_materialize_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _ship_library(spark: SparkSession) -> None:
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive that `--py-files` has already distributed.
    if sc.applicationId in _shipped_application_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    folder.publish(_LIBRARY_ARCHIVE_NAME, zip_buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{_LIBRARY_ARCHIVE_NAME}")
    _shipped_application_ids.add(sc.applicationId)
