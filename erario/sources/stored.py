"""Parquet tables with atomic commits.

Each write goes to a new folder. It becomes visible when a small commit file, which lists the table's
current data folders, is renamed into place:

    <table>/data/write=<random>/<partition>=<value>/*.parquet
    <table>/commits/<number>.json

Files are immutable, so a job can read the table it is writing to, and a failure at any point leaves the last
commit intact. Concurrent writers are not supported. A writer deletes its own folders once they have been
unreferenced for `KEPT_VERSIONS` commits; folders from earlier runs are only reported by `superseded_folders`.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.operators.joins import anti_join, force_shuffle_if_large
from erario.sources.folders import Folder, OwnedFolder
from erario.sources.turns import wait_for_preceding_steps

# Spark's folder name for a null or empty partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of table versions retained, which limits how far a reader may lag behind.
KEPT_VERSIONS = 12


class Partitioning(NamedTuple):
    """Partition spec for a table: either an existing column or a derived `value` expression.

    Use a calendar unit or another low-cardinality value, since affected partition values are collected to the driver.
    """

    name: str
    value: Column | None = None

    def column(self) -> Column:
        """Return the partition expression."""
        return F.col(self.name) if self.value is None else self.value


class Commit(NamedTuple):
    """A table snapshot and the ID of the last streaming batch it includes."""

    number: int
    schema: dict | None
    folders: list[str]
    batch_id: int | None


class StoredTable:
    """A versioned Parquet table at `path`. Before the first commit, reads fall back to `initial` if given."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning | None = None,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partitioning = partitioning
        self._initial = initial
        self._written: dict[str, OwnedFolder] = {}
        self._recent: deque[list[str]] = deque(maxlen=KEPT_VERSIONS)
        self._commits = Folder(spark, f"{path}/commits")
        self._last_seen = Commit(number=0, schema=None, folders=[], batch_id=None)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._head().number > 0

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is the last committed streaming batch, which must be skipped on replay."""
        return self._head().batch_id == batch_id

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. If `near` is given, partitions that none of its rows belong to may be pruned."""
        head = self._head()
        if head.number:
            return self._scan(
                head, head.folders if near is None else self._touched(head, near)
            )
        if self._initial is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._initial

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose string value satisfies `predicate`, plus the null partition."""
        head = self._head()
        values = {folder: _parse_partition_value(folder) for folder in head.folders}
        matching_folders = [
            folder
            for folder, value in values.items()
            if value == NULL_PARTITION or predicate(value)
        ]
        return self._scan(head, matching_folders)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._commit(self._head(), rows, kept=[])

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without rewriting existing files."""
        head = self._head()
        if not head.number and self._initial is not None:
            rows = self._initial.unionByName(rows)
        self._commit(head, rows, head.folders, batch_id)

    def append_missing(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table, making the write idempotent."""
        if self._has_content():
            rows = anti_join(rows, self.read(near=rows), keys, nulls_match=True)
        self.append(rows)

    def rewrite(
        self,
        near: DataFrame,
        func: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the partitions that the rows of `near` belong to by applying `func` to their contents.

        The first commit has to write every partition, so `func` must pass other rows through unchanged.
        """
        head = self._head()
        affected_folders = self._touched(head, near)
        existing_df = self._scan(head, affected_folders) if head.number else self.read()
        self._commit(
            head,
            func(existing_df),
            sorted(set(head.folders) - set(affected_folders)),
            batch_id,
        )

    def replace(
        self,
        removed: DataFrame,
        keys: Sequence[str],
        added: DataFrame,
        batch_id: int | None = None,
    ) -> None:
        """Delete the rows matching `removed` on partition and `keys`, and insert `added`, in a single commit.

        Key matching is null-safe. Partitions that only receive inserts are not rewritten.
        """
        if not self._has_content():
            self.append(added, batch_id)
            return

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            retained_df = anti_join(
                existing_df, force_shuffle_if_large(removed), keys, nulls_match=True
            )
            return retained_df.unionByName(added, allowMissingColumns=True)

        self.rewrite(removed, apply_changes, batch_id)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert `rows` on `keys`, which must determine the partition."""
        self.replace(rows, keys, rows, batch_id)

    def current_folders(self) -> list[str]:
        """Return the paths of the data folders in the current snapshot."""
        return [f"{self.path}/data/{folder}" for folder in self._head().folders]

    def superseded_folders(self) -> list[str]:
        """Return data folder paths outside the current snapshot, safe to expire once no job reads or writes them."""
        current = set(self.current_folders())
        superseded = []
        for write_folder in Folder(self.spark, f"{self.path}/data").names():
            path = f"{self.path}/data/{write_folder}"
            partitions = [
                f"{path}/{name}"
                for name in Folder(self.spark, path).names()
                if "=" in name
            ]
            superseded += [
                folder for folder in partitions or [path] if folder not in current
            ]
        return superseded

    def _has_content(self) -> bool:
        return self._initial is not None or self.exists()

    def _head(self) -> Commit:
        # List commits only when none is cached; a stream produces too many to list on every batch.
        cached_version = self._last_seen.number
        version = cached_version or max(
            (int(name.partition(".")[0]) for name in self._commits.names()), default=0
        )
        while self._commits.contains(_commit_file_name(version + 1)):
            version += 1
        if version > cached_version:
            self._last_seen = Commit(
                **json.loads(self._commits.read_text(_commit_file_name(version)))
            )
        return self._last_seen

    def _touched(self, head: Commit, rows: DataFrame) -> list[str]:
        if self._partitioning is None or not head.folders:
            return head.folders
        partition_rows = (
            rows.select(self._partitioning.column().cast("string")).distinct().collect()
        )
        partition_values = {value or NULL_PARTITION for (value,) in partition_rows}
        return [
            folder
            for folder in head.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _scan(self, head: Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(head.schema)
        if not folders:
            # The always-false filter lets the optimizer detect an empty relation and eliminate joins against it.
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).select(*schema.names)

    def _commit(
        self,
        head: Commit,
        rows: DataFrame,
        kept: list[str],
        batch_id: int | None = None,
    ) -> None:
        # Schema evolution: columns may be added or omitted (read as null where missing), but types cannot change.
        old_schema = StructType.fromJson(head.schema) if kept else StructType()
        dtypes = dict(rows.dtypes)
        if any(
            dtypes[field.name] != field.dataType.simpleString()
            for field in old_schema
            if field.name in dtypes
        ):
            raise ValueError(
                f"{self.path} holds {old_schema.simpleString()}, not {rows.schema.simpleString()}"
            )
        schema = StructType(
            [
                *old_schema,
                *(field for field in rows.schema if field.name not in old_schema.names),
            ]
        )
        batch_id = head.batch_id if batch_id is None else batch_id
        commit = Commit(
            head.number + 1, schema.jsonValue(), kept + self._write(rows), batch_id
        )
        wait_for_preceding_steps()
        self._commits.publish(
            _commit_file_name(commit.number), json.dumps(commit._asdict()).encode()
        )
        self._recent.append(commit.folders)
        for folder in set(self._written).difference(*self._recent):
            write_folder = self._written.pop(folder)
            write_folder.remove(
                folder.partition("/")[2]
                if write_folder in self._written.values()
                else None
            )

    def _write(self, rows: DataFrame) -> list[str]:
        write_folder = OwnedFolder(self.spark, f"{self.path}/data", "write=w")
        if self._partitioning is None:
            rows.write.mode("append").parquet(write_folder.path)
            folders = [write_folder.name]
        else:
            # Without rebalancing, every task would write a small file to every partition.
            partition_col = self._partitioning.name
            rebalanced_df = rows.withColumn(
                partition_col, self._partitioning.column()
            ).hint("rebalance", partition_col)
            rebalanced_df.write.mode("append").partitionBy(partition_col).parquet(
                write_folder.path
            )
            folders = [
                f"{write_folder.name}/{partition}" for partition in write_folder.names()
            ]
        self._written.update(dict.fromkeys(folders, write_folder))
        return folders


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _commit_file_name(number: int) -> str:
    return f"{number:010d}.json"
