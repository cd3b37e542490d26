"""Folder operations on any Hadoop-compatible file system configured in Spark."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def contains(self, name: str) -> bool:
        """Return whether the entry `name` exists in the folder."""
        return self._file_system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._file_system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(self._location, name)


class OwnedFolder(Folder):
    """A randomly named folder created by this instance, which is the only one allowed to delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._file_system.mkdirs(self._location)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the entry `name`, or the whole folder if no name is given."""
        self._file_system.delete(self._child(name) if name else self._location, True)


class TemporaryFolder(OwnedFolder):
    """A temporary folder that is deleted on request or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch-")
        self._file_system.deleteOnExit(self._location)

    def remove(self, name: str | None = None) -> None:
        super().remove(name)
        if not name:
            self._file_system.cancelDeleteOnExit(self._location)
