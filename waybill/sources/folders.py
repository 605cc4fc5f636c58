"""File operations that the DataFrame API lacks, built on the Hadoop FileSystem API for portability."""

from __future__ import annotations

from fnmatch import fnmatchcase
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(self / name))

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob, in name order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def hidden_files(self) -> list[str]:
        """Return the URIs of files whose names start with ``_`` or ``.``. The folder's path may be a glob."""
        parent, _, pattern = self.path.rpartition("/")
        statuses = list(self._matches("[_.]*"))
        if pattern.startswith(tuple("*?[_.")):
            siblings = (
                self._fs.globStatus(self._hadoop_path(f"{parent or '.'}/[_.]*")) or []
            )
            statuses += [
                status
                for status in siblings
                if fnmatchcase(status.getPath().getName(), pattern)
            ]
        return [
            status.getPath().toUri().toString()
            for status in statuses
            if status.isFile()
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(self / f"{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if name in self or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self / name)


class TemporaryFolder(Folder):
    """A new folder under ``parent`` that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/waybill-{uuid4().hex}")
        self._own_path = self._hadoop_path(self.path)
        self._fs.mkdirs(self._own_path)
        self._fs.deleteOnExit(self._own_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._own_path)
        self._fs.delete(self._own_path, True)
