"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper whose methods take paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names_in(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self._system.exists(self._path(subdir)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(subdir))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def remove(self, subdir: str) -> None:
        """Recursively delete a subdirectory. Use only on one that the caller has just created."""
        self._system.delete(self._path(subdir), True)

    def read(self, path: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._system.exists(self._path(path)) and self._system.rename(
            temp_path, self._path(path)
        )

    def _path(self, path: str) -> Any:
        return self._hadoop_path(f"{self._root}/{path}")
