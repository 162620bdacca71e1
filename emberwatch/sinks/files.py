"""Basic file operations for tables, on any file system configured in Spark."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class SharedFiles:
    """Small-file operations on the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def mounted(self, path: str) -> str | None:
        """Return the local OS path for ``path``, or None if it is not on a locally mounted file system."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read(self, path: str) -> str:
        """Read a file as text."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_whole(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"another job has just written {path}")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{source} could not be moved to {target}")
