"""Small-file operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at `location`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of `path`."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def any_data_file(self, path: str) -> str | None:
        """Return the name of any file at or under `path`, skipping marker and checksum files."""
        statuses = self._system.listFiles(self._path(path), True)
        while statuses.hasNext():
            if not (name := statuses.next().getPath().getName()).startswith((".", "_")):
                return name
        return None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use this on directories the caller created."""
        self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically via a rename, failing if an existing file is detected."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary directory path under `parent` and delete it on exit."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
