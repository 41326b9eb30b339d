"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

from milepost.errors import StorageError


class FileSystem:
    """A wrapper around the Hadoop file system for a location. It never deletes or overwrites."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._hadoop.isDirectory(self._path(path))

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all files under directories matching a glob pattern."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return sum(
            self._hadoop.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def files(self, pattern: str) -> Iterator[dict]:
        """Recursively yield the ``uri``, ``size`` and ``changed_ms`` of files at or under a glob."""
        pending = list(self._hadoop.globStatus(self._path(pattern)) or [])
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._hadoop.listStatus(status.getPath())
            else:
                uri = status.getPath().toUri().toString()
                size = status.getLen()
                yield {
                    "uri": uri,
                    "size": size,
                    "changed_ms": status.getModificationTime(),
                }

    def names(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(folder, pattern)]

    def partition_columns(self, folder: str) -> Iterator[str]:
        """Yield partition columns from a table's ``column=value`` directories, outermost first."""
        while name := self.last_name(folder, "*=*"):
            yield name.partition("=")[0]
            folder = f"{folder}/{name}"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark resolves it, with its scheme and any host."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last entry of ``names``, if any, without fetching the others from the JVM."""
        statuses = self._glob(folder, pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise StorageError(
                f"could not create {path}; is another job writing there?"
            )

    def _glob(self, folder: str, pattern: str):
        escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
        return self._hadoop.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []
