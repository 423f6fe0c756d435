"""Access to marker files and small metadata files through the Hadoop FileSystem API."""

import json
from typing import Any, Self

from pyspark.sql import SparkSession


class SharedPath:
    """A path on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file_within(self, size: int) -> bool:
        """Return whether this path is a file of at most ``size`` bytes."""
        status = self._system.getFileStatus(self._path)
        return status.isFile() and status.getLen() <= size

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        statuses = self._system.globStatus(self._path) or []
        return [status.getPath().toString() for status in statuses]

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def set_modified(self, mtime_ms: int) -> None:
        """Set the file's modification time in epoch milliseconds."""
        self._system.setTimes(self._path, mtime_ms, -1)

    def rename(self, target: Self) -> None:
        """Move the file or directory to ``target``, which must not already exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self._path} to {target._path}")

    def remove(self) -> None:
        """Recursively delete the file or directory if it exists."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Return the contents of a small file as text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse a small JSON file. Return None if missing or malformed, e.g. partially written."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_text(self, text: str) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
