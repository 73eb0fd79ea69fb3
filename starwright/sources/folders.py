"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file with the same guarantees as `add_bytes`."""
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raises if the file already exists."""
        temp_path = self._hadoop_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._adopt(temp_path, name)

    def take_from(self, source: Folder, name: str) -> None:
        """Move a fully written file here from the same file system. Raises if the target exists."""
        self._adopt(self._hadoop_path(source._path, name), name)

    def _adopt(self, source_path: object, name: str) -> None:
        if self.holds(name) or not self._files.rename(
            source_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(
                f"Another writer has added {self._path.toString()}/{name}"
            )
