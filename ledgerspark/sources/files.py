"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, so that it resolves the same way anywhere."""
        return self._files.makeQualified(self._at("")).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the directory itself) exists."""
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of the named file or directory, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._at(name)).getLength()
            if self.has(name)
            else 0
        )

    def size_and_files(self, name: str) -> tuple[int, int]:
        """Return the size in bytes and the file count of the named directory."""
        summary = self._files.getContentSummary(self._at(name))
        return summary.getLength(), summary.getFileCount()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        ]

    def make(self, name: str) -> None:
        """Create the named directory if it does not exist."""
        self._files.mkdirs(self._at(name))
