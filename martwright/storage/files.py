"""File operations missing from the DataFrame API, for any file system Spark can write to."""

from __future__ import annotations

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that is resolved through Hadoop, like the paths of DataFrame readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a file containing `text`. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._text)

    def make_child(self, prefix: str) -> OwnedDirectory:
        """Create a uniquely named subdirectory."""
        child = OwnedDirectory(self._spark, f"{self._text}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(child._path)
        return child


class OwnedDirectory(HadoopPath):
    """A directory created by this run. A run may only delete directories it created."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the Spark application exits."""
        self._system.deleteOnExit(self._path)
