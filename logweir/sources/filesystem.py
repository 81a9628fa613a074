"""Small-file operations on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A ``pathlib``-style path backed by the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves the same way in every Spark component."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the names of the directory's entries."""
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_json(self, default: Any = None) -> Any:
        """Return the value written by `write_json`, or `default` if the file is missing or truncated."""
        text = self.read_text() if self.exists() else ""
        return json.loads(text) if text.endswith("\n") else default

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value) + "\n")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(StoragePath):
    """A directory created by the current run. This is the only kind of path that the library can delete."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if self.exists():
            raise FileExistsError(location)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def change_suffix(self, old_suffix: str, new_suffix: str) -> None:
        """Rename Spark's output files in this directory so that their extension matches their actual format."""
        for name in self.names():
            source = self / name
            target = self / (name.removesuffix(old_suffix) + new_suffix)
            if name.endswith(old_suffix) and not self._system.rename(
                source._path, target._path
            ):
                raise OSError(f"cannot rename {source}")
