"""Helpers for small files and directories on any file system Spark can access."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the session's Hadoop file systems. `path / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def __str__(self) -> str:
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            entry.getPath().toString()
            for entry in self._file_system.globStatus(self._path) or []
        ]

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_file = self / f"../.draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")


class OwnedDirectory:
    """A uniquely named directory that this instance creates and that only this instance may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._made = HadoopPath(spark, self.path)
        self._made._file_system.mkdirs(self._made._path)

    def remove(self, keep: Iterable[str] = ()) -> None:
        """Delete the directory, except for any top-level entries that are or contain a path in `keep`."""
        path_prefix = f"{self.path}/"
        retained_names = {
            path.removeprefix(path_prefix).partition("/")[0]
            for path in keep
            if path.startswith(path_prefix)
        }
        entries = (
            [
                self._made / name
                for name in self._made.names()
                if name not in retained_names
            ]
            if retained_names
            else [self._made]
        )
        for entry in entries:
            entry._file_system.delete(entry._path, True)
