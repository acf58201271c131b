"""Directory operations via the Hadoop FileSystem API, supporting any path Spark can write to."""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which identifies the same directory on every node."""
        return self._fs.makeQualified(self._location).toUri().toString()

    @property
    def resolved_uri(self) -> str:
        """The URI with mount points resolved to the underlying file system."""
        if not self.exists():
            return self.uri
        return self._fs.resolvePath(self._location).toUri().toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists, without listing the directory."""
        return self._fs.exists(self._entry(name))

    def make(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._location):
            raise OSError(f"Cannot create {self.path}")
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, which must not already exist."""
        temp_name = f".{uuid.uuid4().hex}.partial"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, target_name: str) -> None:
        """Move an entry within the same file system, raising if the destination exists."""
        destination = target._entry(target_name)
        if self._fs.exists(destination):
            raise FileExistsError(f"{target.path}/{target_name}")
        if not self._fs.rename(self._entry(name), destination):
            raise OSError(
                f"Cannot move {self.path}/{name} to {target.path}/{target_name}"
            )

    def move_all(self, pattern: str, target: Folder) -> None:
        """Move the entries that match a glob pattern into an existing directory in one call."""
        if not self.count(pattern):
            return
        jvm = self.spark._jvm
        args = ["-mv", f"{escape_glob(self.path)}/{pattern}", escape_glob(target.path)]
        java_args = self.spark.sparkContext._gateway.new_array(jvm.String, len(args))
        java_args[:] = args
        shell = getattr(jvm, "org.apache.hadoop.fs.FsShell")(
            self.spark._jsc.hadoopConfiguration()
        )
        if shell.run(java_args):
            raise OSError(f"Cannot move {self.path}/{pattern} to {target.path}")

    def _entry(self, name: str) -> Any:
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Any:
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        return self._fs.listStatus(self._location, glob_filter(pattern))


class StagingFolder(Folder):
    """A staging directory. Its generated name makes it the only ``Folder`` safe to delete."""

    def __init__(self, parent: Folder) -> None:
        self.name = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        """Recursively delete the staging directory."""
        self._fs.delete(self._location, True)
