"""File utilities for any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names(self, path: str) -> list[str]:
        """List a directory's entries in sorted order, skipping hidden ones. Return an empty list if it is missing."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_partitioned(self, path: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(f"{path}/*=*")))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, path: str, destination: str) -> None:
        if not self._hadoop.rename(self._path(path), self._path(destination)):
            raise OSError(f"could not move {path} to {destination}")

    def read_json(self, path: str) -> dict:
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict) -> None:
        self.create(path, json.dumps(content, indent=1).encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Fail if the file already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path):
            raise FileExistsError(f"{path} was written by another run in the meantime")
        self.move(temp_path, path)

    def temporary_folder(self, parent: str, label: str) -> "TemporaryFolder":
        return TemporaryFolder(
            self._hadoop, self._path(parent, f"tallyhouse-{label}-{uuid4().hex}")
        )


class TemporaryFolder:
    """A temporary directory that is deleted on application exit, or earlier by calling ``remove``."""

    def __init__(self, hadoop_fs, path):
        self._hadoop = hadoop_fs
        self._path = hadoop_fs.makeQualified(path)
        self._hadoop.mkdirs(self._path)
        self._hadoop.deleteOnExit(self._path)
        self.location: str = self._path.toString()

    def keep(self) -> None:
        """Cancel the directory's deletion on application exit."""
        self._hadoop.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self.keep()
        self._hadoop.delete(self._path, True)
