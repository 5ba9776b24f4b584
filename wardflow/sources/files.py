"""Lightweight metadata operations on any Hadoop file system. Files are never overwritten."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def rename(self, new_name: str) -> None:
        """Rename a file within its directory. The target must not already exist."""
        target = self._path.getParent().suffix(f"/{new_name}")
        if self._file_system.exists(target) or not self._file_system.rename(
            self._path, target
        ):
            raise FileExistsError(target.toString())


class ScratchFolder(Location):
    """A uniquely named scratch directory. This is the only location type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.uri = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.uri)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
