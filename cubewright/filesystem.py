"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import os
from copy import copy
from threading import Lock
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On local disks and some object stores, checking for the target and renaming are separate steps.
# The lock prevents a race between threads of this application.
_RENAME_LOCK = Lock()


class HadoopPath:
    """A path on HDFS, an object store or local disk, resolved with the session's Hadoop config."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        raw_path = self._hadoop("Path")(os.fspath(path))
        self._fs = raw_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(raw_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding hidden entries as Spark does."""
        if not self.exists():
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolders(self, depth: int) -> list[str]:
        """Return the relative paths of entries exactly `depth` levels below this folder."""
        if depth == 1:
            return self.names()
        return [
            f"{name}/{subpath}"
            for name in self.names()
            for subpath in (self / name).subfolders(depth - 1)
        ]

    def rename(self, target: HadoopPath) -> None:
        """Rename this file or folder. Raises `FileExistsError` if `target` already exists."""
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        context = self._hadoop("FileContext").getFileContext(
            self._path.toUri(), self._conf
        )
        try:
            with _RENAME_LOCK:
                context.rename(self._path, target._path, no_overwrite)
        except Py4JJavaError as error:
            if target.exists():
                raise FileExistsError(str(target)) from error
            raise

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = HadoopPath(
            self._spark, f"{self._uri.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)


class UniqueFolder(HadoopPath):
    """A uniquely named folder under `parent`, owned by this run. No other path is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self._name}")

    def parts(self, depth: int) -> dict[str, UniqueFolder]:
        """Return entries `depth` levels below this folder, keyed by path relative to its parent."""
        if depth == 0:
            return {self._name: self}
        return {
            f"{self._name}/{subpath}": self._part(subpath)
            for subpath in self.subfolders(depth)
        }

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def _part(self, subpath: str) -> UniqueFolder:
        subfolder = copy(self)
        HadoopPath.__init__(subfolder, self._spark, f"{self}/{subpath}")
        return subfolder


class TemporaryFolder(UniqueFolder):
    """A temporary folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
