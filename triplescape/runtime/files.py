"""Helpers to list and move files, and to read and write small text files, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on HDFS, an object store or a mounted disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves identically on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path) or not (statuses := fs.listStatus(path)):
            return []
        # Format as "{path,path}" in the JVM: one Py4J call per entry would be slow for a stream with many commits.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        parent = paths[0].toString().rpartition("/")[0]
        return sorted(f",{listing}".split(f",{parent}/")[1:])

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file; fail if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like `write_text`, but atomic: write an underscore-prefixed temporary file, then rename it."""
        temp_file = (
            Location(self.spark, self.path.rpartition("/")[0]) / f"_{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def move_to(self, destination: Location) -> None:
        fs, path = self._resolve()
        _, destination_path = destination._resolve()
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(path, destination_path):
            raise OSError(f"could not move {self.path} to {destination.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, name)
