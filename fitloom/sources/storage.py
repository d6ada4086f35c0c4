"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{str(self.uri).rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolved()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self.resolved()
        entries = (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def read_text(self) -> str:
        fs, path = self.resolved()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory, failing if it already exists."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        fs, path = temp_file.resolved()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        (fs, source_path), (_, target_path) = self.resolved(), target.resolved()
        if fs.exists(target_path):
            raise FileExistsError(f"{target.uri} was written by someone else.")
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}.")

    def resolved(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.uri))
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )
