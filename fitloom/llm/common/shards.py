"""Shard files written directly by tasks and committed using temporary names and a manifest.

A shard is renamed to its final name, which includes a content hash, only once it is fully written.
The manifest is a Parquet table that Spark commits after the last task, and readers open only the
shards it lists. Orphaned files from failed or duplicate task attempts are therefore never read, and
a rerun never overwrites a shard with different content.
"""

from __future__ import annotations

import hashlib
import uuid
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from fitloom.sources.output import Output

MANIFEST = "manifest"


def shard_folder(writer: Output) -> str:
    """Return the fully qualified URI of the shard directory, usable from any executor."""
    fs, path = (writer.folder / "shards").resolved()
    return fs.makeQualified(path).toUri().toASCIIString()


def read_committed_manifest(writer: Output) -> DataFrame:
    """Read the shard manifest, raising ``FileNotFoundError`` if no write has been committed."""
    if not writer.has(MANIFEST):
        raise FileNotFoundError(f"{writer.folder.uri} has no committed manifest.")
    return writer.read(MANIFEST)


def open_shard(shard_dir: str, name: str) -> pa.NativeFile:
    """Open a shard for random-access reads."""
    fs, path = FileSystem.from_uri(shard_dir)
    return fs.open_input_file(f"{path}/{name}")


class StagedShard:
    """A shard written to a hidden temporary file, which is deleted on exit unless committed."""

    def __init__(self, shard_dir: str) -> None:
        self._store, self._folder = FileSystem.from_uri(shard_dir)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> Self:
        self._store.create_dir(self._folder)
        self._stream = self._store.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(self, *_: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._store.delete_file(self._path)

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def commit(self, stem: str, suffix: str) -> tuple[str, int, str]:
        """Move the shard to its final path and return its file name, size and SHA-256 digest."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{stem}-{digest[:16]}{suffix}"
        self._store.move(self._path, f"{self._folder}/{name}")
        return name, self.size, digest
