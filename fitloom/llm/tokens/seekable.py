"""Token shards in the Zstandard seekable format, with one independent frame per document.

A shard consists of document frames containing little-endian unsigned token ids, followed by a
skippable frame with the seek table. The table stores each frame's compressed size, decompressed
size and the low 32 bits of its content's XXH64. ``zstd -d`` turns a shard into a flat array of ids.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Constants and struct layouts defined by the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Writes compressed frames, followed by their seek table, to the ``write`` callback."""

    def __init__(self, write: Callable[[bytes], object], level: int = 3) -> None:
        self._write = write
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )

    def finish(self) -> None:
        table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Loads the seek table of an open file and reads individual frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
        )
        size = file.size()
        n_frames, *markers = (
            struct.unpack(_FOOTER, file.read_at(footer_size, size - footer_size))
            if size >= footer_size
            else (0,)
        )
        table_start = size - footer_size - entry_size * n_frames
        if markers != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC] or table_start < header_size:
            raise CorruptShardError(
                "The file does not end in a seek table with checksums."
            )
        self._entries = np.frombuffer(
            file.read_at(entry_size * n_frames, table_start), "<u4"
        ).reshape(n_frames, 3)
        self._offsets = np.append(0, self._entries[:, 0].cumsum(dtype=np.int64))
        if self._offsets[-1] != table_start - header_size:
            raise CorruptShardError(
                "The seek table does not add up to the size of the file."
            )

    def __len__(self) -> int:
        return len(self._entries)

    def read(self, index: int) -> bytes:
        """Return the decompressed content of one frame after verifying its checksum."""
        compressed_size, raw_size, checksum = self._entries[index].tolist()
        try:
            data = self._file.read_at(compressed_size, int(self._offsets[index]))
            content = (
                self._decompressor.decompress(data)
                if zstandard.frame_content_size(data) == raw_size
                else None
            )
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"Frame {index} cannot be decompressed.") from error
        if content is None or _checksum(content) != checksum:
            raise CorruptShardError(f"Frame {index} fails its checksum.")
        return content
