"""Cache encodings so each distinct word is encoded once per worker instead of once per occurrence.

The byte-level pre-tokenization pattern has no lookbehind and never matches across a boundary where
whitespace follows non-whitespace or punctuation follows a letter. Splitting a text at these boundaries
preserves its tokens, and the resulting chunks (usually a space and a word) repeat very often.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# (ids, offsets): the concatenated token ids of a batch, and each text's start offset followed by the total id count.
Encoded = tuple[np.ndarray, np.ndarray]

_REMEMBERED_BYTES = 48 << 20
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return Path(folder) / name


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets (each text's start, then the total length). Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_ids(id_lists: Sequence[Sequence[int]]) -> Encoded:
    """Flatten lists of token ids into ``(ids, offsets)``."""
    return np.fromiter(chain.from_iterable(id_lists), np.int32), np.cumsum(
        [0, *map(len, id_lists)]
    )


class ChunkedEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of encoded chunks.

    ``start`` is a factory, called on first use, that returns a function to encode an array of chunks.
    Broadcast the encoder so that each worker reuses its instance and cache across tasks.
    Set ``cut=False`` for tokenizers with a different split pattern, to treat each text as one chunk.
    """

    def __init__(
        self, start: Callable[[], Callable[[pa.Array], Encoded]], cut: bool = True
    ) -> None:
        self._start = start
        self._cut = cut
        self._encode_chunks = None
        self._known = pa.table(
            {"chunk": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts into ``(ids, offsets)``. Nulls are treated as empty."""
        data, text_starts = flatten_bytes(texts)
        is_chunk_start = (
            _mark_chunk_starts(data) if self._cut else np.zeros(len(data) + 1, bool)
        )
        is_chunk_start[text_starts] = True
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunks = unflatten_bytes(data, chunk_starts).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed.view(np.int32),
            offsets[np.searchsorted(chunk_starts, text_starts)] // 4,
        )

    def _packed_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids as packed bytes, encoding only the cache misses."""
        self._encode_chunks = self._encode_chunks or self._start()
        batch_indices = pc.index_in(self._known["chunk"], value_set=distinct_chunks)
        hit_indices = batch_indices.drop_null().to_numpy()
        is_miss = np.ones(len(distinct_chunks), bool)
        is_miss[hit_indices] = False
        uncached_chunks = distinct_chunks.filter(is_miss)
        ids, offsets = self._encode_chunks(uncached_chunks)
        new_entries = pa.table(
            {
                "chunk": uncached_chunks,
                "ids": unflatten_bytes(ids.view(np.uint8), 4 * offsets),
            }
        )
        batch_entries = pa.concat_tables(
            [self._known.filter(batch_indices.is_valid()), new_entries]
        )
        # When the cache is full, evict everything except this batch's chunks, which include the frequent ones.
        is_full = (
            self._known.get_total_buffer_size() > _REMEMBERED_BYTES
            or self._known["ids"].num_chunks > 500
        )
        self._known = (
            batch_entries.combine_chunks()
            if is_full
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, np.flatnonzero(is_miss))))
        )


def _mark_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Mark safe chunk starts: spaces and newlines after known non-whitespace, and commas and periods after a-z."""
    prev_byte = data[:-1]
    byte = data[1:]
    is_chunk_start = np.zeros(len(data) + 1, bool)
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    is_chunk_start[1:-1] = is_space & (prev_byte > ord(" ")) | is_punctuation & (
        prev_byte - ord("a") < 26
    )
    after_multibyte = np.flatnonzero(is_space & (prev_byte > 127)) + 1
    is_chunk_start[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    return is_chunk_start
