"""Byte-level BPE encoding and decoding from a rank table, using a segment tree of pair ranks."""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.common.batches import add_columns, list_array
from fitloom.llm.tokens.chunks import (
    SPLIT_PATTERN,
    ChunkedEncoder,
    Encoded,
    unflatten_bytes,
    flatten_bytes,
)
from fitloom.llm.tokens.merge_trees import BatchMerger
from fitloom.runtime import broadcast_with_code


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, applying BPE to each match of ``pattern`` separately.

    No special tokens are used. Null or empty text yields no ids. Rows are encoded independently
    without a shuffle, so duplicate rows get identical ids and empty input yields empty output.
    """
    encode_batch = _encoder(docs.sparkSession, ranks, pattern)
    return add_columns(
        docs, ["text"], "token_ids array<int>", lambda texts: [encode_batch(texts)]
    )


def decode(encoded_docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A partial sequence may not be valid UTF-8.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    decode_batch = _make_decoder(encoded_docs.sparkSession, ranks)
    return add_columns(
        encoded_docs,
        ["token_ids"],
        "decoded binary",
        lambda id_lists: [decode_batch(id_lists)],
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python pass."""
    encode_batch = _encoder(docs.sparkSession, ranks, pattern)
    decode_batch = _make_decoder(docs.sparkSession, ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        id_lists = encode_batch(texts)
        return [id_lists, decode_batch(id_lists)]

    return add_columns(
        docs, ["text"], "token_ids array<int>, decoded binary", encode_and_decode
    )


def _encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a rank for each of the 256 bytes."
        )

    def make_chunk_encoder() -> Callable[[pa.Array], Encoded]:
        pretokenize = regex.compile(pattern).findall
        merger = BatchMerger(ranks)

        def encode_chunks(chunks: pa.Array) -> Encoded:
            pieces = list(
                map(
                    pretokenize, chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
                )
            )
            ids, offsets = merger.merge(
                list(map(str.encode, chain.from_iterable(pieces)))
            )
            return ids, offsets[np.cumsum([0, *map(len, pieces)])]

        return encode_chunks

    broadcast_encoder = broadcast_with_code(
        spark, ChunkedEncoder(make_chunk_encoder, cut=pattern == SPLIT_PATTERN)
    )
    return lambda texts: list_array(*broadcast_encoder.value.encode(texts))


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    tokens = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    broadcast_vocab = spark.sparkContext.broadcast(pa.array(tokens, pa.large_binary()))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(broadcast_vocab.value) - 1
        token_bytes = broadcast_vocab.value.take(
            np.where(ids < 0, unknown_id, ids.clip(max=unknown_id))
        )
        row_offsets = np.append(
            0, pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        )
        data, byte_offsets = flatten_bytes(token_bytes)
        has_invalid_id = np.zeros(len(id_lists), bool)
        has_invalid_id[
            np.searchsorted(
                row_offsets, pc.indices_nonzero(token_bytes.is_null()), "right"
            )
            - 1
        ] = True
        return pc.if_else(
            has_invalid_id, None, unflatten_bytes(data, byte_offsets[row_offsets])
        )

    return decode_batch
