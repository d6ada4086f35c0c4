"""Tokenize text on executors using a Hugging Face ``tokenizer.json`` file."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.llm.tokens.chunks import (
    ChunkedEncoder,
    Encoded,
    flatten_ids,
    flatten_bytes,
)
from fitloom.runtime import broadcast_with_code

_CHUNKS_PER_BATCH = 256


class TokenizerFile:
    """A tokenizer loaded once on the driver and broadcast, so executors do not need its file.

    Text is never truncated or padded, and no special tokens are added. Special-token strings in
    the input are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        self.is_byte_level = _is_plain_byte_level(tokenizer)
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self.token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        encoder_factory = partial(
            _load_encoder,
            definition,
            self.token_lengths if self.is_byte_level else None,
        )
        self._encoder = broadcast_with_code(
            spark, ChunkedEncoder(encoder_factory, cut=self.is_byte_level)
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode a batch of texts as token ids within a Spark task."""
        return self._encoder.value.encode(texts)


def _load_encoder(
    definition: str, token_lengths: np.ndarray | None
) -> Callable[[pa.Array], Encoded]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_to_ids(chunks: Sequence[str]) -> list[int]:
        return tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode_chunks(chunks: pa.Array) -> Encoded:
        strings = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        if token_lengths is None:
            return flatten_ids([encode_to_ids([string]) for string in strings])
        # Encode many chunks per call, then recover their boundaries from cumulative token byte lengths.
        ids, _ = flatten_ids(
            [encode_to_ids(batch) for batch in batched(strings, _CHUNKS_PER_BATCH)]
        )
        return ids, np.searchsorted(
            token_lengths[ids].cumsum(), flatten_bytes(chunks)[1], "right"
        )

    return encode_chunks


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the standard byte-level regex split and preserves input bytes exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
