"""Split text into words on ASCII whitespace and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> str:
    """Return a SQL expression that splits text into an array of words; null yields an empty array."""
    return rf"regexp_extract_all(coalesce({text}, ''), r'\S++', 0)"


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a UTF-8 encoded text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(unigram_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` words by combining shorter n-grams, up to doubling their length each pass."""
    hashes, current_size = unigram_hashes, 1
    while current_size < ngram_size:
        step = min(current_size, ngram_size - current_size)
        current_size += step
        left = (hashes[:-step] + np.uint64(current_size)) * _MULTIPLIER
        hashes = (left ^ (left >> np.uint64(32))) * _MULTIPLIER + hashes[step:]
    return hashes


def sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index in ``values`` of the leftmost minimum of each sliding window."""
    positions = np.arange(len(values))
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        current_size += step
        positions = np.where(
            values[step:] < values[:-step], positions[step:], positions[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
    return positions
