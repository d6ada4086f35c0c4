"""Text length and repetition statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fitloom.llm.common.batches import add_columns_per_row
from fitloom.llm.common.words import ngram_hashes, word_hashes

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_REPEAT_WORDS = 3
_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns computed over the full ``text``. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line), and
    ``n_repeat_words`` (words covered by trigrams that occur more than once in the text).
    """
    return add_columns_per_row(
        docs, ["text"], _STATISTICS_SCHEMA, lambda text: _compute_statistics(text or "")
    )


def _compute_statistics(text: str) -> tuple[int, int, int, int, int]:
    data = text.encode()
    hashed_words = word_hashes(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_whitespace, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITE_SPACE, _SYMBOLS)
    )
    return (
        len(hashed_words),
        len(text) - n_whitespace,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(hashed_words),
    )


def _count_repeated_words(hashed_words: np.ndarray) -> int:
    _, ngram_ids, counts = np.unique(
        ngram_hashes(hashed_words, _REPEAT_WORDS),
        return_inverse=True,
        return_counts=True,
    )
    starts = np.flatnonzero(counts[ngram_ids] > 1)
    return int(np.diff(starts, append=len(hashed_words)).clip(max=_REPEAT_WORDS).sum())
