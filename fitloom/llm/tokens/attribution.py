"""Count tokens per field or section from a single encoding of each document.

Encoding sections separately would change the tokens at their boundaries, so the counts would not
sum to the document total. Instead, the full document's token spans are joined to the sections.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql import literal, quote
from fitloom.llm.common.batches import add_columns
from fitloom.llm.tokens.chunks import flatten_bytes
from fitloom.llm.tokens.tokenizer_file import TokenizerFile

# Each rule maps a token's character overlap with each section, in text order, to attribution weights.
RULES: dict[str, Callable[[list[int]], list[float]]] = {
    "first": lambda overlaps: [float(i == 0) for i in range(len(overlaps))],
    "majority": lambda overlaps: [
        float(i == overlaps.index(max(overlaps))) for i in range(len(overlaps))
    ],
    "proportional": lambda overlaps: [overlap / sum(overlaps) for overlap in overlaps],
}


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record their spans in ``sections``. Nulls are treated as empty."""
    values = [f"coalesce({quote(name)}, '')" for name in fields]
    start = "0"
    sections = []
    for name, value in zip(fields, values):
        sections.append(
            f"named_struct('name', {literal(name)}, 'start', {start}, 'stop', {start} + length({value}))"
        )
        start += f" + length({value}) + {len(separator)}"
    text = f"concat_ws({literal(separator)}, {', '.join(values)})"
    return df.withColumns(
        {"text": expr(text), "sections": expr(f"array({', '.join(sections)})")}
    )


def attribute_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    sections: str = "sections",
    rule: str = "majority",
) -> DataFrame:
    """Encode each ``text`` with a byte-level tokenizer and attribute its tokens to sections.

    ``sections`` is a SQL expression for an array of structs with ``start`` and ``stop`` as zero-based
    code point offsets. Sections may be unordered and have gaps. They are clipped to the text, and a
    section with a null bound is empty. Overlaps go to the earliest start, with ties broken by list order.

    A token belongs to the sections it overlaps. If there are several, ``rule`` assigns it to the
    earliest (``first``), to the largest overlap (``majority``, earliest on a tie), or to all of them
    weighted by overlap (``proportional``). Adds ``n_tokens``, ``section_tokens`` (in section order),
    ``n_crossing`` (tokens in multiple sections), and ``n_outside`` (tokens in no section).
    ``section_tokens`` and ``n_outside`` sum to ``n_tokens``. Null text and null sections are treated
    as empty. Rows, including duplicates, are processed independently without a shuffle.
    """
    if rule not in RULES:
        raise ValueError(f"The rule must be one of {', '.join(RULES)}, not {rule!r}.")
    tokenizer = TokenizerFile(docs.sparkSession, tokenizer_path)
    allocate = RULES[rule]
    if not tokenizer.is_byte_level:
        raise ValueError(
            f"The tokens of {tokenizer_path} do not spell a text's bytes, so their spans are unknown."
        )

    def attribute_batch(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> list[tuple]:
        ids, offsets = tokenizer.encode(texts)
        spans = _token_spans(flatten_bytes(texts)[0], tokenizer.token_lengths[ids])
        rows = zip(
            np.split(spans, offsets[1:-1], axis=1),
            starts.to_pylist(),
            stops.to_pylist(),
        )
        return list(
            zip(
                *(
                    _join_spans(doc_spans, doc_starts or [], doc_stops or [], allocate)
                    for doc_spans, doc_starts, doc_stops in rows
                )
            )
        )

    bound_exprs = [
        f"transform({sections}, section -> bigint(section.{bound}))"
        for bound in ("start", "stop")
    ]
    ddl = "n_tokens long, section_tokens array<double>, n_crossing long, n_outside long"
    return add_columns(docs, ["text", *bound_exprs], ddl, attribute_batch)


def _token_spans(data: np.ndarray, token_lengths: np.ndarray) -> np.ndarray:
    """Return token start and exclusive stop character offsets as two rows. Partial characters count as whole."""
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_ends = np.cumsum(token_lengths)
    return np.stack(
        [
            cumulative_chars[byte_ends - token_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        ]
    )


def _join_spans(
    spans: np.ndarray, starts: list, stops: list, allocate: Callable
) -> tuple[int, list[float], int, int]:
    """Join one text's sorted token spans to its sections. Only a section's first and last tokens can cross its bounds."""
    section_tokens = [0.0] * len(starts)
    n_tokens = spans.shape[1]
    if not n_tokens:
        return 0, section_tokens, 0, 0
    token_starts, token_stops = spans - spans[0, 0]
    valid_sections = sorted(
        section
        for section in zip(starts, range(len(starts)), stops)
        if None not in section
    )
    prev_stop, boundary_overlaps = 0, []
    for start, section_index, stop in valid_sections:
        start = max(start, prev_stop)
        stop = min(stop, int(token_stops[-1]))
        if start < stop:
            prev_stop = stop
            first = int(token_stops.searchsorted(start, "right"))
            last = int(token_starts.searchsorted(stop)) - 1
            section_tokens[section_index] = max(last - first - 1.0, 0.0)
            for token in sorted({first, last}):
                boundary_overlaps.append(
                    (
                        token,
                        section_index,
                        min(stop, int(token_stops[token]))
                        - max(start, int(token_starts[token])),
                    )
                )

    n_crossing = 0
    for _, group in groupby(boundary_overlaps, itemgetter(0)):
        _, section_indices, overlaps = zip(*group)
        n_crossing += len(section_indices) > 1
        for section_index, weight in zip(section_indices, allocate(list(overlaps))):
            section_tokens[section_index] += weight
    return n_tokens, section_tokens, n_crossing, n_tokens - round(sum(section_tokens))
