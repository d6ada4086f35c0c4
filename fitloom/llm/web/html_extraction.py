"""Extract a page's main content as its maximum-scoring token span (based on Pasternack and Roth, WWW 2009).

Labelled pages are used to estimate the probability that a token with a given feature is main content.
A word scores that probability (positive), and a tag scores a multiple of its logarithm (negative).
A tag between paragraphs has almost no penalty, while one that is rare in main content offsets many words.

Labels come from the pages' own article and main elements. Each labelled page is counted twice:
once with that markup as a token feature, and once without, to support pages that lack it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import compress, groupby, repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.common.batches import add_columns, map_rows
from fitloom.llm.web.html_tokens import (
    CONTROLS,
    INLINE,
    INSET,
    LINK_WORDS,
    OPEN,
    PROSE,
    WORDS,
    Token,
    tokenize,
)
from fitloom.operators.columns import aggregate

# A token's zone, its name, and whether non-link text precedes it in the same block.
Feature = tuple[str, str, bool]

# Zones that replace OPEN when a page's article or main markup is used as a feature.
_MARKED, _UNMARKED = "marked", "unmarked"
_TAG_COST = 2.0
# Smoothing pseudocount: the prior has the weight of this many labelled tokens.
_PRIOR_TOKENS = 20
# Start and end tags that do not end a text block.
_NON_BREAKING_TAGS = frozenset(
    slash + name for name in (*INLINE, *CONTROLS, "br") for slash in ("", "/")
)


@dataclass(frozen=True)
class ContentModel:
    """A content extraction model that stores main-content and total token counts for each feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: Feature) -> float:
        """Return the score of one word or tag with this feature."""
        n_content, n_total = self.counts.get(feature, (0, 0))
        probability = (n_content + _PRIOR_TOKENS * _prior_probability(*feature)) / (
            n_total + _PRIOR_TOKENS
        )
        return (
            probability
            if feature[1] in (WORDS, LINK_WORDS)
            else _TAG_COST * math.log(probability)
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main ``text`` and its ``n_chars``, extracted from each full ``html`` value, without a shuffle.

        Blocks overlapping the highest-scoring span are joined by blank lines, with character references
        decoded and whitespace collapsed. Boilerplate within the span, such as an ad between paragraphs,
        is removed. Ties resolve to the first span. Pages that are null, empty or have no content words
        produce empty text. Malformed markup never raises, and rows are processed independently.
        """

        def get_weight(feature: Feature, is_marked: bool | None) -> float:
            return self.weight(
                feature if is_marked is None else _with_markup(feature, is_marked)
            )

        def extract_batch(htmls: pa.Array) -> tuple[list[str], list[int]]:
            weight, texts = cache(get_weight), []
            for html in htmls.to_pylist():
                tokens = tokenize(html or "")
                labels = _label_tokens(tokens) or repeat(None)
                scores = [
                    n * weight(feature, label)
                    for (feature, n), label in zip(_extract_features(tokens), labels)
                ]
                texts.append(_render_text(tokens, find_max_subarray(scores)))
            return texts, list(map(len, texts))

        return add_columns(pages, ["html"], "text string, n_chars long", extract_batch)


def fit_content_model(pages: DataFrame) -> ContentModel:
    """Fit the model by counting token features in pages that mark their content with an article or main element.

    Unlabelled and null pages are ignored. With no labelled pages, the model falls back to its prior.
    Tag names come from a fixed list, so the model size is bounded regardless of the input size.
    """

    def count_features(rows: Iterator[tuple[str | None]]) -> Iterator[tuple]:
        label_counts = defaultdict(int)
        for (html,) in rows:
            tokens = tokenize(html or "")
            for is_content, (base_feature, count) in zip(
                _label_tokens(tokens), _extract_features(tokens)
            ):
                label_counts[base_feature, is_content] += count
        content_counts = Counter()
        total_counts = Counter()
        for (base_feature, is_content), count in label_counts.items():
            for feature in {base_feature, _with_markup(base_feature, is_content)}:
                total_counts[feature] += count
                content_counts[feature] += count * is_content
        yield from (
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        )

    candidates = pages.select("html").filter("html RLIKE '<(?i:article|main)'")
    counts = map_rows(
        candidates,
        count_features,
        "zone string, name string, in_prose boolean, inside long, seen long",
    )
    totals = aggregate(
        counts, ["zone", "name", "in_prose"], inside="sum(inside)", seen="sum(seen)"
    ).collect()
    return ContentModel({tuple(row[:3]): tuple(row[3:]) for row in totals})


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the first, shortest maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, position + 1)
            best_sum = running_sum
    return best_span


def _label_tokens(tokens: list[Token]) -> list[bool]:
    """Flag the main-content tokens using article elements, falling back to the main element.

    Return an empty list if the page has neither or its headline is outside them (e.g. only teasers are articles).
    """
    headline_indices = [
        i for i, token in enumerate(tokens) if token.name == "h1" and token.zone == OPEN
    ]
    for container in ("article", "main"):
        boundary_tags = (container, f"/{container}")
        labels = [
            token.marked == container
            and token.zone == OPEN
            and token.name not in boundary_tags
            for token in tokens
        ]
        text_indices = [
            i for i, token in compress(enumerate(tokens), labels) if token.text.strip()
        ]
        if text_indices and (
            not headline_indices or any(labels[i] for i in headline_indices)
        ):
            labels[text_indices[0] : text_indices[-1]] = [True] * (
                text_indices[-1] - text_indices[0]
            )
            return labels
    return []


def _with_markup(feature: Feature, is_marked: bool) -> Feature:
    return (
        (_MARKED if is_marked else _UNMARKED, *feature[1:])
        if feature[0] == OPEN
        else feature
    )


def _prior_probability(zone: str, name: str, in_prose: bool) -> float:
    element = name.lstrip("/")
    if zone != OPEN:
        return 0.97 if zone in (INSET, _MARKED) else 0.001
    if element in (LINK_WORDS, "a") and not in_prose:
        return 0.4
    if (
        name in (WORDS, LINK_WORDS)
        or element in PROSE
        or element in INLINE
        or element == "header"
    ):
        return 0.97
    return 0.4 if element in ("div", "section", "other") else 0.05


def _ends_block(token: Token) -> bool:
    if token.text or token.name in _NON_BREAKING_TAGS:
        return False
    return token.zone == OPEN or token.name not in ("other", "/other")


def _extract_features(tokens: list[Token]) -> Iterator[tuple[Feature, int]]:
    """Yield each token's base feature (without the markup label) and its word count, or 1 for a tag."""
    in_prose = False
    for token in tokens:
        count = len(token.text.split()) if token.text else 1
        yield (token.zone, token.name, in_prose), count
        in_prose = (token.name == WORDS and count > 0) or (
            in_prose and not _ends_block(token)
        )


def _render_text(tokens: list[Token], span: slice) -> str:
    start, stop, blocks = span.start, span.stop, []
    if start == stop:
        return ""
    while start > 0 and not _ends_block(tokens[start]):
        start -= 1
    while stop < len(tokens) and not _ends_block(tokens[stop]):
        stop += 1
    for is_boundary, block_tokens in groupby(tokens[start:stop], _ends_block):
        if not is_boundary:
            parts = [
                " " if token.name == "br" else token.text
                for token in block_tokens
                if token.zone == OPEN
            ]
            blocks.append(" ".join("".join(parts).split()))
    return "\n\n".join(filter(None, blocks))
