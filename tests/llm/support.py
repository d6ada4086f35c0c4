"""Synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fitloom.llm.jobs import MULTILINGUAL_RANKS, TOKENIZER
from fitloom.llm.tokens.chunks import SPLIT_PATTERN, vocabulary_file
from fitloom.runtime import create_parameter_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\n\n  spaces,\tand\r\nthey'll end ",
    "no\xa0break \xa0 and  em　 space\x85 \x1c file\x00nul",
    "İstanbul ΣΟΦΟΣ. Straße KK",
    "emoji 👩‍👩‍👧 字符 ١٢٣ ½ <|endoftext|> x",
]


def create_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_parameter_table(spark, rows, "doc_id long, text string").repartition(
        3
    )


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant 'extra' columns whose names collide with the operators' output or helper columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, *HELPER_COLUMN_NAMES)}
    )


HELPER_COLUMN_NAMES = (
    "key",
    "node",
    "words",
    "_key",
    "_found",
    "_computed",
    "_lines",
    "_row",
    "rest",
    "a.b",
)


def assert_helper_columns_unchanged(rows: list) -> None:
    assert {row[name] for row in rows for name in HELPER_COLUMN_NAMES} == {"extra"}


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def generate_random_words(
    rng: random.Random, count: int, vocabulary: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words


def generate_overlapping_texts(seed: int, count: int = 150) -> list[str]:
    """Generate random texts, exact duplicates, near-duplicate chains, excerpts and small-vocabulary texts."""
    rng = random.Random(seed)
    texts = [generate_random_words(rng, 80)]
    while len(texts) < count:
        source = rng.choice(texts)
        start = rng.randrange(30)
        candidates = [
            generate_random_words(rng, rng.randrange(120)),
            source,
            apply_random_edits(rng, source, rng.randrange(1, 5)),
            apply_random_edits(rng, texts[0], rng.randrange(1, 6)),
            generate_random_words(rng, rng.randrange(9))
            + source[start : start + rng.randrange(60)]
            + generate_random_words(rng, 3),
            generate_random_words(
                rng, rng.randrange(90), vocabulary=rng.randrange(1, 4)
            ),
        ]
        texts.append(rng.choice(candidates))
    return [" ".join(words) for words in texts]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def build_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def find_repeated_positions(texts: list, ngram_size: int) -> list[set[int]]:
    """Return each text's word positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams_by_text = [build_ngrams(split_words(text), ngram_size) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(ngram_size)
        }
        for ngrams in ngrams_by_text
    ]


def build_shingle_set(text: str | None, size: int = 5) -> set:
    words = split_words(lowercase_ascii(text))
    return set(build_ngrams(words, min(size, len(words)))) if words else set()


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_jaccard_components(
    texts: list, threshold: str = "0.75", shingle_size: int = 5
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the lowest index in its component, using all-pairs Jaccard similarity."""
    shingle_sets = [build_shingle_set(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= Fraction(threshold) * len(a | b)
    ]
    return list(
        zip(
            map(len, shingle_sets),
            find_connected_components(list(range(len(texts))), edges).values(),
        )
    )


def load_reference_tokenizer(name: str = TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


def build_reference_encoding(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    lines = map(
        bytes.split, vocabulary_file(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
