"""Tests for byte-level BPE against tiktoken and a naive merge loop, using synthetic texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.jobs import MULTILINGUAL_RANKS
from fitloom.llm.tokens.byte_bpe import decode, encode, read_ranks, round_trip
from fitloom.llm.tokens.chunks import (
    SPLIT_PATTERN,
    ChunkedEncoder,
    flatten_ids,
    vocabulary_file,
)
from fitloom.llm.tokens.merge_trees import BatchMerger, merge_bytes
from fitloom.runtime import create_parameter_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    build_reference_encoding,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file(MULTILINGUAL_RANKS))


@settings(deadline=None, max_examples=400)
@given(
    st.text("ab", min_size=5, max_size=40),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(piece, tokens):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*byte_tokens, *map(str.encode, tokens)])
    }
    parts = [char.encode() for char in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, position = min(pairs)
        parts[position : position + 2] = [parts[position] + parts[position + 1]]
    expected = [ranks[part] for part in parts]
    assert merge_bytes(piece.encode(), ranks) == expected
    assert BatchMerger(ranks).merge([piece.encode(), b"c", piece.encode()])[
        0
    ].tolist() == [*expected, 99, *expected]


@pytest.mark.parametrize("memory_bytes, asked_again", [(1 << 20, []), (0, [b" b"])])
def test_chunks_are_reencoded_only_after_cache_eviction(
    monkeypatch, memory_bytes, asked_again
):
    monkeypatch.setattr("fitloom.llm.tokens.chunks._REMEMBERED_BYTES", memory_bytes)
    cache_misses = []

    def encode_as_bytes(chunks):
        cache_misses.extend(chunks.to_pylist())
        return flatten_ids(chunks.to_pylist())

    encoder = ChunkedEncoder(lambda: encode_as_bytes)
    for text in (" a b a.", " c a", " b a"):
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()).decode() == text
    assert cache_misses == [b" a", b" b", b".", b" c", *asked_again]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, pattern):
    rng = random.Random(0)
    parts = [*"   \n\n\t\r\x1c\x85\xa0    　àé©.'s1字🙂", "the", "'ll"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3_000)
    ]
    rows = collect_sorted_by_id(
        decode(encode(create_documents_df(spark, texts), ranks, pattern), ranks)
    )
    reference_encoding = build_reference_encoding(pattern)
    assert [row.token_ids for row in rows] == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]


def test_handles_edge_case_rows(spark, ranks):
    texts = ["ab" * 60_000, "many short words. " * 200_000, "same", "same", None]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 2, None]), "token_ids", "decoded"
    )
    rows = collect_sorted_by_id(round_trip(docs_df, ranks))
    assert [
        row.token_ids for row in rows
    ] == build_reference_encoding().encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]
    assert_helper_columns_unchanged(rows)
    assert decode(encode(docs_df.limit(0), ranks), ranks).collect() == []


def test_decode_returns_null_only_for_rows_with_unknown_ids(spark, ranks):
    token_id_lists = [
        [ranks[b"a"]],
        None,
        [],
        [0, 10**6],
        [-1],
        [None, 0],
        [ranks[b"\xc3"]],
    ]
    encoded_df = create_parameter_table(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in collect_sorted_by_id(decode(encoded_df, ranks))] == [
        b"a",
        b"",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode(create_documents_df(spark, ["a"]), {b"a": 0})
