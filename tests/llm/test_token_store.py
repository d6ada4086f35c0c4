"""Tests for the token store's round trip and file format, using synthetic texts."""

import io
import struct
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from fitloom.llm.jobs import TOKENIZER
from fitloom.llm.tokens.chunks import vocabulary_file
from fitloom.llm.tokens.seekable import CorruptShardError, FrameReader, FrameWriter
from fitloom.llm.tokens.token_store import read_token_store, write_token_store
from fitloom.sources.output import Output
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    load_reference_tokenizer,
    generate_overlapping_texts,
    add_conflicting_columns,
)


def build_token_store(
    spark, output_dir, docs, tokenizer_name=TOKENIZER, end_id=2, **options
):
    output = Output(spark, str(output_dir))
    write_token_store(docs, output, vocabulary_file(tokenizer_name), end_id, **options)
    return output


def get_reference_token_ids(texts, tokenizer_name=TOKENIZER, end_id=2):
    encodings = load_reference_tokenizer(tokenizer_name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


@pytest.mark.parametrize(
    "name, end_id, kind", [(TOKENIZER, 2, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")]
)
def test_round_trip_preserves_order_and_shards_are_valid_zstandard(
    spark, tmp_path, name, end_id, kind
):
    texts = EDGE_CASE_TEXTS + generate_overlapping_texts(0)
    output_dir = tmp_path / "with space"
    output = build_token_store(
        spark,
        output_dir,
        create_documents_df(spark, texts),
        name,
        end_id,
        shard_bytes=2_000,
    )
    rows = collect_sorted_by_id(read_token_store(output))
    expected = get_reference_token_ids(texts, name, end_id)
    assert [row.token_ids for row in rows] == expected
    assert [row.start for row in rows] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )

    shards = sorted((output_dir / "shards").iterdir())
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert len(shards) > 8 and np.frombuffer(decompressed, kind).tolist() == sum(
        expected, []
    )


def test_only_requested_frames_are_read(spark, tmp_path):
    texts = generate_overlapping_texts(1, 60)
    output = build_token_store(spark, tmp_path, create_documents_df(spark, texts))
    # Deliberately corrupt the first document's frame.
    shard = min((tmp_path / "shards").iterdir())
    corrupted = bytearray(shard.read_bytes())
    corrupted[30] ^= 1
    shard.write_bytes(corrupted)
    rows = collect_sorted_by_id(
        read_token_store(
            output, create_documents_df(spark, [""] * 5, [1, 1, 41, 999, None])
        )
    )
    expected = get_reference_token_ids(texts)
    assert [tuple(row) for row in rows] == [
        (i, sum(map(len, expected[:i])), expected[i]) for i in (1, 41)
    ]
    with pytest.raises(PythonException, match="Frame 0"):
        read_token_store(output).collect()


def test_seek_table_matches_spec_and_corruption_is_detected():
    buffer = io.BytesIO()
    writer = FrameWriter(buffer.write)
    for content in (b"first", b"second" * 50):
        writer.add(content)
    writer.finish()
    data = buffer.getvalue()
    assert struct.unpack("<IBI", data[-9:]) == (2, 0x80, 0x8F92EAB1)
    assert struct.unpack("<II", data[-41:-33]) == (0x184D2A5E, 33)
    assert FrameReader(pa.BufferReader(data)).read(1) == b"second" * 50
    for corrupted in (b"", data[:-1], data[1:], data.replace(b"first", b"fixst")):
        with pytest.raises(CorruptShardError):
            FrameReader(pa.BufferReader(corrupted)).read(0)


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [None, "", "a long text. " * 250_000, "same", "same", "no id"]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [-5, 0, 1, 2**62, 2**62, None]),
        "start",
        "token_ids",
    )
    rows = sorted(
        read_token_store(build_token_store(spark, tmp_path, docs)).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id for row in rows] == [-5, 0, 1, 2**62, 2**62, None]
    assert [row.token_ids for row in rows] == get_reference_token_ids(texts)


def test_readers_see_only_the_last_committed_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="manifest"):
        read_token_store(Output(spark, str(tmp_path)))
    build_token_store(spark, tmp_path, create_documents_df(spark, ["old"]))
    assert (
        read_token_store(
            build_token_store(spark, tmp_path, create_documents_df(spark, []))
        ).collect()
        == []
    )
