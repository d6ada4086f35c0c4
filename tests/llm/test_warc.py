"""Tests for the WARC writer's round trip, determinism and commit protocol, using synthetic pages."""

import gzip
import hashlib
import io
import random

import pytest

from fitloom.llm.common.shards import StagedShard
from fitloom.llm.web.warc import read_warc, restore_pages, write_warc
from fitloom.llm.web.warc_records import (
    CorruptArchiveError,
    Page,
    encode_page_member,
    read_records,
)
from fitloom.runtime import create_parameter_table
from fitloom.sources.output import Output
from tests.llm.support import collect_sorted_by_id, add_conflicting_columns
from tests.support.spark import settings


def create_pages_df(spark, rows):
    return create_parameter_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(3)


def generate_crawl_pages():
    """Generate a few megabytes of pages, a third of which have identical content."""
    rng = random.Random(0)
    bodies = [
        "<p>Not found.</p>" * 9 if i % 3 == 1 else rng.randbytes(4_000).hex()
        for i in range(700)
    ]
    return [(i - 50, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]


def read_shard_files(output_dir):
    return {
        path.name: path.read_bytes()
        for path in sorted((output_dir / "shards").iterdir())
    }


def test_round_trip_with_sorted_records_file_rollover_and_manifest(spark, tmp_path):
    rows = generate_crawl_pages()
    output = Output(spark, str(tmp_path))
    manifest = write_warc(
        create_pages_df(spark, rows), output, file_bytes=100_000
    ).collect()
    files = read_shard_files(tmp_path)
    expected_manifest = {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == expected_manifest
    assert (
        len({name.split("-")[1] for name in files}) > 1
        and max(map(len, files.values())) < 106_000
    )

    headers = [
        [fields for fields, _ in read_records(io.BytesIO(data))]
        for data in files.values()
    ]
    assert {file_headers[0]["WARC-Type"] for file_headers in headers} == {"warcinfo"}
    assert [
        int(fields["Page-ID"])
        for file_headers in headers
        for fields in file_headers[1:]
    ] == [row[0] for row in rows]

    records = collect_sorted_by_id(read_warc(output), "page_id")
    assert [row.refers_to for row in records] == [
        -49 if i % 3 == 1 and i > 1 else None for i in range(len(rows))
    ]
    assert [
        tuple(row)
        for row in collect_sorted_by_id(restore_pages(read_warc(output)), "page_id")
    ] == rows


def test_output_bytes_are_independent_of_row_order_and_partitioning(spark, tmp_path):
    write_warc(
        create_pages_df(spark, generate_crawl_pages()),
        Output(spark, str(tmp_path / "a")),
        file_bytes=300_000,
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        write_warc(
            create_pages_df(spark, generate_crawl_pages()[::-1]).repartition(5),
            Output(spark, str(tmp_path / "b")),
            file_bytes=300_000,
        )
    assert read_shard_files(tmp_path / "a") == read_shard_files(tmp_path / "b")


def test_handles_edge_case_rows(spark, tmp_path):
    small_body = "é" * 49 + "x"
    large_body = "é" * 50
    warc_like_body = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n" * 100_000
    rows = [
        *[
            (0, None, None),
            (1, "", ""),
            (2, "u", small_body),
            (3, "u", small_body),
            (4, "u", large_body),
            (5, "u", large_body),
        ],
        *[
            (6, "http://x/a b\r\nWARC-Type: é", warc_like_body),
            (7, "u", "r" * 100),
            (7, "u", "r" * 100),
            (None, "u", large_body),
        ],
    ]
    output = Output(spark, str(tmp_path))
    write_warc(
        add_conflicting_columns(
            create_pages_df(spark, rows), "digest", "place", "payload"
        ),
        output,
    )
    records = collect_sorted_by_id(read_warc(output), "page_id")
    payloads = [(html or "").encode() for _, _, html in rows]
    assert [row.refers_to for row in records] == [
        None,
        None,
        None,
        None,
        None,
        4,
        None,
        None,
        7,
        4,
    ]
    assert [row.record_type == "revisit" for row in records] == [
        row.refers_to is not None for row in records
    ]
    assert [row.payload_bytes for row in records] == list(map(len, payloads))
    assert [row.payload_digest for row in records] == [
        hashlib.sha256(payload).hexdigest() for payload in payloads
    ]
    assert (records[0].url, records[6].url) == (
        "about:blank",
        "http://x/a%20b%0D%0AWARC-Type:%20%C3%A9",
    )
    assert records[6].payload == payloads[6] and len(
        {row.record_id for row in records}
    ) == len(rows)


def test_readers_see_only_the_last_committed_write(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    write_warc(create_pages_df(spark, [(1, "u", "old")]), output)
    assert (
        write_warc(create_pages_df(spark, []), output).collect()
        == read_warc(output).collect()
        == []
    )


def test_failed_task_cleans_up_staged_file(tmp_path):
    with pytest.raises(OSError, match="lost"), StagedShard(
        tmp_path.as_uri()
    ) as staged_shard:
        staged_shard.write(b"half")
        raise OSError("lost")
    assert list(tmp_path.iterdir()) == []


def test_rejects_corrupted_record():
    record = gzip.decompress(
        encode_page_member(Page("a", 1, "u"), "2020-01-01T00:00:00Z", b"genuine")
    )
    with pytest.raises(CorruptArchiveError):
        list(
            read_records(
                io.BytesIO(gzip.compress(record.replace(b"genuine", b"altered")))
            )
        )
