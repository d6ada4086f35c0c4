"""Write pages to sorted, deduplicated WARC files that are byte-for-byte reproducible.

The folder contains the archives in ``shards`` and a ``manifest`` with one row per archive. Range
partition bounds come from record hashes instead of Spark's sampling, so file names and contents
are identical across clusters, input partitionings and retries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from fitloom.llm.common.batches import add_columns_per_row, map_rows
from fitloom.llm.common.shards import (
    MANIFEST,
    StagedShard,
    read_committed_manifest,
    open_shard,
    shard_folder,
)
from fitloom.llm.web.warc_records import (
    Page,
    encode_info_member,
    encode_page_member,
    read_records,
    split_response,
)
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize, get_shuffle_partitions
from fitloom.sources.output import Output

# Minimum target size of a range partition (one task). Once there are _MANY_RANGES, partitions grow
# in size until each fills several files. They grow further when the count is capped at _MAX_RANGES.
_MIN_RANGE_BYTES = 1 << 20
_MANY_RANGES, _MAX_RANGES = 32, 20_000
_COMPRESSION_RATIO = 16
_SAMPLES_PER_RANGE = 32
_HEADER_BYTES = 512

# Orders by page_id with nulls last, breaking ties by a hash of the payload digest and URL.
_SORT_KEY = """concat(coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), '~'),
    left(sha2(concat_ws(' ', digest, url), 256), 32))"""
_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, n_records long, n_revisits long, first_id long, last_id long"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, refers_to_record string, "
    "payload_bytes long, payload_digest string, payload binary, file string"
)


def write_warc(
    pages: DataFrame,
    output: Output,
    date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 1_000_000_000,
    min_dedup_bytes: int = 100,
) -> DataFrame:
    """Archive each page's ``html`` in ``page_id`` order, stamped with ``date``, and return the manifest.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the first occurrence is a response and
    the rest, including duplicate rows, are revisits. A file is closed once its compressed size reaches
    ``file_bytes``, and records are never split. A null ``html`` is treated as empty, a null ``url``
    becomes ``about:blank``, and null ids sort last. Ties are ordered by a digest of the record. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    records = project(
        pages, "url", page_id="bigint(page_id)", payload="binary(coalesce(html, ''))"
    )
    records = with_columns(
        with_columns(records, digest="sha2(payload, 256)"), place=_SORT_KEY
    )
    metadata = materialize(
        project(
            records, "place", "page_id", "url", "digest", size="bigint(length(payload))"
        )
    )
    bounds = pages.sparkSession.sparkContext.broadcast(
        _range_bounds(metadata, file_bytes)
    )
    folder = shard_folder(output)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, group in groupby(rows, itemgetter(0)):
            yield from _write_files(
                _encode_members(group, date, min_dedup_bytes),
                folder,
                f"pages-{partition_id:05d}",
                date,
                file_bytes,
            )

    # Each revisit marker sorts directly before its page, so payloads are shuffled once and never joined.
    revisit_markers = _find_revisits(metadata.filter(f"size >= {min_dedup_bytes}"))
    rows = records.drop("digest").unionByName(revisit_markers, allowMissingColumns=True)
    partitioned = add_columns_per_row(
        rows, ["place"], "part int", lambda key: (bisect_right(bounds.value, key),)
    )
    partitioned = partitioned.repartitionById(len(bounds.value) + 1, "part")
    ordered = partitioned.sortWithinPartitions("place", isnull("original"))
    manifest = map_rows(
        ordered.select("part", "place", "original", "page_id", "url", "payload"),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    return output.table(MANIFEST, manifest)


def read_warc(output: Output, payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit record in the committed archives, verifying each block digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null ``payload``
    and references its response through ``refers_to`` (the page id) and ``refers_to_record``.
    If ``payloads`` is false, ``payload`` is null for all records.
    """
    folder = shard_folder(output)

    def read_partition(files: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (name,) in files:
            with open_shard(folder, name) as file:
                for fields, block in read_records(file):
                    if fields["WARC-Type"] != "warcinfo":
                        yield *_record_row(fields, block, payloads), name

    files = (
        read_committed_manifest(output)
        .select("file")
        .repartition(get_shuffle_partitions(output.spark))
    )
    return map_rows(files, read_partition, _RECORDS_SCHEMA)


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild ``page_id``, ``url`` and ``html`` from ``read_warc`` output, resolving revisits to their payloads."""
    records = materialize(records)
    responses = records.filter("record_type = 'response'")
    originals = project(responses, "payload", refers_to_record="record_id")
    revisits = (
        records.filter("record_type = 'revisit'")
        .drop("payload")
        .join(originals, "refers_to_record")
    )
    return project(
        responses.unionByName(revisits), "page_id", "url", html="string(payload)"
    )


def _range_bounds(metadata: DataFrame, file_bytes: int) -> list[str]:
    """Return sort key bounds for partitions of similar byte size, using size-weighted hash sampling."""
    total_bytes = (
        aggregate(metadata, total=f"sum(size + {_HEADER_BYTES})").first().total or 0
    )
    n_full_ranges = total_bytes // max(
        file_bytes * _COMPRESSION_RATIO, _MIN_RANGE_BYTES
    )
    n_ranges = min(
        max(n_full_ranges, min(total_bytes // _MIN_RANGE_BYTES, _MANY_RANGES)),
        _MAX_RANGES,
    )
    if n_ranges < 2:
        return []
    sampled = metadata.filter(
        f"pmod(xxhash64(place), {total_bytes // (n_ranges * _SAMPLES_PER_RANGE)}) < size + {_HEADER_BYTES}"
    )
    sampled_keys = sampled.select("place").distinct().toArrow()["place"].sort()
    return sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].to_pylist()


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Map the sort key (``place``) of each duplicate payload to its first occurrence (``original``)."""
    originals = aggregate(
        metadata,
        ["digest"],
        original="min(struct(place, page_id, url))",
        records="count(*)",
    )
    # Materialize first: AQE cannot split a skewed join key when the join reuses an aggregate's shuffle.
    duplicated = materialize(originals.filter("records > 1").drop("records"))
    return (
        metadata.join(duplicated, "digest")
        .filter("place != original.place")
        .select("place", "original")
    )


def _encode_members(
    rows: Iterator[tuple], date: str, min_dedup_bytes: int
) -> Iterator[tuple[Page, bool, bytes]]:
    """Yield ``(page, is_revisit, gzip_member)`` for each page in the sorted rows."""
    for sort_key, group in groupby(rows, itemgetter(1)):
        original, occurrence = None, 0
        for _, _, marker, page_id, url, payload in group:
            if marker:
                original = Page(
                    f"{marker['place']} 0", marker["page_id"], marker["url"]
                )
                continue
            page = Page(f"{sort_key} {occurrence}", page_id, url)
            yield page, original is not None, encode_page_member(
                page, date, payload, original
            )
            occurrence += 1
            if original is None and len(payload) >= min_dedup_bytes:
                original = page


def _write_files(
    members: Iterator[tuple], folder: str, stem: str, date: str, file_bytes: int
) -> Iterator[tuple]:
    for shard_index, first_member in enumerate(members):
        with StagedShard(folder) as shard:
            first_page, n_records, n_revisits = first_member[0], 0, 0
            shard.write(encode_info_member(first_page.identity, date))
            for page, is_revisit, member in chain([first_member], members):
                shard.write(member)
                n_records, n_revisits = n_records + 1, n_revisits + is_revisit
                if shard.size >= file_bytes:
                    break
            file_info = shard.commit(f"{stem}-{shard_index:05d}", ".warc.gz")
        yield *file_info, n_records, n_revisits, first_page.page_id, page.page_id


def _record_row(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    record_type, (length, payload) = fields["WARC-Type"], split_response(block)
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        record_type,
        fields["WARC-Record-ID"],
        refers_to,
        fields.get("WARC-Refers-To"),
        length,
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        payload if payloads and record_type == "response" else None,
    )
