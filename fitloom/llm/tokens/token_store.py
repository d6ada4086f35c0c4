"""On-disk storage for a tokenized corpus, with random access to individually compressed documents.

The folder contains ``shards`` in the seekable format and a ``manifest`` with one row per shard:
its file name, digest, global token offset, and document ids and offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, xxhash64

from fitloom.llm.common.batches import map_rows, ddl_to_arrow_type, slice_by_size
from fitloom.llm.common.shards import (
    MANIFEST,
    StagedShard,
    read_committed_manifest,
    open_shard,
    shard_folder,
)
from fitloom.llm.tokens.seekable import FrameReader, FrameWriter
from fitloom.llm.tokens.tokenizer_file import TokenizerFile
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize, create_parameter_table, get_shuffle_partitions
from fitloom.sources.output import Output

_MAX_DOCUMENTS_PER_SHARD = 65_536
_SHARDS_SCHEMA = (
    "part int, number int, file string, bytes long, sha256 string, id_bytes int, n_tokens long, "
    "doc_ids array<long>, offsets array<long>"
)


def write_token_store(
    docs: DataFrame,
    output: Output,
    tokenizer_path: str | Path,
    eos_id: int,
    shard_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, write shards in ``doc_id`` order, and return the manifest.

    Token ids use two bytes if the vocabulary fits, otherwise four. A shard is closed once it reaches
    ``shard_bytes``, but a document is never split across frames. Null or empty text yields only
    ``eos_id``. Rows are not deduplicated: ``doc_id`` ties are ordered by text hash, and nulls sort last.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = shard_folder(output)
    shard_type = ddl_to_arrow_type(_SHARDS_SCHEMA)
    tokenizer = TokenizerFile(spark, tokenizer_path)
    id_bytes = 2 if max(len(tokenizer.token_lengths) - 1, eos_id) < 1 << 16 else 4
    eos_bytes = eos_id.to_bytes(id_bytes, "little")

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for rows in slice_by_size(batch["text"]):
                ids, bounds = tokenizer.encode(batch["text"][rows])
                documents = np.split(ids.astype(f"<u{id_bytes}"), bounds[1:-1])
                yield from zip(
                    batch["doc_id"][rows].to_pylist(),
                    (doc.tobytes() + eos_bytes for doc in documents),
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        documents = encode_documents(batches)
        for shard_index, first_doc in enumerate(documents):
            with StagedShard(folder) as shard:
                writer, doc_ids, offsets = FrameWriter(shard.write), [], [0]
                for doc_id, content in islice(
                    chain([first_doc], documents), _MAX_DOCUMENTS_PER_SHARD
                ):
                    writer.add(content)
                    doc_ids.append(doc_id)
                    offsets.append(offsets[-1] + len(content) // id_bytes)
                    if shard.size >= shard_bytes:
                        break
                writer.finish()
                file_info = shard.commit(
                    f"tokens-{partition_id:06d}-{shard_index:04d}", ".zst"
                )
            manifest_row = (
                partition_id,
                shard_index,
                *file_info,
                id_bytes,
                offsets[-1],
                doc_ids,
                offsets[:-1],
            )
            yield pa.RecordBatch.from_struct_array(pa.array([manifest_row], shard_type))

    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    partitioned = project(docs, "text", doc_id="bigint(doc_id)").repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    shards = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _SHARDS_SCHEMA
        )
    )
    return output.table(MANIFEST, _with_token_offsets(shards))


def _with_token_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's global token offset as ``start``, using a prefix sum of per-partition totals."""
    totals = dict(sorted(shards.groupBy("part").sum("n_tokens").collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    joined = shards.join(
        broadcast(
            create_parameter_table(shards.sparkSession, offsets, "part int, start long")
        ),
        "part",
    )
    return with_columns(
        joined,
        start="start + sum(n_tokens) OVER (PARTITION BY part ORDER BY number) - n_tokens",
    )


def read_token_store(
    output: Output, doc_filter: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Return the ``doc_id``, global token offset ``start`` and ``token_ids`` of each stored document.

    If ``doc_filter``, a table of ``doc_id``, is given, only matching frames are read and decompressed.
    Null, duplicate and unknown ids in the filter are ignored. A corrupt frame fails the job.
    If ``packed`` is true, token ids are returned as little-endian int32 bytes instead of an array.
    """
    folder = shard_folder(output)
    shards = read_committed_manifest(output).select(
        "file", "id_bytes", "start", "doc_ids", "offsets"
    )
    shards = with_columns(shards, frames="sequence(0, size(doc_ids) - 1)")
    if doc_filter is not None:
        entries = project(
            shards,
            "file",
            "id_bytes",
            "start",
            entry="explode(arrays_zip(frames, doc_ids, offsets))",
        )
        requested_ids = project(doc_filter, wanted_id="doc_id")
        matched = entries.join(requested_ids, expr("entry.doc_ids = wanted_id"), "semi")
        matched = aggregate(
            matched,
            ["file", "id_bytes", "start"],
            entries="sort_array(collect_list(entry))",
        )
        shards = matched.selectExpr(
            "file",
            "id_bytes",
            "start",
            "entries.doc_ids",
            "entries.offsets",
            "entries.frames",
        )

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, id_bytes, start, doc_ids, offsets, frame_indices in rows:
            with open_shard(folder, name) as file:
                reader = FrameReader(file)
                for doc_id, offset, frame_index in zip(doc_ids, offsets, frame_indices):
                    ids = np.frombuffer(
                        reader.read(frame_index), f"<u{id_bytes}"
                    ).astype("<i4")
                    yield doc_id, start + offset, ids.tobytes() if packed else ids

    partitioned = shards.repartition(get_shuffle_partitions(output.spark))
    return map_rows(
        partitioned,
        read_partition,
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )
