"""Mitigate data skew by splitting groups that are too large for one task into ordered chunks.

A window or join sends all rows of a key to one task, so a key that holds a third of a table
dominates the job's runtime. This module uses a bounded sample to detect skewed keys and choose chunk
boundaries. A row's chunk then depends only on its own values, so the assignment is deterministic
across scans and task retries without persisting or shuffling the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fitloom.functions.sql import literal, quote_all, struct_of, window_spec
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import CHUNK_ROWS, get_shuffle_partitions

CHUNK_ID = "_piece"
TASK_ID = "_task"
IS_OVERLAP = "_is_copy"

# Beyond this count, chunk size grows instead. This bounds the sample, boundary list and any per-chunk table.
MAX_CHUNKS = 20_000
_SAMPLES_PER_CHUNK = 64
# Load is balanced only if each task can hold several chunks.
_CHUNKS_PER_TASK = 8
_FIRST_PIECE = "int(_zone DIV 3)"
_OWN_PIECE = "int((_zone + 1) DIV 3)"
_LAST_PIECE = "int((_zone + 2) DIV 3)"
_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_OPTIONS = f"map('timestampFormat', '{_TIMESTAMP_MICROS_FORMAT}XXXXX', 'timestampNTZFormat', '{_TIMESTAMP_MICROS_FORMAT}')"


@dataclass(frozen=True)
class ChunkBoundaries:
    """Boundaries that split the skewed groups of a table into chunks.

    Each boundary has three markers in ``marks``: the start of the next chunk's lookback, the boundary
    itself, and the end of the previous chunk's lookahead. A row's zone is the number of markers at or
    before it, so zones 1 and 2 surround the first boundary, 4 and 5 the second, and so on.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    marks: tuple[str, ...]
    mark_type: str
    is_long: str
    has_long_ties: bool

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's ``CHUNK_ID``, which increases with the sort order and is 0 in non-skewed groups."""
        return self._send(df, f"array({_OWN_PIECE})")

    def label_last(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK_ID`` as the last chunk that ``overlap`` assigns the row to."""
        return self._send(df, f"array({_LAST_PIECE})")

    def overlap(self, df: DataFrame) -> DataFrame:
        """Like ``label``, but also copy rows near a boundary to the adjacent chunk, flagged ``IS_OVERLAP``."""
        return self._send(
            df,
            f"sequence({_FIRST_PIECE}, {_LAST_PIECE})",
            **{IS_OVERLAP: f"{CHUNK_ID} != {_OWN_PIECE}"},
        )

    def deal(self, chunked_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Repartition each group's chunks to consecutive ``TASK_ID`` values. Also return the window partition keys."""
        num_partitions = get_shuffle_partitions(chunked_df.sparkSession)
        assigned_df = with_columns(
            chunked_df,
            **{
                TASK_ID: f"int(pmod({_group_hash(self.keys)} % {num_partitions} + {CHUNK_ID}, {num_partitions}))"
            },
        )
        return assigned_df.repartitionById(num_partitions, TASK_ID), [
            TASK_ID,
            *self.keys,
            CHUNK_ID,
        ]

    def attach(self, chunked_df: DataFrame, per_chunk_df: DataFrame) -> DataFrame:
        """Broadcast join a table with one row per chunk of the skewed groups. Other groups get nulls."""
        join_keys = [*self.keys, CHUNK_ID]
        lookup_df = with_columns(per_chunk_df, _part=struct_of(join_keys)).drop(
            *join_keys
        )
        return (
            with_columns(chunked_df, _part=struct_of(join_keys))
            .join(broadcast(lookup_df), "_part", "left")
            .drop("_part")
        )

    def with_spans(self, df: DataFrame) -> DataFrame:
        """Add ``CHUNK_ID`` and, for skewed groups, the chunk's position within its group.

        ``_offset``, ``_size`` and ``_length`` count the rows before the chunk, in the chunk and in the group.
        """
        chunked_df = self.label(df)
        sizes_df = aggregate(
            chunked_df.filter(self.is_long), [*self.keys, CHUNK_ID], _size="count(*)"
        )
        spans_df = with_columns(
            sizes_df,
            _offset=f"sum(_size) OVER ({window_spec(self.keys, [CHUNK_ID])}) - _size",
            _length=f"sum(_size) OVER ({window_spec(self.keys)})",
        )
        return self.attach(chunked_df, spans_df)

    def _send(self, df: DataFrame, chunk_ids_sql: str, **extra_exprs: str) -> DataFrame:
        """Compute each row's ``_zone`` and emit one row per chunk ID that ``chunk_ids_sql`` derives from it.

        The binary search is unrolled so that Spark can generate code for it. Exploding, even for a single
        chunk, prevents predicate pushdown into the search, where filters would double in size at every step.
        """
        search_exprs = {
            "_long": self.is_long,
            "_place": struct_of([*self.keys, *self.order]),
        }
        zone = "0"
        for bit in reversed(range(len(self.marks).bit_length())):
            midpoints = literal(f"[{','.join(self.marks[(1 << bit) - 1 :: 2 << bit])}]")
            marker = f"get(from_json({midpoints}, 'array<{self.mark_type}>', {_JSON_OPTIONS}), {zone})"
            zone_col = f"_zone{bit or ''}"
            search_exprs[zone_col], zone = (
                f"2 * {zone} + if(_long AND {marker} <= _place, 1, 0)",
                zone_col,
            )
        chunked_df = with_columns(
            with_columns(df, **search_exprs), **{CHUNK_ID: f"explode({chunk_ids_sql})"}
        )
        return project(chunked_df, *df.columns, CHUNK_ID, **extra_exprs)


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({quote_all(keys)})" if keys else "0L"


def find_chunk_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    before: int = 0,
    after: int = 0,
    at_least: int = 1,
) -> ChunkBoundaries | None:
    """Find boundaries for the groups of ``keys`` that span several chunks.

    Returns None if there are no such groups or the table is small. Overlapping chunks include at least
    ``before`` preceding and ``after`` following rows, provided that ``order_by`` is unique within a
    group. ``at_least`` requests roughly that many chunks even for a small table.
    """
    total_rows = df.count()
    max_rows = CHUNK_ROWS.of(df.sparkSession)
    target_rows = max(total_rows // at_least, _SAMPLES_PER_CHUNK)
    if total_rows <= min(max_rows, target_rows):
        return None

    # Markers are sampled rows, so markers that are k samples apart are at least k rows apart.
    # A longer lookback or lookahead needs more samples per chunk to keep the fraction of copied rows low.
    overlap_rows = before + after
    samples_per_chunk = _SAMPLES_PER_CHUNK + 16 * overlap_rows
    chunk_size = max(
        min(max_rows // _CHUNKS_PER_TASK, target_rows),
        total_rows * samples_per_chunk // (MAX_CHUNKS * _SAMPLES_PER_CHUNK),
        1,
    )
    stride = max(min(chunk_size, samples_per_chunk), overlap_rows)
    sample_df = project(df, *keys, _place=struct_of([*keys, *order_by])).sample(
        min(stride / chunk_size, 1.0), seed=0
    )
    groups_df = aggregate(sample_df, keys, _places="sort_array(collect_list(_place))")
    boundary_indices = f"sequence({stride}, size(_places) - {after + 1}, {stride})"
    skewed_groups_df = project(
        groups_df.filter(f"size(_places) > {2 * stride + after}"),
        hash=_group_hash(keys),
        marks=f"flatten(transform({boundary_indices}, i -> array(_places[i - {before}], _places[i], _places[i + {after}])))",
        tied=f"exists({boundary_indices}, i -> _places[i - {(stride + 1) // 2}] = _places[i])",
    )
    summary = aggregate(
        skewed_groups_df,
        marks=f"transform(sort_array(flatten(collect_list(marks))), mark -> to_json(mark, {_JSON_OPTIONS}))",
        groups="sort_array(collect_set(hash))",
        tied="bool_or(tied)",
    ).first()
    if not summary.marks:
        return None
    is_skewed = f"({_group_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in summary.groups)}))"
    marker_type = sample_df.schema["_place"].dataType.simpleString()
    return ChunkBoundaries(
        tuple(keys),
        tuple(order_by),
        tuple(summary.marks),
        marker_type,
        is_skewed,
        summary.tied,
    )
