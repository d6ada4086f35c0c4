"""Exact substring deduplication of a corpus, using suffix automata over reference shards.

Candidate passages are partitioned into reference shards of bounded size, and executors build a
suffix automaton for each shard. Every passage is matched against its shard's automaton, and its
matching statistics give the maximal repeated spans.

Automata are broadcast, those of the most frequent passages first, up to ``BROADCAST_WORDS`` reference
words, and their passages are matched without a shuffle. Passages of the remaining shards are shuffled
to the partition that builds their automaton. Both strategies produce the same spans.

A value is copied several times between task output and broadcast. The automata are therefore stored,
then collected and broadcast one small batch at a time, and released once the spans are materialized.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fitloom.llm.common.batches import add_columns_per_row, map_rows
from fitloom.llm.common.scratch import Store, scratch_tables
from fitloom.llm.common.texts import attach, broadcast_if_small, distinct_texts
from fitloom.llm.common.words import word_hashes
from fitloom.llm.dedup.passage_routing import route_passages
from fitloom.llm.dedup.suffix_automaton import build_automaton, matching_statistics
from fitloom.operators.columns import aggregate, with_columns
from fitloom.runtime import ConfigurableLimit, materialize, repartition_by_keys

# Average reference words per shard, and maximum reference words across all broadcast shards.
SHARD_WORDS = ConfigurableLimit("spark.fitloom.llm.shardWords", 20_000)
BROADCAST_WORDS = ConfigurableLimit("spark.fitloom.llm.broadcastWords", 1_000_000)
# Automata are collected and broadcast in batches of about this many reference words.
_BROADCAST_BATCH_WORDS = 100_000

_SPANS_SCHEMA = "node long, start int, stop int"


class _Passage(NamedTuple):
    shard: int
    lane: int
    is_reference: bool
    node: int
    start: int
    copies: int
    text: bytes


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs elsewhere in the corpus.

    Repeats are detected on the original input and all occurrences are removed, including within one
    text. Words are split on ASCII whitespace and compared by 64-bit hashes. Adds ``removed_spans``
    (maximal, sorted ``start`` and ``stop`` word positions), ``n_words``, ``n_removed`` and ``kept_text``,
    which preserves the spacing of the remaining words. Null texts and texts shorter than the window are
    unchanged. Duplicate rows count as repeats, ids are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with scratch_tables(docs.sparkSession) as store:
        texts = store(distinct_texts(docs.select("text"), copies="count(*)"))
        sharded_passages = _assign_shards(route_passages(texts, window, store))
        with _broadcast_automata(sharded_passages, store) as automata:
            spans = _match_passages(sharded_passages, automata, window)
            spans_by_text = aggregate(
                spans,
                ["node"],
                removed_spans="sort_array(collect_list(struct(start, stop)))",
            )
            spans_by_text = materialize(
                spans_by_text.join(texts.select("node", "key"), "node")
            )
    with_spans = attach(
        docs,
        broadcast_if_small(spans_by_text, "64 + 32 * size(removed_spans)"),
        removed_spans="array()",
    )
    ddl = "removed_spans array<struct<start: int, stop: int>>, n_words long, n_removed long, kept_text string"
    return add_columns_per_row(
        with_spans,
        ["binary(text)", "removed_spans.start", "removed_spans.stop"],
        ddl,
        _remove_spans,
    )


def _partition_and_sort(passages: DataFrame, lane_sql: str) -> DataFrame:
    partitioned = repartition_by_keys(
        with_columns(passages, lane=lane_sql).select(*_Passage._fields),
        ["shard", "lane"],
    )
    return partitioned.sortWithinPartitions("shard", "lane", desc("is_reference"))


@contextmanager
def _broadcast_automata(
    dealt: DataFrame, store: Store
) -> Iterator[dict[int, Broadcast]]:
    """Map each shard within the broadcast limit to the broadcast holding its automaton, and destroy them on exit."""

    def build_automata(rows: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        for shard, references in groupby(
            map(_Passage._make, rows), attrgetter("shard")
        ):
            yield shard, _build_reference_automaton(references)

    batches = _plan_broadcast_batches(dealt)
    automata = {}
    references = dealt.filter(
        f"is_reference AND shard <= {max(map(max, batches), default=-1)}"
    )
    automata_df = store(
        map_rows(
            _partition_and_sort(references, "0"),
            build_automata,
            "shard long, automaton binary",
        )
    )
    with ExitStack() as stack:
        for shards in batches:
            batch_df = automata_df.filter(f"shard BETWEEN {shards[0]} AND {shards[-1]}")
            broadcast = dealt.sparkSession.sparkContext.broadcast(
                dict(batch_df.collect())
            )
            stack.callback(broadcast.destroy)
            automata |= dict.fromkeys(shards, broadcast)
        yield automata


def _match_passages(
    dealt: DataFrame, automata: dict[int, Broadcast], window: int
) -> DataFrame:
    """Match each passage against its shard's automaton and return the repeated spans."""
    last_broadcast_shard = max(automata, default=-1)
    map_side_df = dealt.filter(f"shard <= {last_broadcast_shard}")
    shuffle_df = dealt.filter(f"shard > {last_broadcast_shard}")

    def match_with_broadcast(rows: Iterator[tuple]) -> Iterator[tuple]:
        for passage in map(_Passage._make, rows):
            yield from _repeated_spans(
                automata[passage.shard].value[passage.shard], passage, window
            )

    def build_and_match(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (_, _, is_reference), group in groupby(
            map(_Passage._make, rows), lambda passage: passage[:3]
        ):
            if is_reference:
                group = list(group)
                automaton = _build_reference_automaton(group)
            for passage in group:
                yield from _repeated_spans(automaton, passage, window)

    lane_sql = "explode(if(is_reference, sequence(0, lanes - 1), array(pmod(hash(node, start), lanes))))"
    map_side_spans = map_rows(
        with_columns(map_side_df, lane="0").select(*_Passage._fields),
        match_with_broadcast,
        _SPANS_SCHEMA,
    )
    return map_side_spans.union(
        map_rows(
            _partition_and_sort(shuffle_df, lane_sql), build_and_match, _SPANS_SCHEMA
        )
    )


def _assign_shards(passages: DataFrame) -> DataFrame:
    """Add each passage's ``n_words`` and a ``shard`` hashed from its ``home``. Popular passages get the lowest shard ids."""
    with_counts = with_columns(
        passages, n_words="octet_length(text) - octet_length(replace(text, ' ')) + 1"
    )
    totals = dict(
        with_counts.filter("is_reference")
        .groupBy("is_popular")
        .sum("n_words")
        .collect()
    )
    n_popular, n_other = (
        totals.get(is_popular, 0) // SHARD_WORDS.of(passages.sparkSession) + 1
        for is_popular in (True, False)
    )
    shard_sql = f"if(is_popular, pmod(xxhash64(home), {n_popular}), {n_popular} + pmod(xxhash64(home), {n_other}))"
    return with_columns(with_counts, shard=shard_sql, text="binary(text)")


def _plan_broadcast_batches(dealt: DataFrame) -> list[list[int]]:
    """Return the leading shards that together fit the broadcast limit, in order and batched by actual word count."""
    max_words = BROADCAST_WORDS.of(dealt.sparkSession)
    words_per_shard = SHARD_WORDS.of(dealt.sparkSession)
    max_shards = max_words // words_per_shard + 2
    sizes = sorted(
        dealt.filter(f"is_reference AND shard < {max_shards}")
        .groupBy("shard")
        .sum("n_words")
        .collect()
    )
    cumulative_words = dict(
        zip((shard for shard, _ in sizes), accumulate(words for _, words in sizes))
    )
    eligible = (
        shard for shard, words in cumulative_words.items() if words <= max_words
    )
    return [
        list(shards)
        for _, shards in groupby(
            eligible, lambda shard: cumulative_words[shard] // _BROADCAST_BATCH_WORDS
        )
    ]


def _build_reference_automaton(references: Iterable[_Passage]) -> bytes:
    return build_automaton(
        (word_hashes(passage.text), passage.copies) for passage in references
    )


def _repeated_spans(
    automaton: bytes, passage: _Passage, window: int
) -> Iterator[tuple[int, int, int]]:
    match_lengths = matching_statistics(automaton, word_hashes(passage.text))
    # A match is maximal when the next word does not extend it.
    for last_index in np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, append=0) <= 0)
    ).tolist():
        stop = passage.start + last_index + 1
        yield passage.node, stop - int(match_lengths[last_index]), stop


def _remove_spans(text: bytes | None, starts: list[int], stops: list[int]) -> tuple:
    """Merge sorted spans and remove their words from the text, along with each word's trailing whitespace."""
    spans = []
    for start, stop in zip(starts, stops):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    byte_values = np.frombuffer(b" " + (text or b""), np.uint8)
    is_whitespace = (byte_values == 32) | (byte_values - 9 < 5)
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(byte_values) - 1
    )
    if spans:
        bounds = [0, *offsets[np.ravel(spans)], len(text)]
        text = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        ).rstrip()
    return spans, len(offsets) - 1, sum(stop - start for start, stop in spans), text
