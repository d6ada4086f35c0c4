"""Extract passages that may contain a repeated window, and assign each a routing key.

Matching every text against every reference shard would be quadratic. Instead, each window has an
anchor (minimizer): its n-gram with the smallest hash. Equal windows have equal anchors, so a window
with a unique anchor is also unique, and the rest only need comparing with windows that share their
anchor. They are co-located by the anchor's ``home``, the key of one text block that contains it.
Adjacent windows usually share that key, so they are shuffled as whole passages.

A hot anchor, such as one in a common line, would cause skew. Its windows are routed again with the
whole window as the anchor. Two of the equal windows then suffice as the reference, and the rest are
only matched against it, spread over a number of salt buckets (``lanes``) that grows with their count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.common.batches import slice_by_size, utf8
from fitloom.llm.common.scratch import Store
from fitloom.llm.common.words import (
    ngram_hashes,
    sliding_argmin,
    word_hashes,
    split_words,
)
from fitloom.operators.columns import aggregate, with_columns, project

# Windows per text block. Anchors found at more than HOT_ANCHOR_THRESHOLD positions are rerouted.
_WINDOWS_PER_BLOCK = 1_024
HOT_ANCHOR_THRESHOLD = 16
PASSAGES_PER_LANE = 256
# Small enough for the working arrays to stay in the CPU cache.
_BATCH_BYTES = 96 << 10

_BLOCK_KEY = f"xxhash64(node, first DIV {_WINDOWS_PER_BLOCK})"
_ROUTING_COLUMNS = ("home", "role", "lanes")


def route_passages(texts: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the passages of stored texts: ``node``, ``copies``, ``start`` word offset, ``text`` and routing columns.

    Every repeated window lies in exactly one passage, and occurs at least twice, counting copies, in
    the ``is_reference`` passages with the same ``home``. Passages shared by many texts are flagged
    ``is_popular``; their references serve multiple ``lanes``.
    """
    full_texts = project(texts, "node", "copies", "text", start="0")
    coarse_routing = {
        "home": f"if(places > {HOT_ANCHOR_THRESHOLD}, 0L, least_home)",
        "role": f"if(places > {HOT_ANCHOR_THRESHOLD}, 'crowded', 'reference')",
        "lanes": "1",
    }
    passages = _route_by_anchor(
        full_texts, window, (window + 2) // 3, coarse_routing, store
    )
    fine_routing = {
        "home": "least_home",
        "role": f"if({_BLOCK_KEY} IN (least_home, greatest_home), 'reference', 'streamed')",
        # Round up to a power of two so that adjacent windows get the same count and stay in one passage.
        "lanes": f"int(pow(2, greatest(ceil(log2(places / {PASSAGES_PER_LANE})), 0)))",
    }
    popular = _route_by_anchor(
        passages.filter("role = 'crowded'").select(full_texts.columns),
        window,
        window,
        fine_routing,
        store,
    )
    combined = with_columns(
        passages.filter("role != 'crowded'"), is_popular="false"
    ).union(with_columns(popular, is_popular="true"))
    return with_columns(combined, is_reference="role = 'reference'").drop("role")


def _route_by_anchor(
    texts: DataFrame,
    window: int,
    ngram_size: int,
    routing: dict[str, str],
    store: Store,
) -> DataFrame:
    """Route windows with a repeated anchor of ``ngram_size`` words, merging consecutive ones on a route into passages."""
    runs = store(_anchor_runs(texts, window, ngram_size))
    anchors = aggregate(
        runs,
        ["anchor"],
        places="count(*)",
        times="sum(copies)",
        least_home=f"min({_BLOCK_KEY})",
        greatest_home=f"max({_BLOCK_KEY})",
    )
    # Materialize first: AQE cannot split a skewed join key when the join reuses an aggregation's shuffle.
    repeated_anchors = store(anchors.filter("times > 1").drop("times"))
    routed = project(
        runs.join(repeated_anchors, "anchor"),
        "node",
        "start",
        "first",
        "count",
        **routing,
    )

    # Gaps and islands: consecutive runs on one route are preceded by the same number of off-route windows.
    over_clause = f"PARTITION BY node, start, {', '.join(_ROUTING_COLUMNS)} ORDER BY first ROWS UNBOUNDED PRECEDING"
    with_gaps = with_columns(
        routed.repartition("node", "start"),
        gap=f"first + count - sum(count) OVER ({over_clause})",
    )
    merged = aggregate(
        with_gaps,
        ["node", "start", *_ROUTING_COLUMNS, "gap"],
        first="min(first)",
        count="int(sum(count))",
    )
    ranges = store(
        aggregate(
            merged,
            ["node", "start"],
            cuts=f"collect_list(struct(first, count, {', '.join(_ROUTING_COLUMNS)}))",
        )
    )

    text_sql = f"array_join(slice(words, cut.first - start + 1, cut.count + {window - 1}), ' ')"
    passage_sql = f"struct(cut.first AS start, {text_sql} AS text, {', '.join(f'cut.{name} AS {name}' for name in _ROUTING_COLUMNS)})"
    tokenized = with_columns(
        texts.join(ranges, ["node", "start"]), words=split_words("text")
    )
    return store(
        tokenized.selectExpr(
            "node", "copies", f"inline(transform(cuts, cut -> {passage_sql}))"
        )
    )


def _anchor_runs(texts: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Return one row per ``anchor`` occurrence, with the ``first`` window that selects it and the window ``count``."""

    def find_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find anchors in the concatenated texts, then discard windows that cross a text boundary."""
        words = list(map(word_hashes, utf8(batch["text"])))
        lengths = np.fromiter(map(len, words), np.int64)
        ngrams = ngram_hashes(np.concatenate(words), ngram_size)
        anchor_positions = sliding_argmin(ngrams, window - ngram_size + 1)
        text_ends = lengths.cumsum()
        row_indices = np.repeat(np.arange(len(words)), lengths)[: len(anchor_positions)]
        valid_windows = np.flatnonzero(
            np.arange(len(anchor_positions)) + window <= text_ends[row_indices]
        )
        run_starts = np.flatnonzero(
            np.diff(anchor_positions[valid_windows], prepend=-1)
        )
        first_windows = valid_windows[run_starts]
        run_rows = batch.drop_columns("text").take(row_indices[first_windows])
        first = (
            run_rows["start"].to_numpy()
            + first_windows
            - (text_ends - lengths)[row_indices[first_windows]]
        )
        count = np.diff(run_starts, append=len(valid_windows))
        new_columns = (
            ngrams[anchor_positions[first_windows]].view(np.int64),
            first.astype(np.int32),
            count.astype(np.int32),
        )
        return pa.record_batch(
            [*run_rows.columns, *new_columns],
            names=[*run_rows.column_names, "anchor", "first", "count"],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_runs(batch[rows])
            for batch in batches
            for rows in slice_by_size(batch["text"], _BATCH_BYTES)
        )

    ddl = "node long, start int, copies long, anchor long, first int, count int"
    return texts.select("node", "start", "copies", "text").mapInArrow(
        process_batches, ddl
    )
