"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

In each window of words, the k-gram with the smallest hash is selected as a fingerprint. The selection
depends only on the window, so a window shared by a document and a benchmark item gives both the same
fingerprint at the same offset, and there are no false negatives. Each hit is then extended word by word,
so there are no false positives. See Schleimer, Wilkerson and Aiken, "Winnowing" (SIGMOD 2003).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.llm.common.scratch import scratch_tables
from fitloom.llm.common.texts import (
    TEXT_KEY,
    attach,
    broadcast_if_small,
    repartition_if_small,
)
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize

# Java regex checks explicitly listed characters with a single table lookup, but checks ranges one by one.
_WORD = rf"r'[{digits}{ascii_uppercase}{ascii_lowercase}\x80-\x{{10FFFF}}]+'"
_WORDS = f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD}, 0)"
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Flag the words of each ``text`` that are part of a ``window``-word sequence found in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter
    than the window must match in full. ``ngram_size``, the words per fingerprint, affects only performance.

    ``benchmark`` has ``item_id`` and ``text``. Adds ``n_words``, ``hit_words`` (sorted zero-based
    positions), ``n_hit``, ``item_ids`` (distinct, as sorted strings) and ``contaminated``. Null and empty
    texts in either input have no words, and an empty benchmark matches nothing. An item with a null id
    still matches but is omitted from ``item_ids``. Duplicate rows each get a result. Cost is linear in text length.
    """
    hits = _hits_by_text(docs, benchmark, window, ngram_size)
    with_hits = attach(docs, hits, hit_words="array()", item_ids="array()")
    metrics = {
        "n_words": f"bigint(regexp_count(coalesce(text, ''), {_WORD}))",
        "n_hit": "bigint(size(hit_words))",
        "contaminated": "size(hit_words) > 0",
    }
    return with_hits.withColumns({name: expr(sql) for name, sql in metrics.items()})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Return, unchanged, the rows in which ``find_contamination`` finds no match."""
    hits = _hits_by_text(docs, benchmark, window, ngram_size)
    return docs.join(hits, expr(TEXT_KEY) == hits["key"], "anti")


def winnow(
    df: DataFrame,
    spans: Mapping[int, int],
    keep_columns: list[str],
    **extra_columns: str,
) -> DataFrame:
    """Return the ``position`` and ``fingerprint`` of each k-gram in the ``words`` column with the minimum hash of a span.

    ``spans`` maps each k to the span length that is guaranteed a fingerprint. The output also includes
    ``keep_columns`` and ``extra_columns``, the latter being SQL expressions over ``words`` and the position ``p``.
    """
    # Codegen passes the arrays to each span by reference, which is much faster than a higher-order function.
    hashed = with_columns(df, hashes="transform(words, word -> xxhash64(word))")
    rows = with_columns(
        hashed,
        start=f"explode(sequence(0, greatest(size(hashes) - {min(spans.values())}, 0)))",
    )
    selection_exprs = []
    for ngram_size, span in spans.items():
        # Pack the position into the low bits, so a plain minimum gives both the smallest hash and its leftmost position.
        positions = {
            f"rank_{ngram_size}_{offset + 1}": f"(start + {offset})"
            for offset in range(-1, span - ngram_size + 1)
        }
        ranks = {
            name: f"shiftleft({_ngram_hash(ngram_size, pos)}, {_POSITION_BITS}) | {pos}"
            for name, pos in positions.items()
        }
        (previous_rank, *span_ranks), rows = ranks, with_columns(rows, **ranks)
        min_rank = f"least({', '.join(span_ranks)}, NULL)"
        is_new = f"start = 0 OR {previous_rank} < {min_rank} OR {span_ranks[-1]} = {min_rank}"
        selection_exprs.append(
            f"if(start + {span} <= size(hashes) AND ({is_new}), int({min_rank} & {_POSITION_MASK}), NULL)"
        )
    selected = rows.selectExpr(
        *keep_columns,
        "words",
        "hashes",
        f"posexplode(array({', '.join(selection_exprs)})) AS (kind, p)",
    )
    cases = " ".join(
        f"WHEN {index} THEN {_ngram_hash(ngram_size, 'p')}"
        for index, ngram_size in enumerate(spans)
    )
    return project(
        selected.filter("p IS NOT NULL"),
        *keep_columns,
        position="p",
        fingerprint=f"CASE kind {cases} END",
        **extra_columns,
    )


def _ngram_hash(ngram_size: int, position: str) -> str:
    return f"xxhash64({', '.join(f'get(hashes, {position} + {offset})' for offset in range(ngram_size))})"


def _hits_by_text(
    docs: DataFrame, benchmark: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each contaminated text ``key``, materialized and ready to join."""
    if min(window, ngram_size) < 1:
        raise ValueError("A window and a fingerprint need at least one word.")
    items = project(benchmark, item_id="string(item_id)", words=_WORDS)
    items = with_columns(items, needed=f"least(size(words), {window})").filter(
        "needed > 0"
    )
    lengths = [row.needed for row in items.select("needed").distinct().collect()] or [
        window
    ]
    # Items shorter than ngram_size need their own k-gram size; the rest share the span of the shortest among them.
    spans = {
        min(ngram_size, length): length for length in sorted(lengths, reverse=True)
    }
    context_sql = (
        f"transform(sequence(p - {window - 1}, p + {window - 1}), i -> get(words, i))"
    )
    fingerprints = [
        winnow(
            items.filter(f"least(needed, {ngram_size}) = {size}"),
            {size: span},
            ["item_id", "needed"],
            item_words=context_sql,
        )
        for size, span in spans.items()
    ]
    texts = project(repartition_if_small(docs), "text", key=TEXT_KEY)

    with scratch_tables(docs.sparkSession) as store:
        fingerprints = store(
            reduce(DataFrame.union, fingerprints).drop("position").distinct()
        )
        fingerprint_keys = broadcast_if_small(fingerprints.select("fingerprint"), "16")
        seeds = winnow(with_columns(texts, words=_WORDS), spans, ["key"]).join(
            fingerprint_keys, "fingerprint", "semi"
        )
        seeds = store(
            aggregate(
                seeds, ["key"], seeds="collect_set(struct(position, fingerprint))"
            )
        )

        candidates = texts.join(
            broadcast_if_small(seeds, "64 + 32 * size(seeds)"), "key"
        ).dropDuplicates(["key"])
        seed_sql = f"named_struct('position', p, 'fingerprint', f, 'text_words', {context_sql})"
        seed_contexts = with_columns(candidates, words=_WORDS).selectExpr(
            "key",
            f"inline(zip_with(seeds.position, seeds.fingerprint, (p, f) -> {seed_sql}))",
        )
        fingerprints = broadcast_if_small(
            fingerprints,
            f"{64 + 32 * window} + octet_length(array_join(item_words, ''))",
        )
        hits = materialize(
            _extend_hits(seed_contexts.join(fingerprints, "fingerprint"), window)
        )
    return broadcast_if_small(hits, "64 + 4 * size(hit_words) + 24 * size(item_ids)")


def _extend_hits(seed_hits: DataFrame, window: int) -> DataFrame:
    """Extend each hit in both directions while the words match, and aggregate sufficiently long runs per text."""
    compared = with_columns(
        seed_hits,
        same="zip_with(text_words, item_words, (a, b) -> coalesce(a = b, false))",
    )

    def count_leading_matches(flags: str) -> str:
        return f"int(array_position(array_append({flags}, false), false) - 1)"

    runs = with_columns(
        compared,
        start=f"position - {count_leading_matches(f'reverse(slice(same, 1, {window - 1}))')}",
        stop=f"position + {count_leading_matches(f'slice(same, {window}, {window})')}",
    )
    covered_positions = "flatten(transform(collect_set(struct(start, stop)), run -> sequence(run.start, run.stop - 1)))"
    return aggregate(
        runs.filter("stop - start >= needed"),
        ["key"],
        hit_words=f"sort_array(array_distinct({covered_positions}))",
        item_ids="sort_array(collect_set(item_id))",
    )
