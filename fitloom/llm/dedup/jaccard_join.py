"""Exact Jaccard similarity self-join on word shingles, with adaptive prefix filtering.

If two sets share at least ``overlap`` shingles, their first ``m`` common shingles are among the first
``size - overlap + m`` of each, under any global ordering. Each text chooses its own ``m`` by estimated
cost (Wang, Li and Feng, SIGMOD 2012). An inverted index generates candidates with one prefix match,
their extended prefixes are compared, and only pairs with ``m`` matches are verified on the full sets.

A large cluster of near-duplicates would still generate all of its pairs. To avoid this, each text is
first compared only with the leader (most central text) of each posting list, which connects most of
every cluster. The full join then runs only across components, and finds every link that could still
merge two. Members of a large component are compared in rounds of increasing size, and a probe skips
the remaining rounds once it has merged with that component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.llm.common.batches import unused_name
from fitloom.llm.common.scratch import Store, scratch_tables
from fitloom.llm.common.texts import (
    TEXT_KEY,
    attach,
    broadcast_if_small,
    distinct_texts,
)
from fitloom.llm.dedup.components import connected_components
from fitloom.llm.dedup.shingle_order import SimilarityConfig, build_ordered_shingle_sets
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize

# A probe is compared with about this many component members in the first round. Each round grows by this factor.
_ROUND_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class NearDuplicates:
    """The near-duplicate classes (connected components) of ``docs``.

    ``classes`` has one row per distinct text. ``links`` has verified pairs of distinct texts, each
    identified by its smallest id: ``doc_id``, ``other_id`` and ``similarity``. The links connect every
    class, but pairs within a class that was already connected are omitted.
    """

    docs: DataFrame
    classes: DataFrame
    links: DataFrame

    def labelled(self) -> DataFrame:
        """Return every row with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its class.

        Null ids are ignored, so a class with only null ids gets a null ``component_id``.
        """
        classes = broadcast_if_small(self.classes, "96")
        joined = attach(self.docs, classes, n_shingles="0L", component_id="NULL")
        return joined.withColumn(
            "component_id", expr("if(n_shingles = 0, doc_id, component_id)")
        )

    def representatives(self) -> DataFrame:
        """Return one unchanged row per class, choosing the smallest id and breaking ties by text digest."""
        row_key_col = unused_name(self.docs, "_row")

        def row_key_sql(key: str, doc_id: str) -> str:
            return f"concat(hex({key}), coalesce(string({doc_id}), ''))"

        chosen = project(
            self.classes.filter("is_first"),
            **{row_key_col: row_key_sql("key", "component_id")},
        )
        rows = self.docs.withColumn(
            row_key_col, expr(row_key_sql(TEXT_KEY, "doc_id"))
        ).dropDuplicates([row_key_col])
        is_chosen_col = unused_name(rows, "_is_chosen")
        flagged = rows.join(
            with_columns(chosen, **{is_chosen_col: "true"}), row_key_col, "left"
        )
        return flagged.filter(
            rf"{is_chosen_col} OR NOT coalesce(text, '') RLIKE r'[^\x20\x09-\x0D]'"
        ).drop(row_key_col, is_chosen_col)


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> NearDuplicates:
    """Link rows whose ``text`` values meet the Jaccard threshold. Requires an integer ``doc_id``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hashes.
    The threshold is inclusive. A null, empty or blank text has no shingles and forms its own class.
    Duplicate rows and identical texts are joined as a single text. Sharing an id does not link rows,
    and empty input produces empty results.
    """
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select("doc_id", "text")
        texts = store(
            distinct_texts(
                texts, first_id="bigint(min(doc_id))", bytes="first(octet_length(text))"
            )
        )
        sets = store(build_ordered_shingle_sets(texts, similarity, store))
        links, components = _find_links_and_components(
            sets.filter("matches > 0"), similarity, store
        )
        links = materialize(links.select("doc_id", "other_id", "similarity").distinct())
        classes = materialize(
            _assign_class_ids(_with_root(sets.drop("shared"), components), store)
        )
    return NearDuplicates(docs, classes, links)


def _find_links_and_components(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return enough verified links to span the similarity graph, and its connected components."""
    links = store(
        _verify_candidates(
            _find_leader_candidates(sets, similarity, store), sets, similarity
        )
    )
    components = connected_components(links.select("node", "other"), store)
    probes, members = _find_cross_component_probes(
        _with_root(sets, components), similarity, store
    )
    is_candidate = f"(other_size < size OR other_size = size AND other < node) AND {_positional_filter(similarity)}"
    active_probes = probes
    for round_index in sorted(
        row.turn for row in members.select("turn").distinct().collect()
    ):
        candidates = active_probes.join(
            members.filter(f"turn = {round_index}"), ["shingle", "other_root"]
        ).filter(is_candidate)
        new_links = store(_verify_candidates(candidates, sets, similarity))
        if new_links.count():
            links = links.union(new_links)
            components = connected_components(
                components.union(new_links.select("node", "other")), store
            )
            other_roots = project(components, other_root="node", joined_root="root")
            probes_with_roots = _with_root(probes, components).join(
                other_roots, "other_root", "left"
            )
            active_probes = probes_with_roots.filter(
                "root != coalesce(joined_root, other_root)"
            )
    return links, components


def _with_root(sets: DataFrame, components: DataFrame) -> DataFrame:
    return with_columns(
        sets.join(components, "node", "left"), root="coalesce(root, node)"
    )


def _ceil_div(numerator: str, denominator: int) -> str:
    return f"(({numerator} + {denominator - 1}) DIV {denominator})"


def _required_overlap(similarity: SimilarityConfig, size: str, other_size: str) -> str:
    """Return SQL for the minimum overlap at which two sets of these sizes meet the threshold."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return _ceil_div(
        f"{numerator} * (bigint({size}) + {other_size})", numerator + denominator
    )


def _min_required_overlap(similarity: SimilarityConfig) -> str:
    """Return SQL for the overlap a set requires with the smallest set it could match."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return _ceil_div(f"{numerator} * bigint(size)", denominator)


def _prefix(shingles: str, count: str, overlap: str, matches: str | int = 1) -> str:
    """Return SQL for the prefix of ``count`` shared ``shingles`` that must contain the first ``matches`` of an ``overlap``."""
    return f"slice({shingles}, 1, int(greatest({count} - {overlap} + {matches}, 0)))"


def _build_postings(sets: DataFrame, overlap: str) -> DataFrame:
    """Return one row per prefix shingle, where ``rest`` counts that shingle and all later ones in the set."""
    columns = [name for name in sets.columns if name in ("node", "root", "size")]
    prefix = f"posexplode({_prefix('shared', 'size(shared)', overlap)}) AS (position, shingle)"
    exploded = sets.selectExpr(*columns, "size(shared) AS n_shared", prefix)
    return project(exploded, *columns, "shingle", rest="n_shared - position")


def _build_prefix_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set as the smaller (``other``) side of a pair, for which a shorter prefix suffices."""
    postings = _build_postings(sets, _required_overlap(similarity, "size", "size"))
    renames = {name: f"other_{name}" for name in postings.columns if name != "shingle"}
    return postings.withColumnsRenamed(renames | {"node": "other"})


def _positional_filter(similarity: SimilarityConfig) -> str:
    """Return a SQL predicate for whether two sets can meet the threshold if these postings are their first match."""
    return f"least(rest, other_rest) >= {_required_overlap(similarity, 'size', 'other_size')}"


def _find_leader_candidates(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Pair texts with the leader of each posting list they probe: the text with the fewest rarer shingles."""
    leader_sql = (
        "min(struct(other_size - other_rest AS rarer, other_size, other, other_rest))"
    )
    leaders = store(
        aggregate(
            _build_prefix_index(sets, similarity), ["shingle"], best=leader_sql
        ).select("shingle", "best.*")
    )
    candidates = _build_postings(sets, _min_required_overlap(similarity)).join(
        leaders, "shingle"
    )
    return candidates.filter(f"node != other AND {_positional_filter(similarity)}")


def _find_cross_component_probes(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the probes that may match another component, and that component's postings with their round (``turn``).

    A probe joins only one summary row per component in a posting list, which holds the best-case bounds of its postings.
    """
    index = _build_prefix_index(sets, similarity)
    group_keys = ["shingle", "other_root"]
    summaries = aggregate(
        index,
        group_keys,
        other_size="min(other_size)",
        other_rest="max(other_rest)",
        members="count(*)",
    )
    probes = _build_postings(sets, _min_required_overlap(similarity)).join(
        store(summaries), "shingle"
    )
    probes = store(
        probes.filter(
            f"root != other_root AND other_size <= size AND {_positional_filter(similarity)}"
        )
    )
    approx_rank = f"members * (shiftrightunsigned(xxhash64(other), 12) / {2**52})"
    members = index.join(
        store(probes.select(*group_keys, "members").distinct()), group_keys
    )
    members = with_columns(
        members, turn=f"int(log({_ROUND_GROWTH_FACTOR}, greatest({approx_rank}, 1)))"
    )
    return probes.select(*group_keys, "node", "size", "rest"), store(members)


def _filter_by_prefix_matches(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose extended prefixes share at least ``matches`` shingles, as chosen by the probing text."""
    longest_prefix = _prefix(
        "shared",
        "size(shared)",
        _min_required_overlap(similarity),
        similarity.max_matches,
    )
    left = project(
        sets, "node", "size", "matches", n_shared="size(shared)", prefix=longest_prefix
    )
    right = project(
        left,
        other="node",
        other_size="size",
        other_n_shared="n_shared",
        other_prefix="prefix",
    )
    overlap = _required_overlap(similarity, "size", "other_size")
    prefixes = (
        _prefix(f"{side}prefix", f"{side}n_shared", overlap, "matches")
        for side in ("", "other_")
    )
    pairs = (
        candidates.select("node", "other")
        .distinct()
        .join(left, "node")
        .join(right, "other")
    )
    return pairs.filter(
        f"size(array_intersect({', '.join(prefixes)})) >= matches"
    ).select("node", "other")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    left = project(sets, "node", "size", "shared", doc_id="first_id")
    right = project(
        sets,
        other="node",
        other_size="size",
        other_shared="shared",
        other_id="first_id",
    )
    pairs = (
        _filter_by_prefix_matches(candidates, sets, similarity)
        .join(left, "node")
        .join(right, "other")
    )
    with_overlap = with_columns(
        pairs, common="size(array_intersect(shared, other_shared))"
    )
    verified = with_overlap.filter(
        f"common >= {_required_overlap(similarity, 'size', 'other_size')}"
    )
    return project(
        verified,
        "node",
        "other",
        "doc_id",
        "other_id",
        similarity="common / (size - common + other_size)",
    )


def _assign_class_ids(texts: DataFrame, store: Store) -> DataFrame:
    """Assign each text the smallest id in its class, and flag each class's representative with ``is_first``."""
    representatives = store(
        aggregate(
            texts,
            ["root"],
            first="min(struct(first_id IS NULL AS unnamed, first_id, key))",
        )
    )
    joined = texts.join(representatives, "root")
    return project(
        joined,
        "key",
        n_shingles="bigint(size)",
        component_id="first.first_id",
        is_first="key = first.key",
    )
