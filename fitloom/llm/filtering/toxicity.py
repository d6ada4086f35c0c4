"""Score document toxicity with an ordinal regression model over term-presence features."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from fitloom.llm.common.batches import add_columns, add_columns_per_row
from fitloom.llm.common.scratch import scratch_tables
from fitloom.llm.filtering.ordinal import fit_cumulative_logit, sigmoid
from fitloom.operators.columns import aggregate, project

_TERM = re.compile(r"\w+")
# Log-likelihood ratio (LLR) thresholds for selecting a term as a feature (p = 1e-4) and as an abuse marker (p = 1e-6).
_FEATURE_LLR_THRESHOLD = 15.1
_MARKER_LLR_THRESHOLD = 24.0


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with shared term ``weights`` and ``thresholds`` that separate adjacent ``grades``."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]

    def score(self, docs: DataFrame, toxic_threshold: float = 0.5) -> DataFrame:
        """Score the full ``text`` of each document without a shuffle.

        Adds ``grade_probabilities`` (in grade order), ``expected_severity``, ``toxic_probability``
        (probability of a grade above 0), and ``toxic`` (true if that is at least ``toxic_threshold``).
        A null or empty text gets the same probabilities as a text with no in-vocabulary terms.
        """
        is_toxic_grade = np.array(self.grades) > 0

        def score_batch(texts: pa.Array) -> tuple:
            matched_terms = (
                self.weights.keys() & _extract_terms(text) for text in texts.to_pylist()
            )
            scores = np.array(
                [sum(sorted(map(self.weights.get, terms))) for terms in matched_terms],
                float,
            )
            exceedance_probs = sigmoid(
                scores[:, None] - np.array([-np.inf, *self.thresholds, np.inf])
            )
            grade_probs = -np.diff(exceedance_probs)
            toxic_probs = grade_probs @ is_toxic_grade
            return (
                grade_probs.tolist(),
                grade_probs @ self.grades,
                toxic_probs,
                toxic_probs >= toxic_threshold,
            )

        ddl = "grade_probabilities array<double>, expected_severity double, toxic_probability double, toxic boolean"
        return add_columns(docs, ["text"], ddl, score_batch)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    *,
    split_at: tuple[int, ...] = (),
    max_rows: int = 40_000,
    max_terms: int = 4_096,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a severity model on at most ``max_rows`` labelled documents, sampled by ``doc_id`` hash.

    ``grade_col`` names an integer column of ``labels``, where 0 means non-toxic. The features are up
    to ``max_terms`` case-folded terms that are most significantly overrepresented in toxic documents.

    Use ``split_at`` to refine binary labels: a toxic document's grade increases by one for each
    threshold reached by its count of distinct markers (terms strongly associated with abuse).

    Labels with a null id, a null grade or no matching document are ignored. Duplicate ids are
    deduplicated by taking the maximum grade and text. If only one grade remains, the model always
    predicts that grade; if none remains, it always predicts 0.
    """
    deduped_labels = aggregate(
        labels.dropna(subset=["doc_id", grade_col]),
        ["doc_id"],
        grade=f"int(max({grade_col}))",
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(_sample_by_hash(deduped_labels, max_rows)), "doc_id"
    )
    labelled_docs = aggregate(labelled_docs, ["doc_id", "grade"], text="max(text)")
    with scratch_tables(docs.sparkSession) as materialize:
        examples = add_columns_per_row(
            labelled_docs,
            ["text"],
            "terms array<string>",
            lambda text: (list(_extract_terms(text)),),
        )
        examples = materialize(examples.select("grade", "terms"))
        llr_by_term = _select_toxic_terms(examples, max_terms)
        patterns = _count_feature_patterns(examples, list(llr_by_term))

    feature_lists = patterns["features"].combine_chunks()
    grades = patterns["grade"].to_numpy()
    row_indices = pc.list_parent_indices(feature_lists).to_numpy()
    feature_indices = feature_lists.flatten().to_numpy()
    marker_counts = np.bincount(
        row_indices,
        (np.array(list(llr_by_term.values())) >= _MARKER_LLR_THRESHOLD)[
            feature_indices
        ],
        len(grades),
    )
    grades = grades + (grades > 0) * np.searchsorted(
        sorted(split_at), marker_counts, "right"
    )
    grades, ranks = np.unique(grades, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel({}, (), tuple(grades.tolist()) or (0,))
    counts = patterns["count"].to_numpy()
    weights, thresholds = fit_cumulative_logit(
        row_indices, feature_indices, ranks, counts, len(llr_by_term), penalty
    )
    return SeverityModel(
        dict(zip(llr_by_term, weights.tolist())),
        tuple(thresholds.tolist()),
        tuple(grades.tolist()),
    )


def _sample_by_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` labels with the lowest id hashes, prefiltering so only about twice as many are sorted."""
    max_hash = (
        min(2**64 * (2 * sample_size + 100) // max(labels.count(), 1), 2**64 - 1)
        - 2**63
    )
    return (
        labels.filter(f"xxhash64(doc_id) <= {max_hash}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )


def _extract_terms(text: str | None) -> set[str]:
    return set(_TERM.findall((text or "").casefold()))


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms associated with toxicity and their LLR statistics, highest first."""
    n_total, n_toxic = aggregate(
        examples, total="count(*)", harmful="count_if(grade > 0)"
    ).first()
    occurrences = project(examples, "grade", term="explode(terms)")
    term_counts = aggregate(
        occurrences, ["term"], n="count(*)", bad="count_if(grade > 0)"
    )

    def log_likelihood_sql(successes: str | int, trials: str | int) -> str:
        cells = (successes, f"{trials} - ({successes})")
        return " + ".join(
            f"if({cell} = 0, 0D, ({cell}) * ln(({cell}) / ({trials})))"
            for cell in cells
        )

    alt_log_likelihood = f"{log_likelihood_sql('bad', 'n')} + {log_likelihood_sql(f'{n_toxic} - bad', f'{n_total} - n')}"
    candidates = term_counts.filter(f"bad >= 2 AND bad * {n_total} > n * {n_toxic}")
    scored_terms = project(
        candidates,
        "term",
        evidence=f"2 * ({alt_log_likelihood} - ({log_likelihood_sql(n_toxic, n_total)}))",
    )
    top_terms = (
        scored_terms.filter(f"evidence >= {_FEATURE_LLR_THRESHOLD}")
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return dict(top_terms.collect())


def _count_feature_patterns(examples: DataFrame, vocabulary: list[str]) -> pa.Table:
    """Return the ``count`` of each distinct ``grade`` and ``features`` combination, in deterministic order."""
    term_to_index = {term: index for index, term in enumerate(vocabulary)}

    def index_terms(terms: list[str]) -> tuple[list[int]]:
        return (sorted(term_to_index[term] for term in term_to_index.keys() & terms),)

    patterns = (
        add_columns_per_row(examples, ["terms"], "features array<int>", index_terms)
        .groupBy("grade", "features")
        .count()
    )
    return patterns.orderBy("grade", "features").toArrow()
