"""Predefined corpus jobs. Each applies one operator to an entire table in the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.common.texts import repartition_if_small
from fitloom.llm.common.words import split_words
from fitloom.llm.dedup.jaccard_join import jaccard_join
from fitloom.llm.dedup.substrings import remove_repeats
from fitloom.llm.filtering.decontamination import find_contamination
from fitloom.llm.filtering.line_rules import clean_lines
from fitloom.llm.filtering.text_statistics import add_text_statistics
from fitloom.llm.filtering.toxicity import SeverityModel, fit_severity
from fitloom.llm.tokens import byte_bpe
from fitloom.llm.tokens.attribution import attribute_tokens
from fitloom.llm.tokens.chunks import vocabulary_file
from fitloom.llm.tokens.token_store import read_token_store, write_token_store
from fitloom.llm.web.html_extraction import fit_content_model
from fitloom.llm.web.warc import read_warc, write_warc
from fitloom.operators.columns import with_columns, columns_except, project
from fitloom.sources.output import Output
from fitloom.sources.schemas import Table
from fitloom.sources.tables import read_checked

DOCUMENTS = Table("documents", {"doc_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "toxic": "int"})

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2
# Minimum number of distinct abusive terms for a toxic text to reach grades 2 and 3, respectively.
SEVERITY_TERM_THRESHOLDS = (3, 6)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_checked(spark, folder, DOCUMENTS, ["text"]).select(*DOCUMENTS.columns)


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_checked(spark, folder, PAGES, ["url", "html"]).select(*PAGES.columns)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return read_checked(spark, folder, BENCHMARK, ["text"])


def train_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a severity model with grades 0 to 3 from the binary labels in ``folder``."""
    labels = read_checked(spark, folder, LABELS, ["doc_id"])
    return fit_severity(
        _read_documents(spark, folder),
        labels,
        "toxic",
        split_at=SEVERITY_TERM_THRESHOLDS,
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each document and flag whether it passes the length, repetition and line quality checks."""
    with_stats = add_text_statistics(
        repartition_if_small(_read_documents(spark, folder))
    )
    with_stats = with_columns(
        with_stats, base_failed="n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    )
    cleaned_docs = with_columns(
        clean_lines(with_stats), kept="kept AND NOT base_failed"
    )
    leading_cols = [*with_stats.columns, "kept"]
    return cleaned_docs.select(
        *leading_cols, *columns_except(cleaned_docs, leading_cols)
    ).drop("text")


def section_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document's first sentence, body and last line."""
    lead_length = r"length(regexp_extract(text, r'\A[^.!?\n]*+[.!?]*+\s*+', 0))"
    docs = with_columns(
        repartition_if_small(_read_documents(spark, folder)),
        lead=lead_length,
        n_chars="length(text)",
    )
    docs = with_columns(
        docs, body=r"greatest(lead, n_chars - length(substring_index(text, '\n', -1)))"
    )
    bounds = {
        "lead": ("0", "lead"),
        "body": ("lead", "body"),
        "last_line": ("body", "n_chars"),
    }
    sections = ", ".join(
        f"struct({start} AS start, {stop} AS stop)" for start, stop in bounds.values()
    )
    token_counts = attribute_tokens(
        docs, vocabulary_file(TOKENIZER, tokenizers), f"array({sections})", "majority"
    )
    count_exprs = {
        f"{name}_tokens": f"bigint(section_tokens[{index}])"
        for index, name in enumerate(bounds)
    }
    return project(token_counts, "doc_id", "n_tokens", "n_crossing", **count_exprs)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    matches = find_contamination(
        _read_documents(spark, folder), read_benchmark(spark, folder)
    )
    matches = with_columns(
        matches,
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return matches.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def token_shards(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write seekable token shards, then read them back and return each document's offset and checksum."""
    writer = Output(spark, output)
    write_token_store(
        _read_documents(spark, folder),
        writer,
        vocabulary_file(TOKENIZER, tokenizers),
        END_OF_DOCUMENT,
    )
    stored_tokens = read_token_store(writer, packed=True)
    return project(
        stored_tokens,
        "doc_id",
        "start",
        n_tokens="length(token_ids) DIV 4",
        ids_crc32="crc32(token_ids)",
    )


def page_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each page's record metadata."""
    writer = Output(spark, output)
    write_warc(_read_pages(spark, folder), writer)
    records = read_warc(writer, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.75 on five-word shingles."""
    return (
        jaccard_join(_read_documents(spark, folder))
        .labelled()
        .select("doc_id", "n_shingles", "component_id")
    )


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected severity and flag those with a toxicity probability of at least 0.5."""
    scored_docs = train_severity_model(spark, folder).score(
        repartition_if_small(_read_documents(spark, folder))
    )
    return scored_docs.select(
        "doc_id", "expected_severity", "toxic_probability", "toxic"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicate 35-word passages and compute a digest of the remaining words."""
    deduped_docs = remove_repeats(repartition_if_small(_read_documents(spark, folder)))
    digest = f"sha2(array_join({split_words('kept_text')}, ' '), 256)"
    return project(deduped_docs, "doc_id", "n_words", "n_removed", kept_sha256=digest)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content, removing menus, ads and other boilerplate."""
    pages = repartition_if_small(_read_pages(spark, folder))
    return (
        fit_content_model(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning digests of both results."""
    ranks = byte_bpe.read_ranks(vocabulary_file(MULTILINGUAL_RANKS, tokenizers))
    round_tripped = byte_bpe.round_trip(
        repartition_if_small(_read_documents(spark, folder)), ranks
    )
    return project(
        round_tripped,
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(btrim(to_json(token_ids), '[]'), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


_ALL_JOBS = (
    page_archive,
    page_texts,
    line_quality,
    toxicity_severity,
    benchmark_contamination,
    near_duplicate_classes,
    repeated_passages,
    bpe_round_trip,
    section_token_counts,
    token_shards,
)
JOBS = {job.__name__: job for job in _ALL_JOBS}
