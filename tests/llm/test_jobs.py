"""Tests for the corpus jobs on the sample tables, checked against SQL, reference tokenizers and labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest

from fitloom.llm import jobs, sql
from fitloom.llm.filtering.toxicity import fit_severity
from fitloom.llm.web.html_extraction import fit_content_model
from fitloom.operators.columns import with_columns
from tests.llm.support import build_reference_encoding, load_reference_tokenizer
from tests.support.compare import assert_same_rows, to_sorted_pandas, run_sql

SQL_BY_JOB = {
    jobs.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    jobs.page_archive: sql.ARCHIVED_PAGES,
    jobs.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    jobs.repeated_passages: sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def texts(tables):
    return (
        pd.read_parquet(f"{tables}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql(spark, tables, job):
    assert_same_rows(job(spark, tables), run_sql(tables, SQL_BY_JOB[job]))


def test_token_jobs_match_tokenizers_library(spark, tables, texts):
    ids = [
        encoding.ids
        for encoding in load_reference_tokenizer().encode_batch(
            texts, add_special_tokens=False
        )
    ]
    shards = to_sorted_pandas(jobs.token_shards(spark, tables), "doc_id")
    assert shards.start.tolist() == list(
        accumulate((len(doc_tokens) + 1 for doc_tokens in ids[:-1]), initial=0)
    )
    assert shards.ids_crc32.tolist() == [
        zlib.crc32(np.array([*doc_tokens, 2], "<u4")) for doc_tokens in ids
    ]
    counts = to_sorted_pandas(jobs.section_token_counts(spark, tables), "doc_id")
    assert (
        counts.n_tokens.tolist()
        == (shards.n_tokens - 1).tolist()
        == list(map(len, ids))
    )
    assert counts.n_tokens.equals(
        counts.lead_tokens + counts.body_tokens + counts.last_line_tokens
    )


def test_bpe_round_trip_matches_tiktoken(spark, tables, texts):
    actual = to_sorted_pandas(jobs.bpe_round_trip(spark, tables), "doc_id")
    ids = build_reference_encoding().encode_ordinary_batch(texts)
    assert actual.n_tokens.tolist() == list(map(len, ids))
    assert actual.ids_sha256.tolist() == [
        sha256(",".join(map(str, doc_tokens))) for doc_tokens in ids
    ]
    assert actual.decoded_sha256.tolist() == list(map(sha256, texts))


def test_page_texts_match_article_content(spark, tables):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        paragraphs = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, paragraphs))

    pages = pd.read_parquet(f"{tables}/pages.parquet").sort_values("page_id")
    assert to_sorted_pandas(
        jobs.page_texts(spark, tables), "page_id"
    ).text.tolist() == list(map(extract_article, pages.html))


def test_content_model_extracts_held_out_pages_without_semantic_markup(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    model = fit_content_model(pages.where("page_id % 2 = 0"))
    held_out = pages.where("page_id % 2 = 1")
    generic_html_expr = (
        """regexp_replace(html, '<(/?)(article|nav|footer|div)[^>]*>', '<$1div>')"""
    )
    actual, expected = (
        to_sorted_pandas(model.extract(df), "page_id").text
        for df in (with_columns(held_out, html=generic_html_expr), held_out)
    )
    actual, expected = (texts.str.split().map(Counter) for texts in (actual, expected))
    overlap = sum((a & b).total() for a, b in zip(actual, expected))
    assert (
        overlap > 0.99 * expected.map(Counter.total).sum()
        and overlap > 0.9 * actual.map(Counter.total).sum()
    )


def test_line_quality_matches_labels(spark, tables):
    scored = to_sorted_pandas(jobs.line_quality(spark, tables)).merge(
        pd.read_parquet(f"{tables}/labels.parquet")
    )
    assert scored.base_failed.equals(
        (scored.n_words < 50) | (2 * scored.n_repeat_words > scored.n_words)
    )
    assert not scored[scored.base_failed].kept.any()
    assert scored.columns[6:9].tolist() == ["base_failed", "kept", "clean_text"]
    pass_rate = scored[~scored.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.98 and pass_rate[0] < 0.05


def test_detects_toxicity_in_held_out_documents(spark, tables):
    larger_dataset_dir = tables.replace("sf0.01", "sf0.1")
    docs, labels = (
        spark.read.parquet(f"{larger_dataset_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_severity(
        docs,
        labels.where("doc_id % 4 > 0"),
        "toxic",
        split_at=jobs.SEVERITY_TERM_THRESHOLDS,
    )
    held_out = labels.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "quality", "toxic = 1 AS truth"
    )
    scored = to_sorted_pandas(model.score(docs.join(held_out, "doc_id")))
    # Some low-quality documents are labelled toxic even though they no longer contain any abusive words.
    assert scored[scored.truth & (scored.quality == 1)].toxic.mean() > 0.9
    assert (
        scored[scored.truth].toxic.mean() > 0.85
        and scored[scored.toxic].truth.mean() > 0.95
    )
    assert (
        jobs.toxicity_severity(spark, tables).count()
        == spark.read.parquet(f"{tables}/documents.parquet").count()
    )
