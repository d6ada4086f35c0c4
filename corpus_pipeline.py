"""Turn raw documents into token ids: filter toxicity, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output and the input directory. All stages except
the last preserve the input columns, regardless of their names. Null, empty and blank texts pass
every filter and produce no tokens. Nulls in other columns are preserved, long texts are never
truncated, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from fitloom.functions.sql import quote
from fitloom.llm.common.texts import repartition_if_small
from fitloom.llm.dedup.jaccard_join import jaccard_join
from fitloom.llm.dedup.substrings import remove_repeats
from fitloom.llm.filtering.decontamination import drop_contaminated
from fitloom.llm.jobs import (
    DOCUMENTS,
    MULTILINGUAL_RANKS,
    read_benchmark,
    train_severity_model,
)
from fitloom.llm.tokens import byte_bpe
from fitloom.llm.tokens.chunks import vocabulary_file
from fitloom.operators.columns import project
from fitloom.session import build_session
from fitloom.sources.output import Output
from fitloom.sources.tables import read_checked


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so that operator outputs cannot overwrite them."""
    other_cols = [quote(name) for name in docs.columns if name != "text"]
    return repartition_if_small(docs).select("text", struct(*other_cols).alias("rest"))


def _restore_columns(
    packed_df: DataFrame, docs: DataFrame, **overrides: str
) -> DataFrame:
    """Restore the columns of ``docs``, using the SQL expressions in ``overrides`` where provided."""
    exprs = {"text": "text"} | overrides
    return project(
        packed_df,
        **{name: exprs.get(name, f"rest.{quote(name)}") for name in docs.columns},
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, no rows are dropped.
    """
    return _restore_columns(
        train_severity_model(spark, sf_dir)
        .score(_pack_other_columns(docs))
        .filter("NOT toxic"),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster; duplicates and ties yield one row."""
    return jaccard_join(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word passage, and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified documents. Matches between duplicate rows also count.
    """
    deduped_df = remove_repeats(_pack_other_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return _restore_columns(
        deduped_df,
        docs,
        text="kept_text",
        n_chars="if(n_removed = 0, rest.n_chars, length(kept_text))",
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows, including duplicates, that contain a benchmark word 10-gram or a whole shorter item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` (decoding is lossless)."""
    ranks = byte_bpe.read_ranks(vocabulary_file(MULTILINGUAL_RANKS))
    round_trip_df = byte_bpe.round_trip(
        repartition_if_small(docs.select("doc_id", "text")), ranks
    )
    is_lossless = "decoded = binary(coalesce(text, ''))"
    return project(
        round_trip_df,
        "doc_id",
        "token_ids",
        n_tokens="bigint(size(token_ids))",
        round_trips=is_lossless,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to Parquet under the stage name and read back."""
    writer = Output(spark, output)
    docs = read_checked(spark, sf_dir, DOCUMENTS, ["text"])
    for name, stage in STAGES:
        docs = writer.table(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.input, arguments.output)
