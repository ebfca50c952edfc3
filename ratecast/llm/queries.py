"""Predefined queries over a directory of corpus tables. Each query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from ratecast.llm.decontamination import contamination_report
from ratecast.llm.documents import WHITESPACE_CHARS, text_or_empty
from ratecast.llm.exact_dedup import find_exact_duplicates
from ratecast.llm.line_dedup import LineDedupConfig, drop_common_lines
from ratecast.llm.mixing import mix_sources
from ratecast.llm.near_dedup import find_near_duplicates
from ratecast.llm.quality import score_documents, train_classifier
from ratecast.llm.substring_dedup import drop_repeated_passages
from ratecast.llm.token_store import (
    read_token_store,
    compute_token_checksums,
    write_token_store,
)
from ratecast.sources.tables import get_table_path
from ratecast.sources.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third of the corpus excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the holdout set."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def store_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, read it back and return per-document checksums, with its path in the ``store`` column.

    ``out_dir`` defaults to a new directory in the shared workspace, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    store_dir = out_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_store(
        docs,
        store_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    return compute_token_checksums(
        read_token_store(docs.sparkSession, store_dir)
    ).withColumn("store", lit(store_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text."""
    return contamination_report(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with smoothed source weights, returning one row per sample."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    ).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(_read_texts(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the holdout labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_documents(
        docs, train_classifier(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's start offset, token count and checksum."""
    return store_tokens(_read_texts(spark, data_dir), out_dir).drop("store")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return total and removed word counts and a hash of the whitespace-normalized result."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", " ")
    )
    deduplicated = drop_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop common lines from all but their last document; return total and dropped line counts and a hash of the result."""
    deduplicated = drop_common_lines(
        _read_texts(spark, data_dir), LineDedupConfig(keep_last=True)
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
