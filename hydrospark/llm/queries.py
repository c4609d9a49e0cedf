"""Queries of (spark, root) that apply the text operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from hydrospark.llm import (
    bpe, decontaminate, filter_audit, html_text, line_dedup, near_dedup, passages, pii, quality, sharding, suffixes, token_counts, whitening,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line is alike."""
    return line_dedup.report_repeated_lines(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and credentials in every document."""
    return pii.find_personal_data(_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a digest of the words that no earlier document's passage covers."""
    return passages.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stand in two documents."""
    return suffixes.find_shared(_table(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return bpe.digest_tokens(_table(spark, root, "documents"), rank_file())


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.judge(_table(spark, root, "documents"), language="lang")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document is in."""
    return near_dedup.find_classes(_table(spark, root, "documents"))


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, root, "pages"))


def piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 4,096 tokens."""
    return token_counts.count_tokens(_table(spark, root, "documents"), piece_model())


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove, per language, in each of their orders."""
    labels = _table(spark, root, "labels").select(F.col("doc_id").alias("key"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_orders(filter_audit.failed_filters(_table(spark, root, "documents")), labels)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The place of every usable embedding on the eight leading components."""
    return whitening.whiten(_table(spark, root, "embeddings").select("vec_id", whitening.on_grid(F.col("embedding")).alias("vector")))
