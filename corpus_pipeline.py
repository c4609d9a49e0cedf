"""From raw documents to token ids for training.

``run`` applies ``STAGES`` in order.  Each stage is written as a table before
the next one reads it, so a lost executor costs at most the stage it ran in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hydrospark.llm import bpe, decontaminate, line_dedup, near_dedup, quality
from hydrospark.llm.queries import rank_file
from hydrospark.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that are too short, repetitive or not prose."""
    return quality.keep_good(docs, language="lang")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes out lines that the corpus has already; a document without a word left goes."""
    return (line_dedup.drop_repeated_lines(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .filter(F.trim("text", F.lit(quality.WHITE)) != ""))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each class of near copies."""
    return near_dedup.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.encode_and_decode(docs, rank_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents that every stage keeps."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
