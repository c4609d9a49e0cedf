"""Verifying a shipped raw bundle against its manifest, and loading it.

The manifest is a text file of ``path, lines, sha256`` per bundle file,
separated by tabs or by the two characters backslash and t.  Line counts come
from reading each file as text (gzip is decompressed by the reader); the
checksum is SHA-256 of the stored bytes.  Any mismatch blocks the load.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.sources.raw import RAW_COLUMNS, text_schema


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """(name, lines, sha256) from a bundle manifest, relative file names as written."""
    text = spark.read.text(manifest_path)
    parts = F.split(F.regexp_replace("value", r"\\t", "\t"), "\t")
    return text.where(F.trim("value") != "").select(
        F.trim(parts[0]).alias("name"), F.trim(parts[1]).cast("bigint").alias("lines"),
        F.lower(F.trim(parts[2])).alias("sha256"))


def verify_manifest(spark: SparkSession, bundle_dir: str, manifest_path: str) -> DataFrame:
    """Per file: expected and found line counts and checksums, and a status.

    Status is ``ok``, ``lines_differ``, ``checksum_differs``, ``missing``
    (listed, not found) or ``unlisted`` (found, not listed).
    """
    root = bundle_dir.rstrip("/")
    binary = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    found = binary.select(F.col("path"), F.sha2("content", 256).alias("found_sha256"))
    lines = (spark.read.option("recursiveFileLookup", True).text(root)
             .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("found_lines")))
    base = re.escape(root.rsplit("/", 1)[-1])
    found = found.join(lines, "path", "left").withColumn("name", F.regexp_extract("path", f".*/{base}/(.*)$", 1))
    listed = read_manifest(spark, manifest_path)
    j = listed.join(found, "name", "full")
    status = (F.when(F.col("path").isNull(), "missing")
              .when(F.col("lines").isNull(), "unlisted")
              .when(F.coalesce(F.col("found_lines"), F.lit(0)) != F.col("lines"), "lines_differ")
              .when(F.col("found_sha256") != F.col("sha256"), "checksum_differs")
              .otherwise("ok"))
    return j.select("name", F.col("lines").alias("expected_lines"),
                    F.coalesce("found_lines", F.lit(0)).alias("found_lines"),
                    F.col("sha256").alias("expected_sha256"), "found_sha256", status.alias("status"))


class BundleMismatch(RuntimeError):
    """A bundle file does not match its manifest; nothing was loaded."""


def load_bundle(spark: SparkSession, bundle_dir: str, manifest_path: str, raw_dir: str) -> DataFrame:
    """Verifies the bundle, then writes each feed's JSON Lines as all-text Parquet and declares views.

    Files are expected at ``<bundle>/<feed>/...``.  Returns rows per loaded feed.
    """
    report = verify_manifest(spark, bundle_dir, manifest_path)
    bad = report.where(F.col("status") != "ok").limit(5).collect()
    if bad:
        raise BundleMismatch(f"bundle does not match its manifest: {[tuple(r) for r in bad]}")
    out = None
    for feed, cols in RAW_COLUMNS.items():
        src = f"{bundle_dir.rstrip('/')}/{feed}"
        try:
            df = spark.read.schema(text_schema(cols)).json(src)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                continue
            raise
        df.write.mode("overwrite").parquet(f"{raw_dir.rstrip('/')}/{feed}.parquet")
        loaded = spark.read.schema(text_schema(cols)).parquet(f"{raw_dir.rstrip('/')}/{feed}.parquet")
        loaded.createOrReplaceTempView(feed)
        part = loaded.agg(F.lit(feed).alias("feed"), F.count("*").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out
