"""Landed per-file documents ``{meta, items[]}`` flattened to one row per item.

A document is one collected unit (a site, or a site and gauge, for one
request period).  Its tags come from ``meta`` or, where ``meta`` lacks them,
from the file's own name ``<site>[_<station>]_<year>`` (as a file name or a
``name=`` folder) and its ``dataset=`` folder.  Item values stay untouched text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_SCHEMA = T.StructType([
    T.StructField("meta", T.StructType([T.StructField(c, T.StringType()) for c in
                                        ["dataset", "site", "station", "q_from", "q_to"]])),
    T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])
NAME_PATTERN = r"(?:name=|/)([0-9A-Za-z]+)(?:_([0-9A-Za-z]+))?_([0-9]{4})(?:\.json|/)"
DATASET_PATTERN = r"dataset=([a-z_]+)"


def flatten_documents(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """One row per item of every document under ``path``: tags, stamp and the other fields."""
    docs = spark.read.schema(DOC_SCHEMA).option("multiLine", multiline).json(path)
    docs = docs.select("meta", "items", F.col("_metadata.file_path").alias("_file"))

    def from_name(i: int):
        v = F.regexp_extract("_file", NAME_PATTERN, i)
        return F.when(v != "", v)

    year = from_name(3)
    rows = docs.select(
        F.coalesce(F.col("meta.dataset"), F.when(F.regexp_extract("_file", DATASET_PATTERN, 1) != "",
                                                  F.regexp_extract("_file", DATASET_PATTERN, 1))).alias("dataset"),
        F.coalesce(F.col("meta.site"), from_name(1)).alias("site"),
        F.coalesce(F.col("meta.station"), from_name(2)).alias("station"),
        F.coalesce(F.col("meta.q_from"), F.concat(year, F.lit("0101"))).alias("q_from"),
        F.coalesce(F.col("meta.q_to"), F.concat(year, F.lit("1231"))).alias("q_to"),
        F.explode("items").alias("item"))
    return rows.select("dataset", "site", "station", "q_from", "q_to", F.col("item")["obsrdt"].alias("obsrdt"),
                       F.map_filter("item", lambda k, v: k != "obsrdt").alias("fields"))
