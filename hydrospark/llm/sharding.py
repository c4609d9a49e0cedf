"""Assignment of rows to shards by jump consistent hashing.

Keys are mapped to ``n`` shards without a ring or table.  Going from n to n + 1
shards moves about one row in n + 1, and only into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from hydrospark.session import ship_package

#: Rows of a shard are numbered in so many blocks, which bounds what one task sorts.
BLOCKS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards - 1``, of each 64-bit key.

    Each key jumps through the shard counts at which it would have moved, and
    stays in the last one below ``shards``.
    """
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target.astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of :func:`jump_hash` over a hash of ``key``; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def assign(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in keys:
            yield pd.Series(jump_hash(part.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    assign.__annotations__ = {"keys": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(assign, "int")(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its shard, its place there, and its shard once one more is added.

    Returns the key column, ``size`` (UTF-8 bytes plus 1; a null text counts as
    empty), ``text_crc32``, ``law`` (always ``key``: only the key and the shard
    count decide), ``shard``, ``slot`` (0, 1, 2 ... within the shard) and
    ``grown_shard``.  Repeated keys share a shard and get slots of their own.
    Other columns are not read.  Texts are never shuffled: only the short
    result rows are, by shard and block, so a shard of any size is numbered by
    many tasks.
    """
    ship_package(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"),
        shard_of(F.col(key), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(BLOCKS)).alias("_block"),
    )
    within = Window.partitionBy("shard", "_block").orderBy(key, "text_crc32", "size")
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("shard", "_block").agg(F.count(F.lit(1)).alias("_rows")).select(
        "shard", "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (rows.withColumn("_place", F.row_number().over(within))
            .join(blocks, ["shard", "_block"])
            .select(key, "size", "text_crc32", "law", "shard",
                    (F.col("_before") + F.col("_place") - 1).cast("long").alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, key: str = "doc_id") -> None:
    """Writes the rows as Parquet in one folder per shard, each by as many tasks as its size asks for."""
    ship_package(docs.sparkSession)
    (docs.withColumn("shard", shard_of(F.col(key), shards)).hint("rebalance", F.col("shard"))
     .write.partitionBy("shard").parquet(path))
