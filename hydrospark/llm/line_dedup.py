"""Removal of lines that the corpus already has, up to one edit.

Two lines are alike if they are equal or one inserted, deleted or replaced
character apart.  Such lines share a variant with one character deleted, so
equal variants are joined; then the characters of each pair are compared.  Of
the lines that are alike the earliest stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hydrospark.llm.words import as_long, mix, text_slices
from hydrospark.session import materialize, ship_package

#: By default, shorter lines are alike only if they are equal: one edit may turn a word into another.
SHORTEST = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def variant_hashes(line: str) -> tuple[np.uint64, np.ndarray]:
    """The hash of a line, and those of the line without its first, second ... character."""
    codes = mix(np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64))
    powers = np.full(len(codes) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:-1], dtype=np.uint64)])
    # What follows the deleted character moves up by one place, that is, down by one power.
    ahead = np.concatenate([np.cumsum((codes[1:] * powers[:-2])[::-1], dtype=np.uint64)[::-1], np.zeros(1, np.uint64)]) if len(codes) > 1 else np.zeros(len(codes), np.uint64)
    return mix(sums[-1:])[0], mix(sums[:-1] + ahead)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Variants of the asked-for lines.

    ``kind`` 0 is a line itself, 1 a deletion that may equal another line, and
    2 a deletion at a place, which lines with another character there share.
    """
    for batch in text_slices(batches):
        owner, number, kinds, keys = [], [], [], []
        for at, (text, asked) in enumerate(zip(batch.column("text").to_pylist(), batch.column("asked").to_pylist(), strict=True)):
            lines = text.split("\n") if asked else []
            for line, side in {(one["line"], one["side"]) for one in asked or ()}:
                whole, deleted = variant_hashes(lines[line])
                half = (len(deleted) - 1) // 2
                placed = mix(deleted + (np.arange(len(deleted), dtype=np.uint64) + np.uint64(1)) * _BASE)
                edited = slice(None, len(deleted) - half) if side else slice(half, None)  # the half that is not shared
                deleted, placed = deleted[edited], placed[edited]
                new = np.concatenate([[True], deleted[1:] != deleted[:-1]])  # within a run of one character all deletions are equal
                keys += [np.array([whole]), deleted[new], placed]
                kinds += [np.zeros(1, np.int8), np.ones(int(new.sum()), np.int8), np.full(len(placed), 2, np.int8)]
                size = 1 + int(new.sum()) + len(placed)
                owner.append(np.full(size, at))
                number.append(np.full(size, line, np.int32))
        if owner:
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["id", "row"]).take(pa.array(np.concatenate(owner))).columns, pa.array(np.concatenate(number)),
                 pa.array(np.concatenate(kinds)), as_long(np.concatenate(keys))], ["id", "row", "line", "kind", "variant"])


def _halves(line: Column, length: Column) -> Column:
    """Hashes of a line's first (``side`` 0) and last half; lines one edit apart share the half without the edit."""
    sizes = (F.floor(length / 2).cast("int"), F.floor((length - 1) / 2).cast("int"))
    return F.array_distinct(F.array(*(F.struct(F.xxhash64(F.lit(side), size, half).alias("half"), F.lit(side).alias("side")) for size in sizes
                                      for side, half in enumerate((F.substring(line, F.lit(1), size), F.substring(line, length - size + 1, size))))))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The later line of each pair of places whose characters are one edit apart."""
    pairs = materialize(pairs)
    asked = pairs.select(F.explode(F.array("first", "other")).alias("place")).distinct()
    lines = (texts.join(asked.withColumn("row", F.col("place.row")), "row").dropDuplicates(["place"])
             .select("place", F.get(F.split("text", "\n"), F.col("place.line")).alias("content")))
    return (pairs.join(lines.toDF("first", "a"), "first").join(lines.toDF("other", "b"), "other")
            .filter(F.levenshtein("a", "b", 1) >= 0).select("first").distinct())


def _repeated_lines(docs: DataFrame, key: str, text: str, shortest: int) -> DataFrame:
    """Each row as ``doc``, its ``text``, and ``repeated``: the numbers (from 0) of the lines that an earlier line is alike.

    ``repeated`` is null where there are none.

    A line that very many documents have is reduced to its earliest place
    before the shuffle.  Only lines that share a half with another one have
    their variants joined.
    """
    ship_package(docs.sparkSession)
    marked = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"))
    texts = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, row long"
    lines = (texts.select("id", "row", F.posexplode(F.split("text", "\n")).alias("line", "content"))
             .filter(F.trim("content", F.lit(" \t\n\u000b\f\r")) != ""))
    place = F.struct("id", "row", "line")
    length = F.length("content")
    lines = lines.select(place.alias("place"), F.xxhash64("content").alias("h1"), F.xxhash64(F.lit(1), "content").alias("h2"),
                         F.when(length >= shortest, _halves(F.col("content"), length)).alias("halves"))
    distinct = materialize(lines.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.first("halves").alias("halves")))

    halves = distinct.select("first", F.inline("halves"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    asked = materialize(halves.join(shared, "half").groupBy("first.row").agg(F.collect_set(F.struct("first.line", "side")).alias("asked")))
    variants = (texts.join(asked, "row").select("id", "row", "text", "asked")
                .mapInArrow(_variants, f"{kind}, line int, kind byte, variant long").select(place.alias("place"), "kind", "variant"))
    group = F.when(F.col("kind") == 2, F.lit(2)).otherwise(F.lit(0)).alias("group")
    variants = variants.select("place", "kind", "variant", group)
    earliest = variants.groupBy("variant", "group").agg(
        F.min(F.when(F.col("kind") != 1, F.col("place"))).alias("whole"), F.min(F.when(F.col("kind") == 1, F.col("place"))).alias("deleted"),
        F.count(F.lit(1)).alias("n")).filter("n > 1 and whole is not null and (group = 2 or deleted is not null)").drop("n")
    other = F.when(F.col("kind") == 0, F.col("deleted")).otherwise(F.col("whole"))
    near = _verified(variants.join(earliest, ["variant", "group"]).select(F.col("place").alias("first"), other.alias("other"))
                     .filter("other < first").distinct(), texts)

    alike = distinct.join(near.withColumn("near", F.lit(True)), "first", "left").filter("first < last or near").select("h1", "h2", "first", "near")
    repeated = (lines.select("place", "h1", "h2").join(alike, ["h1", "h2"]).filter("near or first < place")
                .groupBy("place.row").agg(F.collect_set("place.line").alias("repeated")))
    return marked.join(materialize(repeated), "row", "left").drop("row")


def _kept() -> Column:
    """The text without its repeated lines."""
    lines = F.split("text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeated")
    return F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(F.transform(numbers, lambda at: F.get(lines, at)), "\n"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The rows, with all their columns, without the lines that an earlier line is alike; a null text stays null.

    Lines are in order of key and number.  Those of fewer than ``shortest``
    characters are alike only if they are equal, and those without a word are
    never repeated.  A row without a key comes first; of rows with equal keys
    and texts all keep what one keeps.
    """
    rows = _repeated_lines(docs, key, text, shortest)
    return rows.select(*((_kept() if name == text else F.col("doc")[name]).alias(name) for name in docs.columns))


def report_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per input row: the key, ``n_lines`` (0 for a null text), ``n_removed`` and the ``kept`` text.

    Lines are judged as by :func:`drop_repeated_lines`.
    """
    return _repeated_lines(docs.select(key, text), key, text, shortest).select(
        F.col("doc")[key].alias(key), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_removed"), _kept().alias("kept"))
