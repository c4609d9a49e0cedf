"""Removal of passages that an earlier document has, by relative Lempel-Ziv parsing.

The reference is the corpus itself, cut into blocks of words at content-selected
places and indexed by the first document that has each block.  Every document
is parsed greedily into factors: runs of blocks that stand in the same order in
one earlier document.  Long factors are duplicate spans.  A passage may also run
across the end of a factor, so windows there are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hydrospark.llm.anchors import GRAM, SPREAD, WINDOW, Anchored, anchor
from hydrospark.llm.words import as_long, list_sizes, run_hashes, sliding, text_slices, word_hashes
from hydrospark.session import materialize, ship_package

HITS = "array<struct<place:int,shift:int,source:bigint>>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of the blocks of each text."""
    for batch in text_slices(batches):
        found = anchor(batch.column("text"))
        at = found.places()
        rows = found.words.rows()[at]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["id", "row"]).take(pa.array(rows)).columns, as_long(found.grams[at]), pa.array((at - found.words.first[rows]).astype(np.int32))],
            ["id", "row", "block", "place"])


def _parse(found: Anchored, hits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which windows (by first word) lie within a factor, and which only hold a block that another document has.

    hits: for each text the blocks that are in several documents, with the
    source (none for the first document) and how far apart the places are.
    """
    flat, rows = hits.flatten(), np.repeat(np.arange(len(hits)), list_sizes(hits))
    place, shift = (flat.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("place", "shift"))
    sourced = flat.field("source").is_valid().to_numpy(zero_copy_only=False)
    source = flat.field("source").fill_null(0).to_numpy(zero_copy_only=False)
    at = place + found.words.first[rows]
    order = np.argsort(at, kind="stable")
    at, rows, shift, source, sourced = (x[order] for x in (at, rows, shift, source, sourced))

    count = len(found.lowest)
    inside = np.zeros(count + 1, np.int64)
    if len(at):
        breaks = np.flatnonzero((np.diff(at) > GRAM) | (np.diff(rows) != 0) | (np.diff(shift) != 0) | (np.diff(source) != 0) | (np.diff(sourced.astype(np.int8)) != 0)) + 1
        first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]]) - 1
        start, end = at[first], at[last] + GRAM - WINDOW + 1
        factor = sourced[first] & (end > start)
        np.add.at(inside, start[factor], 1)
        np.add.at(inside, end[factor], -1)
    covered = np.cumsum(inside)[:count] > 0
    shared = np.full(len(found.grams), np.uint64(2**64 - 1))
    shared[at] = found.grams[at]
    return covered, (sliding(shared, SPREAD, np.minimum) == found.lowest) & (found.lowest > 0) & ~covered


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each window that the factors leave open, 96 bits in two parts."""
    for batch in text_slices(batches):
        found = anchor(batch.column("text"))
        at = np.flatnonzero(_parse(found, batch.column("hits"))[1])
        rows = found.words.rows()[at]
        other = run_hashes(word_hashes(found.words, 1), WINDOW) if len(at) else found.hashes
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["id", "row"]).take(pa.array(rows)).columns, as_long(run_hashes(found.hashes, WINDOW)[at]), pa.array((other[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
             pa.array((at - found.words.first[rows]).astype(np.int32))], ["id", "row", "w1", "w2", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that no duplicate window covers."""
    for batch in text_slices(batches):
        found = anchor(batch.column("text"))
        first, count = found.words.first, len(found.words.starts)
        covered = _parse(found, batch.column("hits"))[0]
        repeats = np.flatnonzero(covered)
        starts = batch.column("starts")
        sizes = list_sizes(starts)
        if sizes.any():
            repeats = np.concatenate([repeats, starts.flatten().to_numpy() + np.repeat(first[:-1], sizes)])
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, repeats, 1)
        np.add.at(change, repeats + WINDOW, -1)
        keep = np.cumsum(change)[:count] == 0
        kept = []
        for at, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            some = keep[first[at] : first[at + 1]]
            words = (text or b"").split()  # at the same six white characters
            kept.append(b" ".join(words if some.all() else compress(words, some.tolist())))
        total = np.diff(first)
        removed = total - np.diff(np.concatenate([[0], np.cumsum(keep)])[first])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(total), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key column, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by spaces).

    A word goes if a window of ``WINDOW`` consecutive words covers it whose
    words also stand together in a document of a smaller key.  A null text has
    no words.  Rows with equal keys don't take words from each other, and a row
    without a key neither takes nor loses any.  Other columns are not read.

    Texts are shuffled twice, by key; a passage that very many documents have is
    reduced to its first document before the shuffle.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}"
    blocks = rows.filter("id is not null").mapInArrow(_blocks, f"{kind}, row long, block long, place int")
    # Written first, so that the join below can split the blocks that very many documents have; so are the windows.
    first = materialize(blocks.groupBy("block").agg(F.min("id").alias("first"), F.min_by("place", "id").alias("at"), F.max("id").alias("last"))
                        .filter("first < last").drop("last"))
    hits = materialize(blocks.join(first, "block").groupBy("id", "row").agg(F.collect_set(F.struct(
        "place", (F.col("place") - F.col("at")).alias("shift"),
        F.when(F.col("first") < F.col("id"), F.xxhash64("first")).alias("source"))).cast(HITS).alias("hits")))
    parsed = rows.join(hits, ["id", "row"], "left")
    windows = materialize(parsed.mapInArrow(_open_windows, f"{kind}, row long, w1 long, w2 int, start int"))
    earliest = materialize(windows.groupBy("w1", "w2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last"))
    starts = materialize(windows.join(earliest, ["w1", "w2"]).filter("first < id").groupBy("id", "row").agg(F.collect_set("start").alias("starts")))
    return (parsed.join(starts, ["id", "row"], "left").mapInArrow(_cut, f"{kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("id", key))
