"""Documents that contain benchmark items, found by greedy string tiling.

Runs of a few words that a document shares with an item are seeds.  For each
such pair the longest matches that do not overlap are marked one after another,
and the share of the item's words that they cover is tested.  Passages that are
cut up or put in another order are therefore found as well.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hydrospark.llm.words import Words, run_hashes, split_words, text_slices, word_hashes
from hydrospark.session import ship_package

#: Words in the shortest match that counts; a shorter item must stand in a document as a whole.
SHORTEST = 5
#: Items of fewer words are found in too many texts to say anything.
LEAST = 3
#: Scripts that put no spaces between words; each of their characters counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Share of an item's words that must be covered.
COVERED = 0.6
#: Benchmark text sent to the tasks at once; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 16 << 20


class Items(NamedTuple):
    """Benchmark items with their runs of ``SHORTEST`` words, sorted by hash.

    ``short`` has the hashes of shorter items, and which they are, by word count.
    """

    ids: list
    lengths: np.ndarray
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def plain_words(rows: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text) with lower-case letters, marks and digits, and one space in place of anything else."""
    plain = rows.select(F.col(key).alias("key"), F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ").alias("text"))
    unspaced = (F.octet_length("text") > F.length("text")) & F.col("text").rlike(UNSPACED)
    return plain.select("key", F.when(unspaced, F.regexp_replace("text", f"({UNSPACED})", " $1 ")).otherwise(F.col("text")).alias("text"))


def _runs(words: Words, hashes: np.ndarray, size: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in it of each run of ``size`` words."""
    rows, runs = words.rows(), run_hashes(hashes, size)
    whole = np.flatnonzero(rows[: len(runs)] == rows[size - 1 :][: len(runs)])
    return runs[whole], rows[whole], whole - words.first[rows[whole]]


def index_items(ids: list, texts: pa.Array) -> Items:
    words = split_words(texts)
    hashes, lengths = word_hashes(words), np.diff(words.first)
    runs, item, place = _runs(words, hashes)
    order = np.argsort(runs, kind="stable")
    short = {}
    for size in range(LEAST, SHORTEST):
        own, which, _ = _runs(words, hashes, size)
        own, which = own[lengths[which] == size], which[lengths[which] == size]
        if len(own):
            short[size] = own[np.argsort(own, kind="stable")], which[np.argsort(own, kind="stable")]
    return Items(ids, lengths, runs[order], item[order], place[order], short)


def _matches(runs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places at which ``runs`` and the sorted ``known`` hold the same hash."""
    first, counts = np.searchsorted(known, runs), np.searchsorted(known, runs, "right")
    counts -= first
    hit = np.repeat(np.arange(len(runs)), counts)
    return hit, np.repeat(first, counts) + np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts)


def tile(seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Tiles (place in the item, place in the document, words) from places where a run of words is shared.

    The longest match is marked first; what is left of a match that overlaps it
    is tried again, as long as it has ``SHORTEST`` words.
    """
    matches: list[tuple[int, int, int]] = []
    for shift, item in sorted((document - item, item) for item, document in seeds):
        if matches and matches[-1][2] == shift and item == -matches[-1][0] + matches[-1][1] - SHORTEST + 1:
            matches[-1] = (matches[-1][0] - 1, matches[-1][1], shift)
        else:
            matches.append((-SHORTEST, item, shift))
    heapify(matches)
    item_done: set[int] = set()
    document_done: set[int] = set()
    tiles = []
    while matches:
        size, item, shift = heappop(matches)
        free = [at not in item_done and at + shift not in document_done for at in range(item, item - size)]
        if all(free):
            tiles.append((item, item + shift, -size))
            item_done.update(range(item, item - size))
            document_done.update(range(item + shift, item + shift - size))
            continue
        start = None
        for at, open_ in enumerate([*free, False]):
            if open_ and start is None:
                start = at
            elif not open_ and start is not None:
                if at - start >= SHORTEST:
                    heappush(matches, (start - at, item + start, shift))
                start = None
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", covered: float = COVERED) -> DataFrame:
    """One row per document and item of which it holds at least the share ``covered``.

    Returns the key columns, ``coverage`` and ``n_tiles``.  Case, punctuation
    and white space don't count.  A null or empty text holds nothing; an item of
    fewer than ``LEAST`` words is never found.  Documents are read once for
    each block of the benchmark and never shuffled.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = plain_words(benchmark, item_key, item_text).withColumnRenamed("key", "id")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    rows = plain_words(docs, key, text)
    schema = (f"`{key}` {rows.schema["key"].dataType.simpleString()}, `{item_key}` {items.schema['id'].dataType.simpleString()}, "
              "coverage double, n_tiles int")
    found = [rows.mapInArrow(_search(spark.sparkContext.broadcast(index_items(
        block.column("id").to_pylist(), block.column("text").combine_chunks())), covered, schema), schema)
        for block in (items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == at).toArrow() for at in range(blocks))]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def _search(shared, covered: float, schema: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in text_slices(batches):
            words = split_words(batch.column(1))
            hashes = word_hashes(words)
            runs, rows, places = _runs(words, hashes)
            hit, at = _matches(runs, items.runs)
            seeds: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
            for row, item, pair in zip(rows[hit].tolist(), items.item[at].tolist(), zip(items.place[at].tolist(), places[hit].tolist(), strict=True), strict=True):
                seeds[row, item].append(pair)
            leaks = []
            for size, (known, which) in items.short.items():
                runs, rows, _ = _runs(words, hashes, size)
                hit, at = _matches(runs, known)
                leaks += [(row, items.ids[item], 1.0, 1) for row, item in {*zip(rows[hit].tolist(), which[at].tolist(), strict=True)}]
            for (row, item), pairs in seeds.items():
                least = covered * items.lengths[item]
                if SHORTEST * len({place for place, _ in pairs}) >= least:  # else even tiles side by side cover too little
                    tiles = tile(pairs)
                    marked = sum(size for _, _, size in tiles)
                    if marked >= least:
                        leaks.append((row, items.ids[item], marked / float(items.lengths[item]), len(tiles)))
            names = [schema.split("`")[1], schema.split("`")[3], "coverage", "n_tiles"]
            columns = [batch.column(0).take(pa.array([leak[0] for leak in leaks], pa.int64())),
                       *(pa.array([leak[at] for leak in leaks], kind) for at, kind in ((1, None), (2, pa.float64()), (3, pa.int32())))]
            if leaks:
                yield pa.RecordBatch.from_arrays(columns, names)
    return search


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; those without a key are kept."""
    leaks = find_leaks(docs, benchmark, key=key, **settings).select(F.col(key).alias("_leak")).distinct()
    return docs.join(leaks, docs[key] == leaks["_leak"], "left_anti")
