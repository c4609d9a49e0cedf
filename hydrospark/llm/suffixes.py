"""Passages that several documents share, by a sparse suffix array.

Of each text only the suffixes at content-selected places are kept.  They are
sorted over the whole corpus, so that suffixes that begin alike are neighbours.
Matches between neighbours are extended word by word to both sides.  The nearest
neighbour may follow other words than a farther one, so windows that no match
covers are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from hydrospark.llm.anchors import GRAM, SPREAD, WINDOW, anchor
from hydrospark.llm.words import as_long, list_sizes, run_hashes, sliding, split_words, text_slices, word_hashes
from hydrospark.session import materialize, ship_package

ORDER = ("head", "tail", "id", "row", "place")
#: What a task tells of its range: pairs, suffixes whose neighbour before or after lies in another range,
#: and the range's first suffix, the first and last ones beside its outer runs, and its last suffix.
PAIR, LEADING, TRAILING, FIRST, SECOND, LAST_BUT_ONE, LAST = range(7)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept suffixes, each as hashes of its first ``GRAM`` words and of those up to ``WINDOW``."""
    for batch in text_slices(batches):
        found = anchor(batch.column("text"))
        at, all_rows = found.places(), found.words.rows()
        rows = all_rows[at]
        tails = run_hashes(found.hashes, WINDOW - GRAM)
        whole = (at + WINDOW <= len(all_rows)) & (all_rows[np.minimum(at + WINDOW, len(all_rows)) - 1] == rows)
        tail = np.where(whole, tails[np.minimum(at + GRAM, len(tails) - 1)], np.uint64(0)) if len(tails) else np.zeros(len(at), np.uint64)
        yield pa.RecordBatch.from_arrays(
            [as_long(found.grams[at]), as_long(tail), *batch.select(["id", "row"]).take(pa.array(rows)).columns,
             pa.array((at - found.words.first[rows]).astype(np.int32))], ["head", "tail", "id", "row", "place"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each suffix with the nearest ones of other documents before and after it, if they begin alike.

    A run is what one document has in a row of suffixes that begin alike; its
    neighbours are the end of the run before and the start of the run after.
    """
    names, part = ["head", "id", "row", "place"], TaskContext.get().partitionId()

    def rows(left: np.ndarray, right: np.ndarray, kind: int) -> pa.RecordBatch:
        count, one, other = len(left), held.take(pa.array(left)), held.take(pa.array(right))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(count, part, np.int32)), pa.array(np.full(count, kind, np.int32)), *one.columns, *other.columns[1:]],
            ["part", "kind", *names, "other_id", "other_row", "other_place"])

    # Held are the run that may go on and, once a run has ended, the last suffix of the run before.
    held, ended = None, 0
    for batch in chain(batches, [None]):
        if batch is not None and not len(batch) or batch is None and held is None:
            continue
        if held is None:
            held = batch.select(names)
            yield rows(np.array([0]), np.array([0]), FIRST)
        elif batch is not None:
            held = pa.Table.from_batches([held, batch.select(names)]).combine_chunks().to_batches()[0]
        count, head, ids = len(held), held.column("head").to_numpy(), held.column("id")
        other = pc.not_equal(ids.slice(1), ids.slice(0, count - 1)).to_numpy(zero_copy_only=False)
        breaks = np.flatnonzero((head[1:] != head[:-1]) | other) + 1
        starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [count]])
        if not ended and len(breaks):
            yield rows(breaks[:1], breaks[:1], SECOND)
        at = np.arange(ended, starts[-1] if batch is not None else count)
        run = np.repeat(np.arange(len(starts)), ends - starts)[at]
        before, after = starts[run] - 1, ends[run]
        for near, inside, kind in ((before, before >= 0, LEADING), (after, after < count, TRAILING)):
            yield rows(at[~inside], at[~inside], kind)
            one, near = at[inside], near[inside]
            alike = head[one] == head[near]
            yield rows(one[alike], near[alike], PAIR)
        if batch is None:
            if ended:
                yield rows(np.array([0]), np.array([0]), LAST_BUT_ONE)
            yield rows(np.array([count - 1]), np.array([count - 1]), LAST)
        elif starts[-1]:
            held, ended = held.slice(starts[-1] - 1), 1


def _pairs(found: DataFrame) -> DataFrame:
    """The pairs within ranges and those across their borders."""
    pairs = found.filter(F.col("kind") == PAIR).drop("part", "kind")
    # At most four rows a task.
    edges = found.filter(F.col("kind") >= FIRST).select("part", "kind", F.struct("head", "id").alias("run"), F.struct("head", "id", "row", "place").alias("at"))
    for order, edge, kind in ((("part", "kind"), FIRST, LEADING), ((F.desc("part"), F.desc("kind")), LAST, TRAILING)):
        along = Window.orderBy(*order)
        near = (edges.withColumn("_next", F.lead("run").over(along))
                .withColumn("_end", F.when(F.col("run") != F.col("_next"), F.col("at")))
                .withColumn("_near", F.last("_end", True).over(along.rowsBetween(Window.unboundedPreceding, -1)))
                .filter(F.col("kind") == edge).select("part", "_near"))
        pairs = pairs.union(found.filter(F.col("kind") == kind).join(near, "part").filter("head = _near.head").select(
            "head", "id", "row", "place", "_near.id", "_near.row", "_near.place"))
    return pairs


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches from the places of suffixes that match at one distance: those that leave no word between them are one."""
    names = ["id", "row", "other_id", "other_row", "shift"]
    for batch in batches:
        owner, starts, ends = [], [], []
        for at, places in enumerate(batch.column("places").to_pylist()):
            for place in places:
                if starts and owner[-1] == at and place <= ends[-1]:
                    ends[-1] = place + GRAM
                else:
                    owner.append(at)
                    starts.append(place)
                    ends.append(place + GRAM)
        yield pa.RecordBatch.from_arrays([*batch.select(names).take(pa.array(owner, pa.int64())).columns,
                                          pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], [*names, "start", "end"])


def _context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the ``SPREAD`` words before and after each asked-for part of a text, nearest first."""
    for batch in text_slices(batches):
        words = split_words(batch.column("text"))
        hashes = word_hashes(words).view(np.int64)
        owner, parts, before, after = [], [], [], []
        for at, asked in enumerate(batch.column("parts").to_pylist()):
            text = hashes[words.first[at] : words.first[at + 1]]
            for part in asked:
                owner.append(at)
                parts.append((part["start"], part["end"]))
                before.append(text[max(0, part["start"] - SPREAD) : part["start"]][::-1])
                after.append(text[part["end"] : part["end"] + SPREAD])
        hashes_ = pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["id", "row"]).take(pa.array(owner, pa.int64())).columns, pa.array([x for x, _ in parts], pa.int32()),
             pa.array([x for _, x in parts], pa.int32()), pa.array(before, hashes_), pa.array(after, hashes_)],
            ["id", "row", "start", "end", "before", "after"])


def _open(spans: pa.Array, first: np.ndarray, count: int) -> np.ndarray:
    """For each window (by first word) 0 if a span shared with a smaller key covers it, 1 if only one with a larger key does, else 2.

    first: each text's first word.
    """
    flat, base = spans.flatten(), np.repeat(first, list_sizes(spans))
    start, end = flat.field("start").to_numpy() + base, flat.field("end").to_numpy() + base - WINDOW + 1
    later, state = flat.field("later").to_numpy(zero_copy_only=False).astype(bool), np.full(count, 2, np.int32)
    for side, value in ((~later, 1), (later, 0)):
        change = np.zeros(count + 1, np.int64)
        np.add.at(change, start[side], 1)
        np.add.at(change, end[side], -1)
        state[np.cumsum(change)[:count] > 0] = value
    return state


def _unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beginnings of suffixes with the most open state of the windows around them, without those of state 0."""
    for batch in batches:
        places, spans = batch.column("places"), batch.column("spans")
        sizes, flat = list_sizes(places), places.flatten()
        rows = np.repeat(np.arange(len(batch)), sizes)
        place, head = (flat.field(name).to_numpy() for name in ("place", "head"))
        # The last suffix of a text lies in its last shared window, so no span ends behind these windows.
        length = np.zeros(len(batch), np.int64)
        np.maximum.at(length, rows, place + 1)
        first = np.concatenate([[0], np.cumsum(length)])
        state = _open(spans, first[:-1], int(first[-1]))
        at, low = place + first[rows], np.maximum(place - SPREAD + 1, 0) + first[rows]
        some = [np.concatenate([[0], np.cumsum(state >= value)]) for value in (1, 2)]
        most = sum((x[at + 1] > x[low]).astype(np.int32) for x in some)
        kept = np.flatnonzero(most)
        yield pa.RecordBatch.from_arrays([*batch.select(["id"]).take(pa.array(rows[kept])).columns, pa.array(head[kept]), pa.array(most[kept])],
                                         ["id", "head", "state"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash, 96 bits in two parts, and state of each window selected by one of the given places."""
    for batch in text_slices(batches):
        found, places = anchor(batch.column("text")), batch.column("places")
        first, count = found.words.first, len(found.lowest)
        at = places.flatten().field("place").to_numpy() + np.repeat(first[:-1], list_sizes(places))
        asked = np.full(len(found.grams), np.uint64(2**64 - 1))
        asked[at] = found.grams[at]
        state = _open(batch.column("spans"), first[:-1], count)
        at = np.flatnonzero((sliding(asked, SPREAD, np.minimum) == found.lowest) & (found.lowest > 0))
        rows = found.words.rows()[at]
        other = run_hashes(word_hashes(found.words, 1), WINDOW) if len(at) else found.hashes
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["id"]).take(pa.array(rows)).columns, as_long(run_hashes(found.hashes, WINDOW)[at]),
             pa.array((other[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array((at - first[rows]).astype(np.int32)),
             pa.array(state[at])], ["id", "w1", "w2", "start", "state"])


def _settle(rows: DataFrame, shared: DataFrame, matches: DataFrame) -> DataFrame:
    """Passages of the windows that two documents have and no match covers.

    rows: all texts; shared: suffixes that begin like one of another document.
    A window that no match links with a smaller key is linked with the first
    document that has it; one of the first document that no match covers, with
    the last.
    """
    kind = f"id {rows.schema['id'].dataType.simpleString()}"
    span = lambda start, later: F.struct(F.col(start).alias("start"), (F.col(start) + F.col("n_words")).alias("end"), F.lit(later).alias("later")).alias("span")
    spans = matches.select("id", "row", span("start", True)).union(matches.select("other_id", "other_row", span("other_start", False)))

    def by_text(places: DataFrame) -> DataFrame:
        both = places.select("id", "row", F.struct("place", "head").alias("at")).unionByName(spans, allowMissingColumns=True)
        return both.groupBy("id", "row").agg(F.collect_set("at").alias("places"), F.collect_set("span").alias("spans")).filter("size(places) > 0")

    heads = materialize(by_text(shared).mapInArrow(_unsettled, f"{kind}, head long, state int")
                        .groupBy("head").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.max("state").alias("state"))
                        .filter("first < last or state = 2").select("head"))
    asked = materialize(by_text(shared.join(heads, "head")))
    windows = materialize(rows.dropDuplicates(["id", "row"]).join(asked, ["id", "row"])
                          .mapInArrow(_windows, f"{kind}, w1 long, w2 int, start int, state int"))
    # Written first, so that the join below can split the windows that very many documents have.
    ends = materialize(windows.groupBy("w1", "w2").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", (-F.col("start")).alias("back"))).alias("last"),
        F.max(F.when(F.col("state") > 0, F.col("id"))).alias("open"), F.max("state").alias("state"))
        .filter("first.id < last.id and (state = 2 or first.id < open)").drop("open", "state"))
    own = F.col("id") == F.col("first.id")
    linked = windows.filter("state > 0").join(ends, ["w1", "w2"]).filter(~own | (F.col("state") == 2)).select(
        F.when(own, F.col("last.id")).otherwise(F.col("id")).alias("id"), F.when(own, -F.col("last.back")).otherwise(F.col("start")).alias("start"),
        F.col("first.id").alias("other_id"), F.when(own, F.col("start")).otherwise(F.col("first.start")).alias("other_start"))
    return (linked.groupBy("id", "other_id", (F.col("start") - F.col("other_start")).alias("shift"))
            .agg(F.sort_array(F.collect_set("start")).alias("places"))
            .mapInArrow(_passages, f"{kind}, start int, n_words int, other_{kind}, other_start int"))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages from windows that match at one distance: windows that follow each other are one."""
    for batch in batches:
        places = batch.column("places")
        start, rows = places.flatten().to_numpy(), np.repeat(np.arange(len(batch)), list_sizes(places))
        breaks = np.flatnonzero((np.diff(start) != 1) | (np.diff(rows) != 0)) + 1
        first, last = np.concatenate([[0], breaks])[: len(start)], np.concatenate([breaks, [len(start)]])[: len(start)] - 1
        id_, other, shift = batch.select(["id", "other_id", "shift"]).take(pa.array(rows[first])).columns
        yield pa.RecordBatch.from_arrays(
            [id_, pa.array(start[first], pa.int32()), pa.array(start[last] - start[first] + WINDOW, pa.int32()), other,
             pa.array(start[first] - shift.to_numpy(), pa.int32())], ["id", "start", "n_words", "other_id", "other_start"])


def _alike(a: str, b: str):
    """How many items two arrays have in common from the first one on."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def find_shared(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least ``WINDOW`` words that stand in two documents.

    Each row says that ``n_words`` words of the document ``key`` from word
    ``start`` on also stand in ``other_id``, which has a smaller key, from
    ``other_start`` on.  Every window of ``WINDOW`` words that two documents
    have lies within a returned passage, wherever it stands in either.  A passage
    that many documents have links each to its neighbours in suffix order, not to
    all others.  A long passage may be returned in overlapping parts.  A null text has no words, and rows without
    a key are left out.  Other columns are not read.

    Suffixes are sorted by range, key included, so a passage of any frequency
    is spread over tasks.
    """
    ship_package(docs.sparkSession)
    rows = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    one, other = f"id {kind}, row long", f"other_id {kind}, other_row long"
    sorted_ = (rows.mapInArrow(_suffixes, f"head long, tail long, {one}, place int")
               .repartitionByRange(*ORDER).sortWithinPartitions(*ORDER))
    found = materialize(sorted_.mapInArrow(_neighbours, f"part int, kind int, head long, {one}, place int, {other}, other_place int"))
    columns = ("id", "row", "place", "other_id", "other_row", "other_place")
    pairs = _pairs(found)
    shared = pairs.select("head", "id", "row", "place").distinct()
    later = F.col("id") > F.col("other_id")
    pairs = pairs.select(*(F.when(later, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in zip(columns, columns[3:] + columns[:3], strict=True)))

    matches = materialize(pairs.groupBy("id", "row", "other_id", "other_row", (F.col("place") - F.col("other_place")).alias("shift"))
                          .agg(F.sort_array(F.collect_set("place")).alias("places"))
                          .mapInArrow(_joined, f"{one}, {other}, shift int, start int, end int"))
    part = F.struct("start", "end")
    asked = matches.select("id", "row", part.alias("part")).union(matches.select(
        "other_id", "other_row", F.struct((F.col("start") - F.col("shift")).alias("start"), (F.col("end") - F.col("shift")).alias("end"))))
    asked = materialize(asked.groupBy("id", "row").agg(F.collect_set("part").alias("parts")))
    context = materialize(rows.dropDuplicates(["id", "row"]).join(asked, ["id", "row"]).mapInArrow(
        _context, f"{one}, start int, end int, before array<long>, after array<long>"))
    there = context.select(F.col("id").alias("other_id"), F.col("row").alias("other_row"), F.col("start").alias("_start"),
                           F.col("end").alias("_end"), F.col("before").alias("_before"), F.col("after").alias("_after"))
    extended = materialize(
        matches.join(context, ["id", "row", "start", "end"])
        .withColumns({"_start": F.col("start") - F.col("shift"), "_end": F.col("end") - F.col("shift")})
        .join(there, ["other_id", "other_row", "_start", "_end"])
        .withColumns({"_left": _alike("before", "_before"), "_right": _alike("after", "_after")})
        .select("id", "row", (F.col("start") - F.col("_left")).alias("start"),
                (F.col("end") - F.col("start") + F.col("_left") + F.col("_right")).alias("n_words"),
                "other_id", "other_row", (F.col("_start") - F.col("_left")).alias("other_start"))
        .filter(F.col("n_words") >= WINDOW).distinct())
    return (extended.drop("row", "other_row").union(_settle(rows, shared, extended)).distinct()
            .withColumnRenamed("id", key))
