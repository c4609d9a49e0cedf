"""Near-duplicate documents by DartMinHash signatures and a banded join.

A document is a weighted set: its five-word shingles, each as heavy as it is
frequent.  Two documents are linked when the weight that they share is at least
0.8 of their joint weight, and linked documents form a class.

Each unit of weight throws the same hashed darts, at random times and at random
coordinates, in every document that has it.  The earliest dart at each
coordinate is the signature.  A document looks only at darts up to a time that
fills its coordinates, so a signature costs about as many steps as there are
shingles, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hydrospark.llm.components import components, extend, rooted
from hydrospark.llm.words import as_long, list_sizes, mix, run_hashes, split_words, text_slices, word_hashes
from hydrospark.session import materialize, ship_package

SHINGLE = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 misses all bands once in 40,000 times.
BANDS, ROWS = 20, 4
SIZE = BANDS * ROWS
#: Pairs whose signatures agree less than this are not compared any further.  A pair of similarity 0.8 does so less than once in a million times.
LIKELY = 0.55
#: Buckets up to this size are compared in full at once.
SMALL = 8
#: Documents in a block when what is left of large buckets is compared.
BLOCK = 512
_TIME, _PLACE = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text) of every unit of weight; the n-th find of a shingle in a text is a unit of its own.

    A text of fewer than ``SHINGLE`` words has one shingle, all its words; one without words has none.
    """
    words = split_words(texts)
    rows, hashes = words.rows(), word_hashes(words)
    runs = run_hashes(hashes, SHINGLE)
    whole = np.flatnonzero(rows[: len(runs)] == rows[SHINGLE - 1 :][: len(runs)])
    units, owner = runs[whole], rows[whole]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        brief = [run_hashes(hashes[words.first[row] : words.first[row + 1]], int(counts[row]))[0] for row in short]
        units, owner = np.concatenate([units, np.array(brief, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((units, owner))
    units, owner = units[order], owner[order]
    new = np.ones(len(units), bool)
    new[1:] = (units[1:] != units[:-1]) | (owner[1:] != owner[:-1])
    nth = np.arange(len(units)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(units) else np.zeros(0, np.int64)
    return mix(units + nth.astype(np.uint64) * _TIME), owner


def signatures(units: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart at each of ``SIZE`` coordinates for each text; zeros for a text without units."""
    found = np.zeros(texts * SIZE, np.uint64)
    earliest = np.full(texts * SIZE, np.inf)
    weight = np.bincount(owner, minlength=texts)
    until = SIZE * (np.log(SIZE) + 4) / np.maximum(weight, 1)
    while len(units):
        dart, text, time = units, owner, np.zeros(len(units))
        while len(dart):
            dart = mix(dart + _TIME)
            time = time - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            thrown = time < until[text]
            dart, text, time = dart[thrown], text[thrown], time[thrown]
            place = mix(dart ^ _PLACE)
            at = text * SIZE + (place % np.uint64(SIZE)).astype(np.int64)
            np.minimum.at(earliest, at, time)
            first = earliest[at] == time
            found[at[first]] = place[first]
        # A text with an empty coordinate throws again for twice as long.
        empty = np.isinf(earliest).reshape(texts, SIZE).any(1)
        until = until * 2
        units, owner = units[empty[owner]], owner[empty[owner]]
    return found.reshape(texts, SIZE)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands (one hash each) and a byte of each coordinate for the texts that have words."""
    for batch in text_slices(batches):
        units, owner = weighted_shingles(batch.column("text"))
        signed = signatures(units, owner, len(batch))
        some = np.flatnonzero(np.bincount(owner, minlength=len(batch)))
        signed = signed[some]
        bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(some), 1))
        for row in range(ROWS):
            bands = mix(bands * _PLACE + signed[:, row::ROWS])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(some) * BANDS + 1, BANDS), pa.int32()), as_long(bands.ravel()))
        bytes_ = pa.array([row.tobytes() for row in (signed >> np.uint64(56)).astype(np.uint8)], pa.binary())
        rest = batch.select(["id", "copy"]).take(pa.array(some))
        yield pa.RecordBatch.from_arrays([*rest.columns, lists, bytes_], ["id", "copy", "bands", "sketch"])


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's units of weight, as hashes of 32 bits."""
    for batch in text_slices(batches):
        units, owner = weighted_shingles(batch.column("text"))
        ends = np.searchsorted(owner, np.arange(len(batch) + 1))
        values = pa.array((units >> np.uint64(32)).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "units"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures agree in a share ``LIKELY`` of the coordinates."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(-1, SIZE) for name in ("sa", "sb"))
        yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(1) >= LIKELY))


def _pair(a, b) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def find_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: the key column and ``class_id``, the smallest key of its class of near copies.

    Equal texts share a class; a null text or one without words is in a class
    of its own.  Other columns are not read.

    Equal texts are reduced to one before the banded join.  In each bucket of a
    band, documents meet the smallest one and the most central one, never all
    others, so a bucket of any size makes two pairs a document.  Whatever is
    then left in several classes is compared in full, in blocks, so that no
    link is lost.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = materialize(texts.withColumn("copy", F.md5("text")).mapInArrow(
        _sign, f"id {kind}, copy string, bands array<long>, sketch binary"))
    firsts = signed.groupBy("copy").agg(F.min("id").alias("first"))
    copies = materialize(signed.select("id", "copy").join(firsts, "copy").select("id", "first").distinct())
    single = materialize(signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"]))
    buckets = single.select("id", F.explode("bands").alias("band"))
    sizes = materialize(buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lead")).filter("n > 1"))
    shared = materialize(buckets.join(sizes, "band"))
    # The text that others were copied from has more in common with them than they have with each other.
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    centres = materialize(shared.filter(F.col("n") > SMALL).join(company, "id").groupBy("band").agg(F.max_by("id", "company").alias("centre")))
    shared = shared.join(centres, "band", "left")

    stars = shared.select("id", F.explode(F.array("lead", F.coalesce("centre", "lead"))).alias("with")).filter("id != with").select(*_pair("id", "with"))
    small = shared.filter(F.col("n").between(3, SMALL)).select("band", "id")
    small = small.join(small.toDF("band", "with"), "band").filter("id < with").select(*_pair("id", "with"))
    pairs = materialize(_alike(stars.union(small).distinct(), single))
    large = materialize(shared.filter(F.col("n") > SMALL).select("band", "id"))
    units = _unit_table(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).union(large.select("id")))
    # One partner each settles most documents; other pairs are compared only if that left them apart.
    roots = components(_links(pairs.groupBy("b").agg(F.min("a").alias("a")), units, similarity))
    roots = extend(roots, _links(_apart(pairs, roots), units, similarity))
    roots = extend(roots, _compare_blocks(rooted(large, roots, "id", "root"), units, similarity))

    classes = rooted(copies, roots, "first", "class_id").select(F.col("id").alias("_id"), "class_id")
    return (docs.select(F.col(key)).join(classes, F.col(key) == F.col("_id"), "left")
            .select(key, F.coalesce("class_id", key).alias("class_id")))


def _compare_blocks(large: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links between the roots that large buckets still hold apart.

    Buckets that have a root in common are one group.  Its documents are cut
    into blocks, and each task compares two blocks in full and returns only the
    roots that it found linked.
    """
    mixed = materialize(large.join(large.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"))
                                   .filter("least < most"), "band"))
    groups = components(mixed.select(F.col("least").alias("a"), F.col("root").alias("b"))).toDF("root", "group")
    members = materialize(mixed.select("id", "root").distinct().join(groups, "root"))
    blocks = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "root", "group", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q")))
    kind = units.schema["id"].dataType.simpleString()
    return dealt.join(units, "id").groupBy("group", "p", "q").applyInArrow(
        lambda table: _linked_roots(table, similarity), f"a {kind}, b {kind}")


def _linked_roots(table: pa.Table, similarity: float) -> pa.Table:
    """The pairs of roots of which two documents in the table are alike."""
    table = table.combine_chunks()
    units, roots = table.column("units").combine_chunks(), table.column("root").combine_chunks()
    sizes = list_sizes(units)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    names, place, often = np.unique(units.flatten().to_numpy(), return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[place]  # what only one document has is not shared
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        some = slice(*np.searchsorted(column, [first, first + 2048]))
        has = np.zeros((len(sizes), 2048), np.float32)
        has[owner[some], column[some] - first] = 1
        shared += has @ has.T
    alike = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
    root = roots.dictionary_encode()
    code = root.indices.to_numpy()
    a, b = np.nonzero(np.triu(alike & (code[:, None] != code), 1))
    pairs = np.unique(np.stack([np.minimum(code[a], code[b]), np.maximum(code[a], code[b])]), axis=1)
    return pa.table([root.dictionary.take(pa.array(side)) for side in pairs], names=["a", "b"])


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    return rooted(rooted(pairs, roots, "a", "ra"), roots, "b", "rb").filter("ra != rb").select("a", "b")


def _alike(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    sketches = signed.select("id", "sketch")
    kind = signed.schema["id"].dataType.simpleString()
    return (pairs.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b")
            .mapInArrow(_likely, f"a {kind}, b {kind}"))


def _unit_table(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Units of weight of the texts whose id is asked for, written once for all comparisons.

    Texts are dealt out by id at every size of the list, since the list grows with them.
    """
    asked = texts.join(ids.distinct().hint("shuffle_hash"), "id", "left_semi").dropDuplicates(["id"])
    return materialize(asked.mapInArrow(_units, f"id {texts.schema['id'].dataType.simpleString()}, units array<int>"))


def _links(pairs: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shared weight is at least ``similarity`` of their joint weight, compared in full."""
    shared = F.size(F.array_intersect("ua", "ub"))
    return materialize(pairs.join(units.toDF("a", "ua"), "a").join(units.toDF("b", "ub"), "b")
                       .filter(shared >= similarity * (F.size("ua") + F.size("ub") - shared)).select("a", "b"))


def keep_one(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The documents without near copies of a smaller key, with all their columns."""
    extra = find_classes(docs, key, **settings).filter(F.col(key) != F.col("class_id")).select(F.col(key).alias("_extra"))
    return docs.join(materialize(extra), docs[key] == F.col("_extra"), "left_anti")
