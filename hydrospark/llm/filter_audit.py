"""How document filters interact: what each one removes in every order of applying them.

Word counts come from a sparse document-term matrix, kept in shards of
compressed rows: ``first[i]:first[i + 1]`` are the entries of the shard's
document ``i`` in ``terms`` and ``counts``.  A term's number is a 64-bit hash of
the word, so that it is the same in all shards without a shared dictionary;
words are told apart by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window, functions as F

from hydrospark.llm.words import WHITE, as_long, split_words, text_slices
from hydrospark.session import materialize, ship_package

#: Text bytes of one shard; a single longer text makes a shard of its own.  Counting takes about ten times as much memory.
SHARD_BYTES = 2 << 20
FILTERS = "ABCDE"


def _one_row(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of the matrix table per slice of documents."""
    for batch in text_slices(batches, size=SHARD_BYTES):
        found = split_words(batch.column("text"))
        sizes = np.concatenate([[0], np.cumsum(found.ends - found.starts)]).astype(np.int32)
        letters = found.data[~WHITE[found.data]]
        words = pa.StringArray.from_buffers(len(found.starts), pa.py_buffer(sizes), pa.py_buffer(letters)).dictionary_encode()
        terms, of_word = np.unique(hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False), return_inverse=True)
        width = max(1, len(terms))
        pairs, counts = np.unique(found.rows() * width + of_word[words.indices.to_numpy()], return_counts=True)
        first = np.searchsorted(pairs, np.arange(len(batch) + 1) * width)
        yield pa.RecordBatch.from_arrays([
            _one_row(batch.column("row")), _one_row(pa.array(first, pa.int32())), _one_row(as_long(terms[pairs % width])), _one_row(pa.array(counts, pa.int32())),
        ], ["rows", "first", "terms", "counts"])


def term_matrix(docs: DataFrame, text: str = "text") -> DataFrame:
    """Shards of the document-term matrix: ``rows`` (the other columns of each document), ``first``, ``terms`` and ``counts``.

    Words are maximal runs without ASCII white space and keep their case; a
    null text has none.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text)).alias("row"), F.col(text).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_shards, f"rows array<{kind}>, first array<int>, terms array<long>, counts array<int>")


def word_counts(matrix: DataFrame) -> DataFrame:
    """The documents of a :func:`term_matrix` with ``n_words`` (row sums) and ``n_distinct`` (entries that are not zero)."""
    kind = matrix.schema["rows"].dataType.elementType

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                first = batch.column("first")[at].values.to_numpy()
                before = np.concatenate([[0], np.cumsum(batch.column("counts")[at].values.to_numpy(), dtype=np.int64)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rows")[at].values, pa.array(np.diff(before[first])), pa.array(np.diff(first).astype(np.int64))], ["row", "n_words", "n_distinct"])

    counted = matrix.select("rows", "first", "counts").mapInArrow(measure, f"row {kind.simpleString()}, n_words long, n_distinct long")
    return counted.select("row.*", "n_words", "n_distinct")


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row per document: ``key``, ``part`` and ``failed``, the letters of the filters that it fails.

    A: under 100 words.  B: under 80 % of its words are distinct.  C: over 10 %
    of its characters are capitals A to Z.  D: holds any of ``#$%&*|``.  E: the
    text of a smaller key is identical.  A null text counts as empty and a null
    part as an empty string.  Rows with equal keys aren't copies of each other;
    a row with a null key is never a copy.  Other columns are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), whole.alias("text"),
        (100 * F.length(F.regexp_replace(whole, "[^A-Z]+", "")) > 10 * F.length(whole)).alias("c"),
        whole.rlike("[#$%&*|]").alias("d"), F.unhex(F.sha2(whole, 256)).alias("digest"))
    counted = materialize(word_counts(term_matrix(rows)))
    # One row per text, whose key is unlike all others: copies are told apart without bringing them together.
    firsts = counted.groupBy("digest").agg(F.min("key").alias("key")).select("key", "digest", F.lit(True).alias("is_first"))
    letter = lambda condition, name: F.when(condition, name).otherwise("")
    return counted.join(firsts, ["key", "digest"], "left").select("key", "part", F.concat(
        letter(F.col("n_words") < 100, "A"), letter(100 * F.col("n_distinct") < 80 * F.col("n_words"), "B"), letter(F.col("c"), "C"),
        letter(F.col("d"), "D"), letter(F.col("key").isNotNull() & F.col("is_first").isNull(), "E")).alias("failed"))


def audit_orders(failed: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at its step, for each part and each order of the filters.

    ``failed`` has ``key``, ``part`` and ``failed`` (see :func:`failed_filters`); ``labels`` has ``key``,
    ``good`` and ``toxic``, and repeated keys count once, with each mark that any of their rows has.
    Returns ``part``, ``filter_order``, ``step``, and
    counts of documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed before), ``unique_fails`` (failing
    this filter only), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the filter removes summed over all orders.  Without
    documents there are no parts and no rows.
    """
    mark = lambda name: F.max(F.coalesce(F.col(name), F.lit(False))).alias(name)
    marks = labels.groupBy("key").agg(mark("good"), mark("toxic"))
    # At most one row per part and set of filters is left to be put through the orders.
    groups = failed.join(marks, "key", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(filters)))
    steps = (groups.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("fails", F.contains("failed", "filter"))
             .withColumn("gone", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed")))
    count = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(F.lit(0)))
    removes = F.col("fails") & ~F.col("gone")
    every = Window.partitionBy("part", "filter")
    return (steps.groupBy("part", "filter_order", "step", "filter").agg(
        count(~F.col("fails") & ~F.col("gone")).alias("kept"), count(removes).alias("removed"),
        count(F.col("fails") & F.col("gone")).alias("redundant"), count(F.col("failed") == F.col("filter")).alias("unique_fails"),
        count(removes, "good").alias("good_lost"), count(removes, "toxic").alias("toxic_lost"))
        .withColumn("shapley", F.sum("removed").over(every)).drop("filter"))
