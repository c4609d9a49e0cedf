"""Token counts, filter audits and whitening, against public libraries and brute-force versions.

All texts, marks and vectors here are made up for the tests.
"""

import random
import tracemalloc
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hydrospark.llm import filter_audit, token_counts, whitening
from hydrospark.llm.queries import piece_model

ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b ", "▁a▁▁ b", "\n a\t", "<s> </s><unk>", "\0x", "日本語のテキスト", "é🙂", "word" * 3000, "a　b c"]


def test_token_counts_equal_the_library(spark):
    chance = random.Random(1)
    texts = ODD + ["".join(chance.choices(["a", "the", " ", "  ", "▁", "\n", "é", "日", "!", "ing", "0"], k=chance.randint(0, 60))) for _ in range(500)]
    rows = [(None if i == 3 else i, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, piece_model(), limit=5).collect()
    model = SentencePieceProcessor(model_proto=piece_model())
    assert len(found) == len(texts) + 1 and sum(row.doc_id is None for row in found) == 1
    for row in found:
        text = texts[3 if row.doc_id is None else row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text))), repr(text)
        assert row.over_limit == (row.n_tokens > 5)


def test_counts_do_not_depend_on_the_store(monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_BYTES", 1)
    counter = token_counts.PieceCounter(piece_model())
    assert [counter.count(["a b a "]) for _ in range(3)] == [[4]] * 3 and len(counter.kept) == 3


def brute_audit(rows, labels):
    """The same table by going through every document, order and step."""
    fails, first = {}, {}
    for key, text, part, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for at, (key, text, _, _) in enumerate(rows):
        text = text or ""
        words = [word for word in text.translate({c: " " for c in range(9, 14)}).split(" ") if word]
        fails[at] = {name for name, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text), "E": key is not None and first[text] < key}.items() if bad}
    found = {}
    for order in permutations("ABCDE"):
        left = {at: part or "" for at, (_, _, part, _) in enumerate(rows)}
        for step, name in enumerate(order, 1):
            for part in {part or "" for _, _, part, _ in rows}:
                here = {at for at in range(len(rows)) if (rows[at][2] or "") == part}
                gone = {at for at in here & set(left) if name in fails[at]}
                marks = [labels.get(rows[at][0], (None, None)) for at in gone]
                found[part, "".join(order), step] = [
                    len(here & set(left)) - len(gone), len(gone), sum(name in fails[at] for at in here - set(left)),
                    sum(fails[at] == {name} for at in here), sum(good == 1 for good, _ in marks), sum(toxic == 1 for _, toxic in marks)]
            left = {at: part for at, part in left.items() if name not in fails[at]}
    for (part, order, step), values in found.items():
        name = order[step - 1]
        values.append(sum(found[part, other, other.index(name) + 1][1] for other in map("".join, permutations("ABCDE"))))
    return found


@pytest.mark.parametrize("shard_bytes", [1, 16 << 20])
def test_audit_equals_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", shard_bytes)
    chance = random.Random(2)
    texts = [None, "", " \t", "NO", "#", "word " * 120, " ".join(f"w{i}" for i in range(100)), " ".join(f"W{i}" for i in range(130)), "é\v日 " * 150]
    texts += [" ".join(chance.choices("abc", k=90) + [str(chance.random()) for _ in range(chance.randint(0, 400))]) + chance.choice(["", "$"]) for _ in range(8)]
    rows = [(key, chance.choice(texts), chance.choice([None, "", "de", "en"]), "x") for key in range(60)]
    rows += [(None, texts[5], "en", "x"), (None, texts[5], "en", "x"), rows[7]]
    labels = {key: (chance.choice([0, 1, None]), chance.choice([0, 1])) for key in range(0, 60, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").repartition(3)
    marks = spark.createDataFrame([(key, None if good is None else good == 1, toxic == 1) for key, (good, toxic) in labels.items()], "key long, good boolean, toxic boolean")
    found = filter_audit.audit_orders(filter_audit.failed_filters(docs), marks.union(marks)).collect()
    assert {(row.part, row.filter_order, row.step): list(row[3:]) for row in found} == brute_audit(rows, labels)


def test_terms_have_one_number_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 1)
    texts = ["b a b", "a c", None, "c  b a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string").repartition(3)
    numbers = {}
    for row in filter_audit.term_matrix(docs).collect():
        for at, doc in enumerate(row.rows):
            words = (texts[doc.key] or "").split()
            held = dict(zip(row.terms[row.first[at] : row.first[at + 1]], row.counts[row.first[at] : row.first[at + 1]], strict=True))
            assert sorted(held.values()) == sorted(words.count(word) for word in set(words))
            numbers.setdefault(frozenset(words), []).append(set(held))
    a, b, c = (next(iter(x)) for x in (numbers[frozenset("ab")][0] & numbers[frozenset("ac")][0],
                                       numbers[frozenset("ab")][0] - numbers[frozenset("ac")][0], numbers[frozenset("ac")][0] - numbers[frozenset("ab")][0]))
    assert numbers[frozenset("abc")] == [{a, b, c}]


def test_words_are_counted_by_their_term_numbers(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "hash_array", lambda words, categorize: np.array([ord(word[0].lower()) for word in words], np.uint64))
    docs = spark.createDataFrame([(1, "b a B"), (2, None)], "key int, text string").coalesce(1)
    batches = docs.select(F.struct("key").alias("row"), "text").toArrow().to_batches()
    (shard,) = filter_audit._shards(iter(batches))
    assert shard.to_pylist() == [{"rows": [{"key": 1}, {"key": 2}], "first": [0, 2, 2], "terms": [97, 98], "counts": [1, 2]}]


def test_memory_of_counting_does_not_grow_with_a_batch():
    text = " ".join(f"w{i}" for i in range(2000))
    batch = pa.record_batch({"row": pa.array(range(1600)), "text": pa.array([text] * 1600)})
    tracemalloc.start()
    try:
        assert sum(len(shard["rows"][0]) for shard in filter_audit._shards(iter([batch]))) == 1600
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_components_equal_a_dense_solver():
    draws = np.random.default_rng(3)
    turn = np.linalg.qr(draws.normal(size=(40, 40)))[0]
    spectra = [np.arange(40.0, 0, -1), np.r_[[9.0] * 4, np.ones(36)], np.r_[[5.0, 5 - 1e-9, 5 - 2e-9, 3, 1e-7], np.zeros(35)], np.zeros(40)]
    matrices = [turn * values @ turn.T for values in spectra] + [np.diag(np.arange(12.0)), np.array([[3.0]]), np.array([[1.0, 2.0], [2.0, -1.0]])]
    for matrix in matrices:
        count = min(8, len(matrix))
        values, vectors = whitening.leading_components((matrix + matrix.T) / 2, count)
        size = max(1e-300, np.abs(matrix).max())
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-12 * len(matrix) * size)
        assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * len(matrix) * size


def embeddings(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(3).select(
        "vec_id", "component", whitening.on_grid(F.col("embedding")).alias("vector"))


def test_whitening_equals_numpy(spark):
    draws = np.random.default_rng(4)
    usable = (draws.normal(size=(300, 12)) @ draws.normal(size=(12, 12))).astype(np.float32)
    usable[100:200] = usable[0]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, [3e38] * 12]
    found = whitening.whiten(embeddings(spark, [*usable.tolist(), *odd])).collect()
    points = np.floor(1024 * usable.astype(np.float64)).astype(np.int64) + 100_000
    apart = 300 * points - points.sum(0)
    covariance = (apart / 300).T @ (apart / 300) / 300
    values, vectors = np.linalg.eigh(covariance)
    expected = (apart / 300 @ vectors / np.sqrt(values))[:, ::-1]
    assert len(found) == 8 * 300 and {row.n for row in found} == {300}
    signs = {row.component: np.sign(row.whitened * expected[0, row.component - 1]) for row in found if row.vec_id == 0}
    for row in found:
        assert row.deviation == sum(int(x) ** 2 for x in apart[row.vec_id])
        assert abs(signs[row.component] * row.whitened - expected[row.vec_id, row.component - 1]) < 1e-8
        assert abs(row.explained / (values[-row.component] / values.sum()) - 1) < 1e-9 and row.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    assert whitening.whiten(embeddings(spark, [])).count() == 0 and whitening.whiten(embeddings(spark, [None, []])).count() == 0
    same = whitening.whiten(embeddings(spark, [[1, 2, 3]] * 4)).collect()
    assert len(same) == 12 and {(row.deviation, row.whitened, row.explained) for row in same} == {(0, None, None)}
    flat = whitening.whiten(embeddings(spark, [[1, 2, 3], [1, 4, 3], [1, 9, 3]])).collect()
    assert [row.whitened is None for row in sorted(flat, key=lambda row: row.component)] == [False] * 3 + [True] * 6


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert token_counts.count_tokens(docs, piece_model()).count() == 0
    marks = spark.createDataFrame([], "key long, good boolean, toxic boolean")
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs), marks).count() == 0
