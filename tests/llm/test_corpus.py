"""Operators that compare rows with each other, against brute-force versions on made-up texts."""

import random

import pytest

import corpus_pipeline
from hydrospark.llm import components, decontaminate, line_dedup, near_dedup, passages, suffixes

CHANCE = random.Random(11)


def prose(words: int) -> list[str]:
    return [CHANCE.choice("abcdefgh") + str(CHANCE.randint(0, 400)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages in different surroundings, and odd rows."""
    first, passage = prose(300), prose(80)
    found = {0: None, 1: "", 2: " \n ", 3: "brief", 4: " ".join(first), 5: " ".join(first), 6: "\n".join(first[:150]) + "\n" + " ".join(first[150:])}
    for key in range(7, 27):
        near = list(first)
        near[CHANCE.randrange(300)] = "changed"
        found[key] = " ".join(near)
    for key in range(27, 47):
        found[key] = " ".join(prose(CHANCE.randint(0, 90)) + passage[CHANCE.randint(0, 20) :] + prose(30))
    found[47] = "\t".join(prose(20000) + passage)
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(key, text, 1, "x") for key, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, row string")


def later_words(texts):
    """For each text, which words a window covers that stands in a text of a smaller key."""
    split = {key: (text or "").split() for key, text in texts.items()}
    first: dict = {}
    for key in sorted(split):
        for at in range(len(split[key]) - 49):
            first.setdefault(tuple(split[key][at : at + 50]), key)
    covered = {key: [False] * len(words) for key, words in split.items()}
    for key, words in split.items():
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < key:
                covered[key][at : at + 50] = [True] * 50
    return split, covered


def test_repeated_passages_equal_brute_force(docs, texts):
    split, covered = later_words(texts)
    rows = passages.remove_repeats(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_removed == sum(covered[row.doc_id])
        assert row.kept == " ".join(word for word, gone in zip(split[row.doc_id], covered[row.doc_id], strict=True) if not gone)


def test_shared_passages_are_equal_and_found(docs, texts):
    split, covered = later_words(texts)
    rows = suffixes.find_shared(docs).collect()
    for row in rows:
        assert row.doc_id > row.other_id and row.n_words >= 50
        assert split[row.doc_id][row.start : row.start + row.n_words] == split[row.other_id][row.other_start : row.other_start + row.n_words]
    assert {row.doc_id for row in rows} == {key for key, words in covered.items() if any(words)}


@pytest.mark.parametrize("partitions", ["1", "40"])
def test_every_shared_window_is_in_a_passage(spark, partitions):
    """Also where one document repeats a passage more often than others have it, or neighbours follow other words."""
    passage, long = prose(60), prose(120)
    texts = {0: sum((prose(9) + passage for _ in range(12)), []), 1: prose(30) + passage + prose(5), 2: sum((passage + prose(3) for _ in range(7)), []), 3: prose(200)}
    texts |= {key: prose(4) + long[CHANCE.randint(0, 60) :][: CHANCE.randint(50, 60)] + prose(40) for key in range(4, 40)}
    owners: dict = {}
    for key, words in texts.items():
        for at in range(len(words) - 49):
            owners.setdefault(tuple(words[at : at + 50]), set()).add(key)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = suffixes.find_shared(spark.createDataFrame([(key, " ".join(words)) for key, words in texts.items()], "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = set()
    for row in rows:
        assert row.doc_id > row.other_id and row.n_words >= 50
        assert texts[row.doc_id][row.start :][: row.n_words] == texts[row.other_id][row.other_start :][: row.n_words]
        found |= {(key, start + at) for key, start in ((row.doc_id, row.start), (row.other_id, row.other_start)) for at in range(row.n_words - 49)}
    assert found == {(key, at) for key, words in texts.items() for at in range(len(words) - 49) if len(owners[tuple(words[at : at + 50])]) > 1}


def test_near_copies_equal_brute_force(docs, texts):
    classes = {row.doc_id: row.class_id for row in near_dedup.find_classes(docs).collect()}
    assert classes == {key: 4 if 4 <= key < 27 else key for key in texts}
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns and {row.doc_id for row in kept.collect()} == set(texts) - set(range(5, 27))


def alike(a: str, b: str) -> bool:
    if a == b or min(len(a), len(b)) < line_dedup.SHORTEST or abs(len(a) - len(b)) > 1:
        return a == b
    at = next((at for at, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + 1 :] == b[at + 1 :] or a[at + 1 :] == b[at:] or a[at:] == b[at + 1 :]


def test_repeated_lines_equal_brute_force(spark):
    lines = ["".join(CHANCE.choices("abé ", k=CHANCE.choice([5, 19, 20, 21, 30]))) for _ in range(12)]

    def edited(line):
        at, change = CHANCE.randrange(len(line)), CHANCE.randrange(4)
        return [line, line[:at] + "b" + line[at:], line[:at] + line[at + 1 :], line[:at] + "é" + line[at + 1 :]][change]

    texts = [None, "", "\n \n", *("\n".join(edited(edited(CHANCE.choice(lines))) for _ in range(CHANCE.randint(0, 8))) for _ in range(120))]
    seen, expected = [], {}
    for key, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(alike(line, other) for other in seen):
                kept.append(line)
            seen += [line] if line.strip() else []
        expected[key] = None if text is None else "\n".join(kept)
    table = spark.createDataFrame([(key, text, 1, 2, 3) for key, text in enumerate(texts)], "doc_id long, text string, _row int, repeated int, doc int")
    assert line_dedup.drop_repeated_lines(table).columns == table.columns
    assert {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(table).collect()} == expected


def test_lines_with_equal_hashes_are_compared_by_character(spark):
    # Strings of two letters in this order and in the opposite one have equal polynomial hashes of 64 bits.
    signs = ["ab"[bin(at).count("1") % 2] for at in range(2048)]
    first, second = "".join(signs), "".join("b" if sign == "a" else "a" for sign in signs)
    half = "c" * 2100
    texts = [half + first, half + second, half + first + "c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_dedup.variant_hashes(texts[0])[0] == line_dedup.variant_hashes(texts[1])[0]
    assert [row.text for row in line_dedup.drop_repeated_lines(table).orderBy("doc_id").collect()] == [*texts[:2], ""]


def test_short_lines_can_be_compared_too(spark):
    table = spark.createDataFrame([(1, "house"), (2, "mouse"), (3, "hose")], "doc_id long, text string")
    kept = {shortest: [row.text for row in line_dedup.drop_repeated_lines(table, shortest=shortest).orderBy("doc_id").collect()] for shortest in (1, 20)}
    assert kept == {1: ["house", "", ""], 20: ["house", "mouse", "hose"]}


def test_benchmark_items_are_found_in_any_order(spark):
    item, other = prose(30), prose(40)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (4, None)], "item_id long, text string")
    texts = [" ".join(prose(40) + item + prose(9)), " ".join(item[15:] + prose(5) + item[:15]).upper() + "!", " ".join(item[:12] + prose(50)),
             " ".join(prose(60)), None, "", " ".join(other[:28] + prose(3))]
    table = spark.createDataFrame([(key, text, 0.5) for key, text in enumerate(texts)], "doc_id long, text string, coverage double")
    found = {(row.doc_id, row.item_id): (round(row.coverage, 2), row.n_tiles) for row in decontaminate.find_leaks(table, benchmark).collect()}
    assert found == {(0, 1): (1.0, 1), (1, 1): (1.0, 2), (6, 2): (0.7, 1)}
    kept = decontaminate.drop_leaks(table, benchmark)
    assert kept.columns == table.columns and {row.doc_id for row in kept.collect()} == {2, 3, 4, 5}


def brute_tiles(item, document):
    """Greedy string tiling as it is defined: mark a longest match of unmarked words until none of five words is left."""
    marked, other, sizes = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                size = 0
                while i + size < len(item) and j + size < len(document) and item[i + size] == document[j + size] and not {i + size} & marked and not {j + size} & other:
                    size += 1
                best = max(best, (size, -i, -j))
        size, i, j = best[0], -best[1], -best[2]
        if size < decontaminate.SHORTEST:
            return sizes
        marked |= {*range(i, i + size)}
        other |= {*range(j, j + size)}
        sizes.append(size)


def test_tiles_equal_brute_force(spark):
    for _ in range(150):
        words = [str(at) for at in range(CHANCE.randint(5, 30))]  # without repeats in the item, the longest matches are unique but for ties
        cuts = sorted(CHANCE.sample(range(len(words) + 1), 2))
        document = words[cuts[1] :] + ["x"] * CHANCE.randint(0, 2) + words[cuts[0] : cuts[1]] + words[: cuts[0]]
        seeds = [(i, j) for i in range(len(words) - 4) for j in range(len(document) - 4) if words[i : i + 5] == document[j : j + 5]]
        assert sorted(size for _, _, size in decontaminate.tile(seeds)) == sorted(brute_tiles(words, document))


def test_short_items_and_unspaced_scripts(spark):
    items = [(1, "Who wrote Faust?"), (2, "two words"), (3, "日本の首都はどこですか"), (4, "Who wrote Faust?"), (5, "one two three four")]
    texts = ["so who wrote  FAUST, then who wrote faust", "two words only", "問題:日本の首都はどこですか。答え", "who wrote", "one two three", "one two three four"]
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id, row.coverage) for row in found.collect()) == [(0, 1, 1.0), (0, 4, 1.0), (2, 3, 1.0), (5, 5, 1.0)]


def test_near_copies_around_the_bound_equal_a_full_comparison(spark):
    texts = {}
    for group in range(40):
        words = prose(150)
        for key in range(group * 5, group * 5 + 5):
            some = list(words)
            for at in CHANCE.sample(range(150), CHANCE.randint(0, 4)):
                some[at] = f"new{key}"
            texts[key] = some
    sets = {key: {tuple(words[at : at + 5]) for at in range(146)} for key, words in texts.items()}
    root = {key: key for key in texts}
    for b in texts:
        for a in range(b - b % 5, b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {key: low if value == high else value for key, value in root.items()}
    table = spark.createDataFrame([(key, " ".join(words)) for key, words in texts.items()], "doc_id long, text string")
    assert len(set(root.values())) > 45 and {row.doc_id: row.class_id for row in near_dedup.find_classes(table).collect()} == root


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (passages.remove_repeats, suffixes.find_shared, near_dedup.find_classes, line_dedup.report_repeated_lines):
        assert operator(empty).collect() == []
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(empty, items).collect() == []


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    item = prose(30)
    sentence = lambda: "the " + " of the ".join(prose(25)) + "."
    clean, copied = [sentence() + "\n" + sentence() for _ in range(4)], sentence() + "\n" + sentence()
    texts = [*clean, copied, copied, "### " * 50, None, "the " + " of ".join(prose(30)) + " " + " ".join(item)]
    rows = [(key, text, "en", "s", len(text or "")) for key, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {row.doc_id: row.decoded for row in corpus_pipeline.run(spark, scratch_dir).collect()} == dict(enumerate([*clean, copied]))


def test_components_grow_with_more_edges(spark):
    edge = "a long, b long"
    first = components.components(spark.createDataFrame([(1, 2), (2, 3), (7, 8), (20, 21)], edge))
    grown = components.extend(first, spark.createDataFrame([(3, 8), (5, 21), (30, 31), (1, 3)], edge))
    assert dict(grown.collect()) == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 20: 5, 21: 5, 5: 5, 30: 30, 31: 30}
    assert dict(components.extend(first, spark.createDataFrame([], edge)).collect()) == dict(first.collect())
