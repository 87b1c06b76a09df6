import hashlib
import random
import re

import pytest

from basketlake.llm import jobs
from basketlake.llm.decontaminate import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def brute_force(text, items, window=13):
    """Number of words, words hit, and items found, by comparing every window with every place."""
    doc, hit, found = words(text), set(), set()
    places = {}
    for size in {min(window, len(words(t))) for _, t in items}:
        for i in range(len(doc) - size + 1):
            places.setdefault(tuple(doc[i : i + size]), []).append(i)
    for item, item_text in items:
        own = words(item_text)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            for place in places.get(tuple(own[i : i + window]), []):
                found.add(str(item))
                hit.update(range(place, place + min(window, len(own))))
    return len(doc), len(hit), sorted(found)


ITEMS = [(1, "a b c d e"), (2, "B C"), (10, "x y z x y z x y"), (3, None), (4, "--"), (5, "É ok")]
ROWS = [
    (1, "q a-b c D e f"), (2, "b, c b c"), (3, None), (4, ""), (5, "x y z x y z x y z x y z q"),
    (6, "é OK"), (7, "É OK"), (8, "nothing here"), (9, "a b"), (10, "c d e"), (10, "c d e"), (11, "f " * 90_000 + "b c"),
]


@pytest.mark.parametrize("size", [1 << 20, 20], ids=["one pass", "several passes"])
def test_matches_brute_force(spark, size):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = contamination(documents, benchmark, window=4, benchmark_bytes=size).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in found) == sorted(
        (d, *brute_force(t, ITEMS, 4)) for d, t in ROWS
    )
    assert {r.doc_id for r in found if r.contaminated} == {1, 2, 5, 7}


def test_longest_match_has_its_place(spark):
    text = "zero one two three four five six seven"
    documents = spark.createDataFrame([(1, f"pad pad {text} pad")], "doc_id long, text string")
    row = contamination(documents, spark.createDataFrame([(1, text)], "item_id long, text string"), window=3).first()
    assert (row.longest_match, tuple(row.longest), [tuple(s) for s in row.spans]) == (8, (8, 2, "1"), [(2, 10)])


def longest_shared(text, items, window):
    """Length, start and item of the longest passage that holds a window of an item, by comparing all places."""
    doc, best = words(text), (0, 0, "")
    for item, item_text in items:
        own = words(item_text)
        for i in range(len(doc)):
            for j in range(len(own)):
                n = 0
                while i + n < len(doc) and j + n < len(own) and doc[i + n] == own[j + n]:
                    n += 1
                if n >= min(window, len(own)):
                    best = min(best, (n, i, str(item)), key=lambda m: (-m[0], m[1], m[2]))
    return best


@pytest.mark.parametrize("size", [1 << 20, 60], ids=["one pass", "several passes"])
def test_longest_match_lies_in_one_item(spark, size):
    draw = random.Random(5)
    items = [(i, " ".join(draw.choices("abc", k=draw.randint(1, 30)))) for i in range(12)]
    texts = [" ".join(items[i][1] for i in draw.sample(range(12), 3)) for _ in range(20)]
    texts += [" ".join(draw.choices("abcd", k=60)) for _ in range(20)] + ["a " * 300, "", "x"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in contamination(documents, benchmark, window=5, benchmark_bytes=size).collect():
        length, start, _ = longest_shared(texts[row.doc_id], items, 5)
        assert (row.longest_match, row.longest.start if row.longest else 0) == (length, start)
        if length:
            passage = words(texts[row.doc_id])[start : start + length]
            assert " ".join(passage) in dict((str(i), t) for i, t in items)[row.longest.item]
        covered = [range(*s) for s in row.spans]
        assert all(a.stop < b.start for a, b in zip(covered, covered[1:]))
        assert (row.n_words, row.n_hit, row.items) == brute_force(texts[row.doc_id], items, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    row = contamination(some, none.withColumnRenamed("doc_id", "item_id")).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document_of_the_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.benchmark_contamination(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        total, hit, names = brute_force(texts[row.doc_id], items)
        assert (row.n_words, row.n_hit, row.n_items) == (total, hit, len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert row.contaminated == (hit > 0 and 20 * hit >= total)
