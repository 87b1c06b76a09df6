import random
from itertools import combinations

import pytest
import xxhash

from basketlake.llm import jobs, simhash, words
from basketlake.llm.components import components


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    prints = [0, 1 << 63, (1 << 64) - 1]
    for _ in range(60):
        start = draw.choice(prints) if draw.random() < 0.8 else draw.getrandbits(64)
        for _ in range(draw.randint(1, 3)):
            start ^= 1 << draw.randrange(64)
        prints.append(start)
    prints = list(dict.fromkeys(prints))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    nodes = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    found = {r.node: r.component for r in components(simhash.links(nodes)).collect()}
    near = [(i, j) for (i, a), (j, b) in combinations(enumerate(prints), 2) if (a ^ b).bit_count() <= 2]
    assert {n: found.get(n, n) for n in range(len(prints))} == plain_components(range(len(prints)), near)


def test_components_of_long_paths_and_stars(spark):
    draw = random.Random(1)
    names = draw.sample(range(10_000), 400)
    edges = [*zip(names[:200], names[1:200])] + [(names[200], n) for n in names[201:390]] + [(names[395], names[395])]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges * 2, "a long, b long")).collect()}
    expected = plain_components(names[:390], [e for e in edges if e[0] != e[1]])
    assert found == expected


def test_odd_texts(spark):
    rows = [(5, None), (4, ""), (9, " \n"), (7, "One"), (6, "one"), (None, "one"), (8, "word " * 100_000), (8, "word " * 100_000)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.component_id for r in found if r.doc_id in (4, 5, 9)} == {4}
    assert {r.component_id for r in found if r.doc_id in (6, 7, None)} == {6}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document_of_the_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    prints = {r.doc_id: plain_fingerprint(r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    near = [(i, j) for (i, a), (j, b) in combinations(prints.items(), 2) if (a ^ b).bit_count() <= 2]
    expected = plain_components(prints, near)
    found = jobs.near_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        d: (f"{p:016x}", expected[d]) for d, p in prints.items()
    }


@pytest.mark.parametrize("shingle", [1, 3, 9])
def test_long_texts_in_parts_have_the_same_fingerprint(monkeypatch, shingle):
    texts = [" ".join(f"w{i * i % 97}" for i in range(n)) for n in (0, 1, 2, 3, 8, 9, 10, 200)] + ["\n  a   b " * 30]
    whole = [simhash.fingerprint(t, shingle) for t in texts]
    monkeypatch.setattr(simhash, "parts", lambda text: words.parts(text, 5))
    assert [simhash.fingerprint(t, shingle) for t in texts] == whole
