import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlake.llm import source_audit
from basketlake.llm.words import Block, cut


def expected(rows, least, top):
    """The audit in plain Python."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (g, s), c in groups.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(own.values(), Counter()))
        by_source = {s: shares(c) for s, c in own.items()}
        for source, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), s.encode()) for s, q in by_source.items() if s != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > whole[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                found |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over a small vocabulary with ties, mixed case and letters beyond ASCII."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abÉéß漢kX" for b in ("", "o", "ñ", "zz", "T")]
    made = [
        (draw.choice([" ", "1", "-"]).join(draw.choices(vocabulary, k=draw.randint(0, 40))), lang, source)
        for lang, sources in (("en", "abcd"), ("de", "ab"), (None, "a"), ("xx", ["b", None]))
        for source in sources
        for _ in range(draw.randint(5, 20))
    ]
    return [*made, (None, "en", "silent"), ("rare words", "yy", "a"), ("other", "yy", "b"), *made[:3]]


@pytest.mark.parametrize("bits, cells", [(64, 1 << 20), (4, 40)])
def test_audit_equals_plain_python(spark, rows, monkeypatch, bits, cells):
    monkeypatch.setattr(source_audit, "CELLS", cells)
    monkeypatch.setattr(source_audit, "HELD_COUNTS", 50)
    monkeypatch.setattr(source_audit, "SENT_DIGESTS", cells)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, digest string").repartition(3)
    found = [tuple(r) for r in source_audit.divergence(documents, min_documents=4, top=6, bits=bits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows, 4, 6)


def test_shares_are_exact_for_huge_counts(spark):
    count, total, terms = 7 * 10**12 + 3, 9 * 10**13 - 1, 10**9
    row = spark.range(1).select(source_audit.share(*(source_audit.F.lit(x) for x in (count, total, terms)))).first()
    assert row[0] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def test_a_long_text_is_cut_at_white_space_and_counted_once(monkeypatch):
    data = np.frombuffer(b"aa bb cc aa bb dddddddddddddddd aa", dtype=np.uint8)
    block = Block(0, data, np.array([0, len(data)]))
    assert b"".join(p.data.tobytes() for p in cut(block, 4)) == data.tobytes()
    whole = source_audit._count_block(block, np.array([3]), 64)
    monkeypatch.setattr(source_audit, "cut", lambda b: cut(b, 4))
    assert set(zip(*whole)) == set(zip(*source_audit._count_block(block, np.array([3]), 64)))
    assert sorted(whole.count.tolist()) == [1, 1, 2, 3] and set(whole.docs.tolist()) == {1}


def test_empty_table(spark):
    documents = spark.createDataFrame([], "text string, lang string, source string")
    assert source_audit.divergence(documents).count() == 0
