import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlake.llm import packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_packed(rows, capacity):
    """Sequences are full from 0 without gaps or overlap; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once_and_packs_tightly(seed):
    draw = np.random.default_rng(seed)
    capacity = 64
    counts = np.bincount(np.clip(draw.lognormal(2.5, 1, 3000), 1, capacity).astype(int), minlength=capacity + 1)
    if seed == 5:
        counts = np.bincount([3] * 1000 + [40] * 7, minlength=capacity + 1)
    used = Counter()
    for pattern, times in (patterns := packing.plan(counts)):
        assert sum(n * k for n, k in pattern.items()) <= capacity and times > 0
        for n, k in pattern.items():
            used[n] += k * times
    assert used == Counter({n: c for n, c in enumerate(counts.tolist()) if c})
    least = max(-(-(np.arange(capacity + 1) @ counts) // capacity), counts[capacity // 2 + 1 :].sum())
    assert sum(t for _, t in patterns) <= least + 2 + 0.03 * least


#: Made-up texts with characters that tokenizers treat specially.
TEXTS = ["Hello, World!", None, "", "don't <|endoftext|>x \x1c y\u00a0z\u2003q e\u0301 \u0301e", "İstanbul ΣΑΣ", "a " * 5000, "ha " * 41, "ha " * 41]


def test_pieces_equal_whole_texts_and_are_packed(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 3)
    rows = list(enumerate(TEXTS)) + [(1, "twice"), (1, "twice")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = packing.pack(packing.pieces(documents, FILE, capacity=100), capacity=100).collect()
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        expected += [(doc, i // 100, i, len(ids[i : i + 100]), crc32(ids[i : i + 100].tobytes())) for i in range(0, len(ids), 100)]
    assert sorted(tuple(r)[:5] for r in found) == sorted(expected)
    assert check_packed(found, 100) <= sum(r.length for r in found) // 100 + 2


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(documents, FILE)).count() == 0
