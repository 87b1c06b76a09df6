import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketlake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Made-up texts with characters that tokenizers treat specially.
TEXTS = ["Hello, World!", None, "", " \n", "don't<|endoftext|>'s \x1c y z q é ́e", "İΣΑΣ \0 x", "ha " * 50, "aaaaaaa", "a" * 999]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def numbers(ids):
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    rows = list(enumerate(TEXTS)) + [(1, "twice"), (1, "twice")]
    documents = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, ids string").repartition(3)
    found = bpe.decode(bpe.encode(documents, FILE), FILE).collect()
    expected = [(doc, library.encode(text or "", add_special_tokens=False).ids) for doc, text in rows]
    assert sorted((r.doc_id, numbers(r.ids)) for r in found) == sorted(expected)
    assert all(r.decoded == library.decode(numbers(r.ids), skip_special_tokens=False) for r in found)


def test_random_texts_in_small_blocks_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 300)
    draw = random.Random(3)
    signs = [*"abcdehinorstt \0\n\x85'.,!09ÉéßİΣςK漢字か😀ﬁǅ각", "́", "'re", " the ", "<|endoftext|>", "<|startoftext|>"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 120))) for _ in range(3000)]
    known = bpe.Coder(open(FILE, encoding="utf-8").read())
    found = list(bpe.encode_all(known, texts))
    assert [numbers(ids) for ids in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [known.decode(ids) for ids in found] == [library.decode(numbers(ids), skip_special_tokens=False) for ids in found]


def test_unknown_ids_are_left_out_and_an_empty_table_passes(spark, library):
    known = bpe.Coder(open(FILE, encoding="utf-8").read())
    assert known.decode(np.array([320, 2**32 - 1, 320], dtype="<u4").tobytes()) == library.decode([320, 320])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty, FILE), FILE).count() == 0
