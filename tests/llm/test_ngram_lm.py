import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from basketlake.llm import jobs, ngram_lm

#: Made up for the test.
TEXTS = ["the cat sat on the mat", "The CAT ran", None, "", "a  a\ta\na a a a a", "ÉA éa", "dog"]


def words(text):
    return [*(text or "").encode().lower().split(), None]


def exact_scores(training, texts, strength=5.0):
    """The model with exact counts, in which a pair counts as the smallest count of its level."""
    single = Counter(w for t in training for w in words(t))
    pairs = Counter(p for t in training for p in zip([None, *words(t)], words(t)))
    total, distinct = sum(single.values()), len(single)
    for text in texts:
        base = score = 0.0
        for before, word in zip([None, *words(text)], words(text)):
            chance = (single[word] + 0.5) / (total + 0.5 * (distinct + 1))
            seen = single[before]
            held = max(level for level in ngram_lm.LEVELS.tolist() if level <= pairs[before, word])
            held *= (1 - ngram_lm.FILLED**4) * seen / (seen + distinct * ngram_lm.FILLED**10)
            base += math.log10(chance)
            weight = strength * max(seen, 1) ** 0.8
            score += math.log10((held + weight * chance) / (max(seen, held) + weight))
        yield len(words(text)), sum(single[w] > 0 for w in words(text)), base, score


def test_scores_match_exact_counts_in_one_pass_and_in_several(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "SEGMENT_BYTES", 20)
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = ngram_lm.train(documents.where("doc_id <> 6"))
    expected = list(exact_scores(TEXTS[:6], TEXTS))
    assert model.n_segments > 2
    for size in (1 << 20, 1):
        found = ngram_lm.score(documents, model, broadcast_bytes=size).orderBy("doc_id").collect()
        # With so few n-grams a false positive is unlikely but would show as a slightly higher score.
        np.testing.assert_allclose([r[1:] for r in found], expected, rtol=1e-9)


def test_a_part_passes_through_the_driver_in_small_pieces(spark, monkeypatch):
    monkeypatch.setattr(ngram_lm, "SEGMENT_BYTES", 20)
    monkeypatch.setattr(ngram_lm, "PIECE_BYTES", 1)
    loaded, load = [], ngram_lm.load_part
    monkeypatch.setattr(ngram_lm, "load_part", lambda model, first, end: loaded.append((first, end)) or load(model, first, end))
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    model = ngram_lm.train(documents)
    found = ngram_lm.score(documents, model).orderBy("doc_id").collect()
    assert loaded == [(n, n + 1) for n in range(model.n_segments)] and len(loaded) > 2
    np.testing.assert_allclose([r[1:] for r in found], list(exact_scores(TEXTS, TEXTS)), rtol=1e-9)


def test_chances_of_all_next_words_sum_to_one_at_most(spark):
    vocabulary = [f"w{n}" for n in range(100_000)]
    followers = {"once": 1, "middling": 40, "frequent": 5000}
    texts = [" ".join(vocabulary[n : n + 500]) for n in range(0, len(vocabulary), 500)]
    texts += [f"{word} {vocabulary[7 * n % 3000]}" for word, times in followers.items() for n in range(times)]
    model = ngram_lm.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    part = ngram_lm.load_part(model, 0, model.n_segments)
    after = ngram_lm.tokens(next(ngram_lm.blocks(pa.array([" ".join([*vocabulary, *followers])])))).hashes
    counts = np.append(np.ones(len(vocabulary)), [*followers.values(), len(texts)])
    counts[:3000] += np.bincount([7 * n % 3000 for times in followers.values() for n in range(times)], minlength=3000)
    chance = (counts + 0.5) / (model.total + 0.5 * (model.distinct + 1))
    for word, times in followers.items():
        place = len(vocabulary) + list(followers).index(word)
        before = after[place : place + 1]
        levels = ngram_lm.level_of(ngram_lm.mix(before * np.uint64(3) + after), part, model.n_segments)
        found = ngram_lm.next_chance(levels, np.full(len(after), float(times)), chance, model.distinct, 5.0)
        assert 0.5 < found.sum() <= 1.01
        assert found[levels > 0].sum() > 2 * chance[levels > 0].sum()


def test_trigrams_raise_the_score_of_a_copy(spark):
    text = "one two three four five six seven eight"
    rows = [(0, text), (1, "two one four three six five eight seven")] + [(i, f"one two {i} three four") for i in range(2, 60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    of = lambda order: {r.doc_id: r.score for r in ngram_lm.score(documents, ngram_lm.train(documents, order=order)).collect()}
    two, three = of(2), of(3)
    assert three[0] > two[0] > two[1]


def test_empty_corpus_and_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = ngram_lm.train(none)
    assert ngram_lm.score(none, model).count() == 0
    row = ngram_lm.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_held_out_documents_score_above_the_word_model(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = lambda doc: zlib.crc32(str(doc).encode()) % 5 == 1
    training = [t for d, t in rows.items() if not held(d)]
    found = jobs.language_model_scores(spark, folder).collect()
    assert len(found) == len(rows) and all(r.held_out == held(r.doc_id) for r in found)
    for row, (tokens, known, base, _) in zip(found, exact_scores(training, [rows[r.doc_id] for r in found]), strict=True):
        assert (row.n_tokens, row.n_known) == (tokens, known)
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert row.train_tokens == sum(len(words(t)) for t in training)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
