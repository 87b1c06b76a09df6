import numpy as np
import pytest

from basketlake.llm import jobs, quality


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    features, number, labels = draw.normal(size=(9, 5)), np.array([2, 1, 6]), np.array([0.0, 1.0, 1.0])
    weights = [draw.normal(size=s) for s in [(5, 4), (4,), (4, 3), (4, 3), (3,), (4,), (1,)]]
    model = lambda: quality.Model(np.zeros(5), np.ones(5), *weights)

    def loss():
        chance = quality.scores(model(), features, number)
        return -np.mean(labels * np.log(chance) + (1 - labels) * np.log(1 - chance))

    for weight, gradient in zip(weights, quality._gradients(model(), features, number, labels), strict=True):
        for place in np.ndindex(weight.shape):
            weight[place] += 1e-5
            above = loss()
            weight[place] -= 2e-5
            below = loss()
            weight[place] += 1e-5
            assert gradient[place] == pytest.approx((above - below) / 2e-5, abs=1e-7)


def test_odd_texts_get_a_score(spark):
    texts = [None, "", " ", "word", "!!!", "word " * 200_000, "word"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "score")
    labels = spark.createDataFrame([(i, i % 2) for i in range(7)] + [(3, None)], "score long, quality int")
    model = quality.train(documents, labels, id_column="score")
    found = quality.assess(documents, model).collect()
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
    assert quality.assess(documents.limit(0), model).count() == 0
    untaught = quality.train(documents, labels.limit(0), id_column="score")
    assert quality.assess(documents, untaught).count() == len(texts)


def test_held_out_quality(spark, data_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").collect()}
    found = jobs.quality_scores(spark, f"{data_dir}/sf0.1").collect()
    assert len(found) == spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").count()
    judged = [(labels[r.doc_id], r.score, r.predicted) for r in found if r.held_out and r.doc_id in labels]
    good, bad = ([s for y, s, _ in judged if y == k] for k in (1, 0))
    auc = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert auc >= 0.97
    assert np.mean([y == p for y, _, p in judged]) >= 0.95
