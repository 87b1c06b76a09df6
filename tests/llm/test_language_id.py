import pytest

from basketlake.llm import jobs, language_id

#: Made up: words of two invented languages.
ROWS = [(i, " ".join(f"{'thing' if i % 2 else 'quelle'}{'erson'[i * k % 5 :]} {'ly' if i % 2 else 'eaux'}" for k in range(1, 9)), "a" if i % 2 else "b") for i in range(60)]


def test_nearest_language_and_rejection(spark):
    train = spark.createDataFrame(ROWS + [(98, "thing", None), (99, None, "a"), (97, "123", "c")], "doc_id long, text string, lang string")
    model = language_id.train(train)
    assert sorted(set(model.languages)) == ["a", "b"] and len(model.languages) <= 2 * language_id.CENTROIDS
    texts = [(1, "THING ly thing", "a"), (2, "eaux quelle", "b"), (3, None, "und"), (4, "", "und"), (5, "12 !?", "und"), (6, "thing " * 90_000, "a"), (6, "thing ly", "a")]
    found = language_id.identify(spark.createDataFrame(texts, "doc_id long, text string, score string"), model).collect()
    assert sorted((r.doc_id, r.lang_pred, r.rejected) for r in found) == sorted((d, lang, lang == "und") for d, _, lang in texts)
    foreign = language_id.identify(spark.createDataFrame([(1, "Ж Щ Ъ Ы Э")], "doc_id long, text string"), model).first()
    assert foreign.rejected and foreign.lang_pred in ("a", "b")


def test_unlearned_languages_are_rejected(spark, data_dir):
    model = language_id.train(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    #: The last two are made up for the test: letters without meaning.
    foreign = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. " * 5,
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        " ".join(f"{i * i * 7919:x}{i * 104729:x}qz" for i in range(1, 300)),
        "xqzv kjwq pfgh zzkx wvbq jjkp qqxz vwkz hxqj bzkf",
    ]
    known = ["the", "the of and to", "der die und", "que la de", "le la et les"]
    found = language_id.identify(spark.createDataFrame(list(enumerate(foreign + known)), "doc_id int, text string"), model)
    assert [r.rejected for r in found.orderBy("doc_id").collect()] == [True] * len(foreign) + [False] * len(known)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language_id.train(none)
    assert language_id.identify(none, model).count() == 0
    assert language_id.identify(spark.createDataFrame([(1, "word")], "doc_id long, text string"), model).first().rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, data_dir, scale):
    rows = {r.doc_id: r for r in spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").collect()}
    found = jobs.languages(spark, f"{data_dir}/{scale}").collect()
    assert len(found) == len(rows)
    judged = [r.lang_pred == rows[r.doc_id].lang for r in found if r.held_out and rows[r.doc_id].lang and rows[r.doc_id].text]
    assert sum(judged) >= 0.98 * len(judged) > 150
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, rows[r.doc_id].text or ""))) for r in found)
    assert sum(r.rejected for r in found if r.lang_pred != "und") <= 0.002 * len(found)
