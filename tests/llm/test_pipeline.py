import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_keep_clean_documents_and_columns(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.columns
    total = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == before, name
    texts = [r.text for r in docs.collect()]
    assert len({t.encode().lower() for t in texts}) == len(texts) > 0.6 * total
    sequences = corpus_pipeline.packed(spark, docs, folder)
    assert {r.doc_id for r in sequences.select("doc_id").distinct().collect()} == set(by_id(docs))


def test_stages_take_odd_rows(spark, data_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string, _row string, row string, nearest string, _nearest string, `a.b` string"
    words = "the of and to that is one more text about nothing"
    rows = [(1, words, "en", None, None, "s", "k"), (1, words, "en", None, None, "s", "k"), (2, words.upper(), None, "a", 1, None, None), (3, None, "en", "a", 1, None, None), (4, "", "en", "a", 1, None, None)]
    rows = [(*r, "w", "x", "y", "z", "dot") for r in rows]
    for table in (rows, []):
        docs = spark.createDataFrame(table, columns)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, f"{data_dir}/sf0.001")
            assert docs.columns == [c.split()[0].strip("`") for c in columns.split(", ")]
        assert [(r[0], *r[5:]) for r in docs.collect()] == ([(2, None, None, "w", "x", "y", "z", "dot")] if table else [])
        corpus_pipeline.packed(spark, docs, "").collect()


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    quoted = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    clean = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"thing{i * i}" for i in range(60))
    exact = spark.createDataFrame([(None, clean), (None, clean.upper()), (3, clean), (None, other), (None, other), (3, quoted)], "doc_id long, text string")
    rows = lambda frame: sorted(map(tuple, frame.collect()), key=str)
    assert rows(corpus_pipeline.exact_copies(spark, exact, folder)) == sorted([(3, clean), (None, other), (3, quoted)], key=str)
    near = spark.createDataFrame([(None, clean), (None, clean.replace(" ", "  ")), (4, clean + " "), (4, other)], "doc_id long, text string")
    assert rows(corpus_pipeline.near_copies(spark, near, folder)) == sorted([(4, clean + " "), (4, other)], key=str)
    mixed = spark.createDataFrame([(None, quoted), (None, clean), (5, quoted), (5, other)], "doc_id long, text string")
    assert rows(corpus_pipeline.clean_of_benchmarks(spark, mixed, folder)) == sorted([(None, clean), (5, other)], key=str)


def test_run_writes_every_stage(spark, data_dir):
    found = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert found.count() > 0 and {"sequence_id", "offset"} <= set(found.columns)
