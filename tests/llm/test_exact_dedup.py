import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from basketlake.llm import jobs
from basketlake.llm.exact_dedup import duplicate_groups, sha256

ROWS = [
    (1, "Same Text", "x"), (2, "same text", None), (3, "SAME text ", "y"), (4, None, "z"), (5, "", "z"),
    (6, "Éa", "q"), (7, "éa", "q"), (8, "ÉA", "q"), (9, "long " * 50_000, "q"), (10, "LONG " * 50_000, None),
]


def lower(text):
    return (text or "").encode().lower().decode()


def expected(rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[lower(text)].append(doc)
    return sorted((d, max(g), len(g), d == max(g)) for g in groups.values() for d in g)


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text) % 2], ids=["sha256", "clashing"])
def test_groups_match_brute_force(spark, digest):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, digest string").repartition(5)
    found = duplicate_groups(documents, salts=2, digest=digest)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == expected(ROWS)


def test_hot_text_repeated_rows_and_null_ids(spark):
    rows = [(i, "hot") for i in range(3000)] + [(3, "other"), (3, "other"), (None, "hot"), (None, "lone")]
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(20))
    assert found.where("keep_id = 2999 and group_size = 3001").count() == 3001
    assert found.where("kept").count() == 1 + 2 + 1


def test_empty_table(spark):
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_document_of_the_tables(spark, data_dir, scale):
    found = jobs.exact_duplicates(spark, f"{data_dir}/{scale}")
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()) == expected(rows)
    digests = {r.doc_id: r.text_sha256 for r in found.collect()}
    assert all(digests[d] == hashlib.sha256(lower(t).encode()).hexdigest() for d, t in rows)
