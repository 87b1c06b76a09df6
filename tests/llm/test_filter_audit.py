import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from basketlake.llm import filter_audit

LONG = " ".join(f"w{n}" for n in range(200))
#: Made-up documents: id, text, source, good, toxic.
ROWS = [
    (1, LONG, "a", True, False),
    (2, LONG, "a", True, None),
    (3, LONG, None, False, True),
    (4, "w " * 250, "a", None, True),
    (5, None, "a", None, None),
    (6, "", "b", True, None),
    (7, LONG + " |", "a", None, None),
    (8, LONG.upper(), "b", None, None),
    (9, "W W | é\tx\x1cy W", "a", True, True),
    (9, "W W | é\tx\x1cy W", "a", True, True),
    (10, "W W | é\tx\x1cy W", "b", False, True),
    (None, LONG, "b", None, None),
]


def fails(doc, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows),
    }


def expected(rows):
    judged = [(source or "", fails(doc, text or "", rows), good, toxic) for doc, text, source, good, toxic in rows]
    found, by_filter = {}, defaultdict(int)
    for part in {j[0] for j in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            for step, name in enumerate(order, 1):
                gone = [j for j in left if j[1][name]]
                all_failing = [j for j in judged if j[0] == part and j[1][name]]
                left = [j for j in left if not j[1][name]]
                only = sum(sum(j[1].values()) == 1 for j in all_failing)
                by_filter[part, name] += len(gone)
                good, toxic = sum(j[2] is True for j in gone), sum(j[3] is True for j in gone)
                found[part, order, step] = [len(left), len(gone), len(all_failing) - len(gone), only, good, toxic]
    return {(*key, *row, by_filter[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_every_order_equals_running_the_filters(spark):
    documents = spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, good boolean, toxic boolean, digest string")
    judged = filter_audit.judge(documents)
    flags = {(r.doc_id, r.failed) for r in judged.collect()}
    assert flags == {(d, sum(1 << "ABCDE".index(k) for k, v in fails(d, t or "", ROWS).items() if v)) for d, t, *_ in ROWS}
    marks = documents.select("doc_id", "good", "toxic").distinct()
    found = filter_audit.interactions(judged.join(marks, judged.doc_id.eqNullSafe(marks.doc_id)))
    assert {tuple(r) for r in found.collect()} == expected(ROWS)


def test_long_texts_are_judged_whole(monkeypatch):
    monkeypatch.setattr(filter_audit.parts, "__defaults__", (10,))
    text = LONG + " w1 w2"
    assert filter_audit.own_failures(text) == 0
    assert filter_audit.own_failures(text + " | " + "A" * 30) == 4 + 8


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    judged = filter_audit.judge(documents).withColumns({"good": F.lit(True), "toxic": F.lit(True)})
    assert filter_audit.interactions(judged).count() == 0
