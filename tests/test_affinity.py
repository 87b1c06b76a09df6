import itertools
import math
import random

from pyspark.sql import functions as F

from basketlake.operators import affinity
from builders import sale_fact, sale_line


def pairs_of(spark, rows):
    fact = sale_fact(spark, rows)
    return {
        (r.product_a, r.product_b): r
        for r in affinity.product_pairs(affinity.basket_items(fact)).collect()
    }


def test_golden_affinity_pair(spark):
    rows = [
        sale_line("I1", 1, "C1", "A"), sale_line("I1", 2, "C1", "B"),
        sale_line("I2", 1, "C2", "A"), sale_line("I2", 2, "C2", "B"),
        sale_line("I3", 1, "C3", "A"), sale_line("I4", 1, "C4", "B"),
    ]
    pair = pairs_of(spark, rows)[("A", "B")]
    assert pair.invoices_together == 2
    assert pair.support == 0.5
    assert math.isclose(pair.confidence_a_to_b, 2 / 3)
    assert math.isclose(pair.lift, 8 / 9)


def test_string_order_repeats_nulls_and_returns(spark):
    rows = [
        sale_line("I1", 1, "C1", "9"), sale_line("I1", 2, "C1", "10"),
        sale_line("I1", 3, "C1", "9"),  # same product twice on one invoice
        sale_line("I1", 4, "C1", None),  # null material never pairs
        sale_line("I2", 1, "C2", "9"), sale_line("I2", 2, "C2", "11", quantity=-1.0, net=-5.0, revenue=-5.0),
        sale_line("I3", 1, "C3", None),  # counts toward N only
    ]
    pairs = pairs_of(spark, rows)
    assert set(pairs) == {("10", "9")}
    assert pairs[("10", "9")].invoices_together == 1
    # N = 3 invoices with a sale line (I3's null-material line included).
    assert math.isclose(pairs[("10", "9")].support, 1 / 3)
    counts = {
        r.product_id: (r.product_invoices, r.total_invoices)
        for r in affinity.product_invoice_counts(affinity.basket_items(sale_fact(spark, rows))).collect()
    }
    assert counts == {"9": (2, 3), "10": (1, 3)}


def test_pairs_match_brute_force(spark):
    baskets = {
        "I1": ["A", "B", "C"], "I2": ["A", "C"], "I3": ["B", "C", "D"], "I4": ["D"],
        "I5": ["A", "B", "C", "D"], "I6": ["C"],
    }
    rows = [sale_line(i, n, "C1", p) for i, ps in baskets.items() for n, p in enumerate(ps)]
    got = pairs_of(spark, rows)
    n = len(baskets)
    c = {p: sum(p in ps for ps in baskets.values()) for p in "ABCD"}
    expected = {}
    for ps in baskets.values():
        for a, b in itertools.combinations(sorted(set(ps)), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert set(got) == set(expected)
    for (a, b), t in expected.items():
        r = got[(a, b)]
        assert r.invoices_together == t
        assert math.isclose(r.support, t / n)
        assert math.isclose(r.confidence_a_to_b, t / c[a])
        assert math.isclose(r.confidence_b_to_a, t / c[b])
        assert math.isclose(r.lift, (t / n) / ((c[a] / n) * (c[b] / n)))


def test_rules_are_inclusive_and_per_direction(spark):
    pairs = spark.createDataFrame(
        [("A", "B", 2, 0.0001, 0.01, 0.009, 1.0), ("C", "D", 1, 0.5, 0.9, 0.9, 3.0)],
        "product_a string, product_b string, invoices_together bigint, support double, "
        "confidence_a_to_b double, confidence_b_to_a double, lift double",
    )
    rules = affinity.association_rules(pairs).collect()
    assert [(r.supporting_product_id, r.recommended_product_id) for r in rules] == [("A", "B")]


def test_top_pairs_order_and_label(spark):
    pairs = spark.createDataFrame(
        [("A", "B", 2, 0.1, 0.5, 0.5, 2.0), ("A", "C", 3, 0.1, 0.5, 0.5, 2.0),
         ("B", "C", 1, 0.1, 0.5, 0.5, 9.0), ("C", "D", 2, 0.1, 0.5, 0.5, 1.0)],
        "product_a string, product_b string, invoices_together bigint, support double, "
        "confidence_a_to_b double, confidence_b_to_a double, lift double",
    )
    top = affinity.top_pairs_by_lift(pairs, n=2).orderBy("lift_rank").collect()
    assert [(r.lift_rank, r.pair) for r in top] == [(1, "A → C"), (2, "A → B")]


def test_no_sales_gives_empty_pairs_with_schema(spark):
    fact = sale_fact(spark, [sale_line("I1", 1, "C1", "A", quantity=-1.0)])
    pairs = affinity.product_pairs(affinity.basket_items(fact))
    assert pairs.count() == 0
    assert pairs.columns[:3] == ["product_a", "product_b", "invoices_together"]
    assert pairs.where(F.col("lift").isNull()).count() == 0


def test_a_very_large_basket_gives_all_pairs_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BASKET_BLOCK", 40)
    rows = [("F1", f"P{i:03d}") for i in range(300)] + [("F2", "P001"), ("F2", "P002"), ("F3", None)]
    items = spark.createDataFrame(rows, "nu_factura string, cd_numero_material string")
    found = {(r.product_a, r.product_b): r.invoices_together for r in affinity.co_occurrences(items).collect()}
    expected = {(a[1], b[1]): 1 for a, b in itertools.combinations(rows[:300], 2)} | {("P001", "P002"): 2}
    assert found == expected
    blocks = affinity.basket_blocks(items).where("nu_factura = 'F1'").groupBy("_block").count().collect()
    assert len(blocks) == 8 and max(r["count"] for r in blocks) < 80


def test_bundle_rules_match_brute_force(spark):
    draw = random.Random(2)
    baskets = {f"F{i}": {draw.choice("ABCDEFG") for _ in range(draw.randrange(1, 6))} for i in range(40)}
    rows = [(f, p) for f, basket in baskets.items() for p in basket] + [("N1", None), ("N2", None)]
    minimums = affinity.RuleThresholds(2, 0.05, 0.4, 1.0)
    total, holding = len(baskets) + 2, lambda *wanted: sum(set(wanted) <= basket for basket in baskets.values())
    expected = {}
    for three in itertools.combinations("ABCDEFG", 3):
        for third in three:
            a, b = (p for p in three if p != third)
            together, pair, alone = holding(*three), holding(a, b), holding(third)
            if together >= 2 and 20 * together >= total and 5 * together >= 2 * pair and together * total >= pair * alone:
                expected[a, b, third] = (together, together / total, together / pair, (together / pair) / (alone / total))
    found = affinity.bundle_rules(spark.createDataFrame(rows, "nu_factura string, cd_numero_material string"), minimums).collect()
    assert {tuple(r)[:3]: tuple(r)[3:4] for r in found} == {k: v[:1] for k, v in expected.items()} and expected
    assert all(math.isclose(x, y) for r in found for x, y in zip(tuple(r)[4:], expected[tuple(r)[:3]][1:]))
