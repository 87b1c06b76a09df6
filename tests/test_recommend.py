import math
import random
from datetime import date, datetime, timezone

from basketlake.operators import affinity, marts, recommend
from basketlake.operators.affinity import RuleThresholds
from builders import sale_fact, sale_line

GENERATED = datetime(2026, 1, 2, 3, 0, tzinfo=timezone.utc)


def recommend_all(fact, thresholds, k=10):
    pairs = affinity.product_pairs(affinity.basket_items(fact))
    rules = affinity.association_rules(pairs, thresholds)
    cands = recommend.recommendation_candidates(recommend.purchases(fact), rules)
    return recommend.recommendations(cands, GENERATED, k)


def test_golden_recommendations(spark):
    fact = sale_fact(spark, [
        sale_line("I1", 1, "C1", "A"), sale_line("I1", 2, "C1", "B"),
        sale_line("I2", 1, "C2", "A"), sale_line("I2", 2, "C2", "B"),
        sale_line("I3", 1, "C3", "A"), sale_line("I4", 1, "C4", "B"),
    ])
    recs = recommend_all(fact, RuleThresholds(2, 0.0, 0.0, 0.0)).collect()
    assert sorted((r.customer_id, r.recommended_product_id, r.recommendation_rank) for r in recs) == [
        ("C3", "B", 1), ("C4", "A", 1),
    ]
    assert all(math.isclose(r.score, 0.651030, abs_tol=1e-6) for r in recs)
    assert recommend_all(fact, RuleThresholds()).count() == 0


def test_only_returned_product_stays_eligible(spark):
    fact = sale_fact(spark, [
        sale_line("F1", 1, "C1", "A"), sale_line("F1", 2, "C1", "B"),
        sale_line("F2", 1, "C2", "A"),
        sale_line("F3", 1, "C2", "B", quantity=-1.0, net=-20.0, revenue=-20.0),
    ])
    recs = recommend_all(fact, RuleThresholds(1, 0.0, 0.0, 0.0)).collect()
    assert [(r.customer_id, r.recommended_product_id) for r in recs] == [("C2", "B")]
    assert math.isclose(recs[0].score, 0.346574, abs_tol=1e-6)


def test_best_rule_tie_goes_to_lower_supporting_product(spark):
    rules = spark.createDataFrame(
        [("Y", "R", 3, 0.1, 0.5, 2.0), ("X", "R", 3, 0.1, 0.5, 2.0)],
        "supporting_product_id string, recommended_product_id string, invoices_together bigint, "
        "support double, confidence double, lift double",
    )
    owned = spark.createDataFrame([("C1", "X"), ("C1", "Y")], "customer_id string, product_id string")
    recs = recommend.recommendations(recommend.recommendation_candidates(owned, rules), GENERATED).collect()
    assert [(r.recommended_product_id, r.supporting_product_id) for r in recs] == [("R", "X")]


def test_top_k_cut_with_ties_and_laws(spark):
    rules = spark.createDataFrame(
        [("S", f"R{i}", 2, 0.1, 0.5, 2.0) for i in range(5)] + [("S", "OWNED", 2, 0.1, 0.9, 9.0)],
        "supporting_product_id string, recommended_product_id string, invoices_together bigint, "
        "support double, confidence double, lift double",
    )
    owned = spark.createDataFrame([("C1", "S"), ("C1", "OWNED")], "customer_id string, product_id string")
    recs = recommend.recommendations(recommend.recommendation_candidates(owned, rules), GENERATED, top_k=3)
    got = sorted((r.recommendation_rank, r.recommended_product_id) for r in recs.collect())
    assert got == [(1, "R0"), (2, "R1"), (3, "R2")]


def test_profiles_and_summary_keep_the_rules(spark):
    fact = sale_fact(spark, [
        sale_line("I1", 1, "C1", "A", revenue=None), sale_line("I1", 2, None, "B"),
        sale_line("I2", 1, "C1", "A", quantity=-1.0), sale_line("I3", 1, "C2", "A", revenue=0.0),
    ])
    summary = marts.sales_summary(fact.withColumn("product_ds_jerarquia_nivel_1", fact["cd_numero_material"]))
    by_customer = {r.customer_id: r for r in summary.collect()}
    assert by_customer["C1"].revenue == 0.0  # all-null revenue sums to 0
    assert None in by_customer  # null customers keep their own group
    assert "C2" not in by_customer  # zero-value lines are not sales
    profiles = marts.customer_360(fact, fact.sparkSession.createDataFrame([], "customer_id string")).collect()
    assert [(p.customer_id, p.invoice_count, p.recommended_products_count) for p in profiles] == [("C1", 1, 0)]


def test_dropping_far_rules_changes_nothing_with_ties_present(spark):
    draw = random.Random(4)
    rules = spark.createDataFrame(
        [(s, r, draw.randrange(2, 5), 0.5, draw.choice([0.5, 0.25]), draw.choice([1.0, 2.0])) for s in range(12) for r in range(30) if s != r],
        "supporting_product_id string, recommended_product_id string, invoices_together long, support double, confidence double, lift double",
    )
    owned = spark.createDataFrame(
        sorted({(f"C{draw.randrange(9)}", str(draw.randrange(14))) for _ in range(50)}), "customer_id string, product_id string"
    )
    at = datetime(2026, 1, 1, tzinfo=timezone.utc)
    whole = recommend.recommendations(recommend.recommendation_candidates(owned, rules), at, 3)
    assert sorted(map(str, recommend.top_recommendations(owned, rules, at, 3).collect())) == sorted(map(str, whole.collect()))


def test_candidates_made_beside_their_customers_purchases_are_the_same(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TASK_CANDIDATES", 100)
    draw = random.Random(5)
    rules = spark.createDataFrame(
        [(str(s), str(r), draw.randrange(2, 5), 0.5, draw.random(), 1.5) for s in range(12) for r in range(20) if s != r],
        "supporting_product_id string, recommended_product_id string, invoices_together long, support double, confidence double, lift double",
    )
    bought = sorted({(f"C{draw.randrange(9)}", str(draw.randrange(14))) for _ in range(50)})
    owned = spark.createDataFrame(bought, "customer_id string, product_id string")
    found = recommend.recommendation_candidates(owned, rules, by_customer=True)
    joined = recommend.recommendation_candidates(owned, rules)
    assert found.columns == joined.columns and found.count() > 0
    assert sorted(map(str, found.collect())) == sorted(map(str, joined.collect()))
    made = sum(1 + 19 * (int(product) < 12) for _, product in bought)
    assert found.rdd.getNumPartitions() == made // 100 + 1
    assert recommend.recommendation_candidates(owned.limit(0), rules, by_customer=True).count() == 0


def test_a_popular_product_is_spread_over_blocks_and_loses_no_candidate(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_CANDIDATES", 500)
    monkeypatch.setattr(recommend, "BLOCK_RULES", 25)
    rules = spark.createDataFrame(
        [("HOT", f"R{r}", 2, 0.1, 0.5, 2.0) for r in range(100)] + [("RARE", "R1", 2, 0.1, 0.5, 2.0)],
        "supporting_product_id string, recommended_product_id string, invoices_together bigint, support double, confidence double, lift double",
    )
    owned = spark.createDataFrame([(f"C{c}", p) for c in range(200) for p in ("HOT", "RARE")[: 1 + c % 2]], "customer_id string, product_id string")
    triggered = recommend.triggered_rules(owned, rules)
    blocks = triggered.groupBy("supporting_product_id", "_buyer_block", "_rule_block").count().collect()
    assert len(blocks) == 10 * 4 + 1 and max(b["count"] for b in blocks) < 2 * 500
    found = sorted((r.customer_id, r.supporting_product_id, r.recommended_product_id) for r in triggered.collect())
    assert found == sorted([(f"C{c}", "HOT", f"R{r}") for c in range(200) for r in range(100)] + [(f"C{c}", "RARE", "R1") for c in range(1, 200, 2)])


def test_backtest_judges_customers_who_bought_later(spark):
    day = lambda number: date(2025, 6, number)
    late = date(2025, 7, 1)
    fact = sale_fact(spark, [
        sale_line("I1", 1, "C1", "A", day=day(1)), sale_line("I1", 2, "C1", "B", day=day(1)), sale_line("I1", 3, "C1", "D", day=day(1)),
        sale_line("I2", 1, "C2", "A", day=day(2)), sale_line("I2", 2, "C2", "B", day=day(2)), sale_line("I2", 3, "C2", "D", day=day(2)),
        sale_line("I3", 1, "C3", "A", day=day(3)), sale_line("I4", 1, "C4", "A", day=day(4)), sale_line("I5", 1, "C5", "A", day=day(4)),
        sale_line("I6", 1, "C3", "B", day=late), sale_line("I7", 1, "C3", "B", day=late), sale_line("I8", 1, "C4", "Z", day=late),
        sale_line("I9", 1, "C5", "B", day=None),
    ])

    def made(lines):
        pairs = affinity.product_pairs(affinity.basket_items(lines))
        rules = affinity.association_rules(pairs, RuleThresholds(2, 0.0, 0.0, 0.0))
        return recommend.top_recommendations(recommend.purchases(lines), rules, GENERATED, 10)

    found = {r.recommendation_rank: (r.customers, r.hits, r.hit_rate) for r in recommend.backtest(fact, datetime(2025, 7, 1), made).collect()}
    assert found == {1: (2, 1, 0.5), 2: (2, 0, 0.0)}


def test_changes_between_two_versions(spark):
    ddl = "customer_id string, recommended_product_id string, recommendation_rank bigint"
    earlier = spark.createDataFrame([("C1", "A", 1), ("C1", "B", 2), ("C1", "D", 3), ("C1", "E", 4)], ddl)
    later = spark.createDataFrame([("C1", "A", 1), ("C1", "E", 2), ("C2", "A", 1)], ddl)
    bought = spark.createDataFrame([("C1", "B"), ("C2", "D")], "customer_id string, product_id string")
    assert {tuple(r) for r in recommend.changes(earlier, later, bought).collect()} == {
        ("C1", "B", "bought", 2, None), ("C1", "D", "dropped", 3, None), ("C1", "E", "moved", 4, 2), ("C2", "A", "new", None, 1),
    }
    assert recommend.changes(later, later, bought).count() == 0


def test_reorders_are_due_after_the_usual_gap(spark):
    days = [date(2025, 12, 1), date(2025, 12, 1), date(2025, 12, 4), date(2025, 12, 8), None]
    rows = [sale_line(f"F{n}", 1, "C1", "A", day=day) for n, day in enumerate(days)]
    rows += [sale_line("F8", 1, "C1", "B"), sale_line("F9", 1, None, "A"), sale_line("G1", 1, "C1", "A", day=date(2025, 12, 9), quantity=-1.0)]
    found = recommend.reorder_due(sale_fact(spark, rows), date(2026, 1, 1)).collect()
    assert [tuple(r) for r in found] == [("C1", "A", 3, date(2025, 12, 8), 3.5, date(2025, 12, 12), 20)]
