"""Plan shape: no Python on the hot path, no cartesian products, pushed-down filters."""

import os
import re

from basketlake import jobs
from basketlake.operators import affinity, marts
from basketlake.operators.dedupe import dedupe_latest
from basketlake.operators.joins import left_lookup, measured_bytes
from builders import lines_frame, sale_fact, sale_line


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_gold_plans_stay_in_the_jvm(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("basket_items", "association_rules", "recommendation_candidates", "sales_years"):
        text = plan(getattr(jobs, name)(spark, root))
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_cursor_filter_reaches_the_scan(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    text = plan(jobs.source_incremental_extract(spark, root))
    assert "PushedFilters: [IsNotNull(ts_movimiento), GreaterThan(ts_movimiento" in text


def test_top_k_uses_a_partial_group_limit(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frame = jobs._recommendations(spark, root)
    frame.collect()
    text = plan(frame)
    assert "WindowGroupLimit" in text


def test_versions_are_not_sorted_before_their_shuffle(spark):
    text = plan(dedupe_latest(lines_frame(spark, [sale_line("F1", 1, "C1", "A"), sale_line("F1", 2, "C1", "B")])))
    assert text.count("Exchange") == 1
    assert "Sort" not in text[text.index("Exchange"):]


def test_summary_and_baskets_take_one_shuffle(spark):
    fact = sale_fact(spark, [sale_line("F1", 1, "C1", "A"), sale_line("F1", 2, "C1", "B")])
    summary = marts.sales_summary(fact.withColumnRenamed("cd_centro", "product_ds_jerarquia_nivel_1"))
    assert plan(summary).count("Exchange") == 1
    assert plan(affinity.basket_blocks(affinity.basket_items(fact))).count("Exchange") == 1


def test_pairs_shuffle_the_basket_items_once(spark):
    fact = sale_fact(spark, [sale_line("F1", 1, "C1", "A"), sale_line("F1", 2, "C1", "B"), sale_line("F2", 1, "C1", None)])
    pairs = affinity.product_pairs(affinity.basket_items(fact))
    assert [(p.product_a, p.product_b, p.support) for p in pairs.collect()] == [("A", "B", 0.5)]
    by_invoice = re.findall(r"ShuffleQueryStage [^\n]*\n[^\n]*- Exchange hashpartitioning\(nu_factura[^\n]*plan_id=(\d+)", plan(pairs))
    assert len(set(by_invoice)) == 1


def test_a_large_lookup_is_sent_in_parts_and_the_fact_stays_in_place(spark):
    fact = lines_frame(spark, [sale_line("F1", n, "C1", f"P{n}") for n in range(40)] + [sale_line("F2", 1, "C1", None)])
    products = spark.createDataFrame([(f"P{n}", f"name {n}", None) for n in range(1, 60)], "cd_numero_material string, name string, brand string")
    found = left_lookup(fact, products, "cd_numero_material", max_bytes=measured_bytes(products) // 3)
    text = plan(found)
    assert text.count("BroadcastHashJoin") == 4 and "hashpartitioning" not in text
    whole = fact.join(products, "cd_numero_material", "left")
    assert found.columns == whole.columns
    assert sorted(found.collect(), key=str) == sorted(whole.collect(), key=str)
