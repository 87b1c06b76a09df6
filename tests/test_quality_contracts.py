import pytest
from pyspark.sql import functions as F

from basketlake.operators import contracts, quality
from builders import lines_frame, sale_line

PAIRS = "product_a string, product_b string, invoices_together bigint, support double, confidence_a_to_b double, confidence_b_to_a double, lift double"


def sources(spark, customers=("C1", "C2"), hierarchy_code="H1"):
    return {
        "clientes": spark.createDataFrame([(c,) for c in customers], "cd_numero_cliente string"),
        "destinatarios": spark.createDataFrame([("D1",)], "cd_destinatario_mercancia string"),
        "productos": spark.createDataFrame([("A", "H1"), ("B", None)], "cd_numero_material string, cd_jerarquia_productos string"),
        "jerarquia": spark.createDataFrame([("A", hierarchy_code), ("B", "H2"), ("Z", "H9")], "cd_numero_material string, cd_jerarquia_completa string"),
        "ventas": lines_frame(spark, [
            sale_line("F1", 1, "C1", "A"), sale_line("F2", 1, "C9", "B"), sale_line("F3", 1, None, None),
        ]),
    }


def report(spark, frames):
    return {(r.check, r.dataset, r.rule): r.violations for r in quality.source_quality_report(spark, frames).collect()}


def test_seeded_faults_are_reported(spark):
    frames = sources(spark, customers=("C1", "C1"), hierarchy_code="H1 ")
    got = report(spark, frames)
    assert len(got) == 15
    assert got[("unique_key", "clientes", "cd_numero_cliente")] == 1
    assert got[("foreign_key", "ventas", "ventas-clientes")] == 1  # C9; the null key passes
    assert got[("hierarchy_consistency", "productos", "cd_jerarquia_productos")] == 1  # trailing space differs
    assert got[("foreign_key", "productos", "productos-jerarquia")] == 0  # Z without a product is fine
    with pytest.raises(quality.DataQualityError):
        quality.require_quality(quality.source_quality_report(spark, frames))


def test_clean_sources_pass_and_missing_columns_are_named(spark):
    frames = sources(spark, customers=("C1", "C9"))
    assert set(report(spark, frames).values()) == {0}
    frames["productos"] = frames["productos"].drop("cd_jerarquia_productos")
    missing = quality.check_required_columns(spark, frames).collect()
    assert [(r.dataset, r.missing_column) for r in missing] == [("productos", "cd_jerarquia_productos")]


def test_unique_key_counts_nulls_as_equal(spark):
    frame = spark.createDataFrame([(None, 1), (None, 1), ("a", 2)], "k string, v long")
    got = quality.check_unique_key({"t": frame}, {"t": ["k"]}).first()
    assert got.duplicate_keys == 1


def pairs(spark, value="2"):
    return spark.createDataFrame([("A", "B", 2, 0.5, 0.75, 0.5, 1.2)], PAIRS)


def test_contract_cases(spark):
    good = pairs(spark)
    assert contracts.contract_validate(good, "gold", "product_pairs").count() == 0
    problems = contracts.contract_validate(
        good.drop("lift").withColumn("invoices_together", F.lit("two")).withColumn("extra", F.lit(1)),
        "gold", "product_pairs",
    ).collect()
    assert sorted((p.column, p.problem) for p in problems) == [
        ("extra", "unexpected"), ("invoices_together", "wrong_type"), ("lift", "missing"),
    ]
    all_null = good.withColumn("lift", F.lit(None).cast("string"))
    assert contracts.contract_validate(all_null, "gold", "product_pairs").count() == 0
    with pytest.raises(contracts.DataContractError):
        contracts.validate_frame(good.drop("lift"), "gold", "product_pairs")
    with pytest.raises(contracts.DataContractError):
        contracts.load_contract("gold", "nope")
