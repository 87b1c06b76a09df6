from datetime import date, datetime

import pytest

from basketlake.operators import conform
from basketlake.operators.dedupe import dedupe_latest
from basketlake.operators.quality import DataQualityError
from builders import lines_frame, sale_line


def test_classification_rules(spark):
    rows = [
        sale_line("A", 1, "C", "P", 1.0, 0.0, 5.0),
        sale_line("A", 2, "C", "P", -1.0, 0.0, 5.0),
        sale_line("A", 3, "C", "P", None, None, None),
        sale_line("A", 4, "C", "P", 1.0, float("nan"), -0.0),
        sale_line("A", 5, "C", "P", -1.0, 5.0, 5.0),
    ]
    typed = conform.classify_movements(conform.normalize_sales_types(lines_frame(spark, rows)))
    got = {r.nu_item_factura: r for r in typed.collect()}
    assert got[1].movement_type == "zero_value"
    assert got[2].movement_type == "return"
    assert got[3].movement_type == "sale"
    assert got[4].movement_type == "zero_value" and got[4].vr_neto_factura_posicion_signo is None
    assert got[5].movement_type == "return"
    assert got[1].fc_movimiento == datetime(2026, 1, 1)


def test_dedupe_prefers_null_time_then_later_landing(spark):
    early, late = datetime(2026, 1, 2), datetime(2026, 1, 3)
    rows = [
        sale_line("F1", 10, "C", "OLD", ts=datetime(2026, 1, 1, 9), ingested=early),
        sale_line("F1", 10, "C", "NULLTS", ts=None, ingested=early),
        sale_line("F2", 10, "C", "FIRST", ts=datetime(2026, 1, 1, 9), ingested=early),
        sale_line("F2", 10, "C", "SECOND", ts=datetime(2026, 1, 1, 9), ingested=late),
        sale_line("F2", 10, "C", "SECOND", ts=datetime(2026, 1, 1, 9), ingested=late),  # exact copy
    ]
    got = {r.nu_factura: r.cd_numero_material for r in dedupe_latest(lines_frame(spark, rows)).collect()}
    assert got == {"F1": "NULLTS", "F2": "SECOND"}


def test_dedupe_ignores_partitioning(spark):
    rows = [sale_line(f"F{i % 7}", i % 3, "C", f"P{i}", ts=datetime(2026, 1, 1, i % 5)) for i in range(60)]
    frame = lines_frame(spark, rows)
    one = sorted(dedupe_latest(frame).collect())
    many = sorted(dedupe_latest(frame.repartition(7)).collect())
    assert one == many


def test_dim_product_suffixes_and_duplicate_keys(spark):
    products = spark.createDataFrame([("A", "x", "H1"), ("B", "y", "H2")], "cd_numero_material string, nm string, code string")
    hierarchy = spark.createDataFrame([("A", "z", "H1"), ("Z", "q", "H9")], "cd_numero_material string, nm string, full string")
    joined = conform.dim_product(products, hierarchy)
    assert joined.columns == ["cd_numero_material", "nm_product", "code", "nm_hierarchy", "full"]
    assert [r.cd_numero_material for r in joined.collect()] == ["A"]
    with pytest.raises(DataQualityError):
        conform.dim_product(products.unionByName(products), hierarchy)


def test_calendar_flags_null_date(spark):
    rows = [sale_line("F1", 1, "C", "P", day=date(2026, 7, 28)), sale_line("F2", 1, "C", "P", day=None)]
    holidays = spark.createDataFrame([(date(2026, 7, 28), "Fiestas Patrias", "Independence Day")],
                                     "date date, localName string, name string")
    flagged = {r.nu_factura: r for r in conform.calendar_flags(
        conform.normalize_sales_types(lines_frame(spark, rows)), holidays).collect()}
    assert (flagged["F1"].is_weekend, flagged["F1"].is_holiday, flagged["F1"].holiday_name) == (False, True, "Fiestas Patrias")
    assert (flagged["F2"].is_weekend, flagged["F2"].is_holiday, flagged["F2"].holiday_name) == (None, None, None)
