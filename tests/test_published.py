"""Published datasets against small tables written by hand; every value is made up for the test."""

from datetime import date, datetime, timezone

import pytest

from basketlake import schemas
from basketlake.lake import snapshots
from basketlake.operators import calendar, conform, contracts, recommend
from basketlake.plans.gold import GoldSettings, publish_gold
from basketlake.plans.load import LoadRun
from basketlake.sources.tables import Sources
from builders import lines_frame, sale_line

AT = datetime(2026, 1, 2, 3, 0, tzinfo=timezone.utc)


def table(spark, ddl, *rows):
    """Rows given as dictionaries; all other columns are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.columns(ddl)) for row in rows], ddl)


@pytest.fixture(scope="module")
def masters(spark):
    return {
        "clientes": table(spark, schemas.CLIENTES_DDL, {"cd_numero_cliente": "C1", "nm_nombre_1": "Buyer", "ds_ciudad": "Lima"}),
        "destinatarios": table(spark, schemas.DESTINATARIOS_DDL, {"cd_destinatario_mercancia": "D1", "nm_nombre_1": "Gate", "cd_region": "15"}),
        "productos": table(spark, schemas.PRODUCTOS_DDL, {"cd_numero_material": "P1", "nm_marca": "Brand"}),
        "jerarquia": table(spark, schemas.JERARQUIA_DDL, {"cd_numero_material": "P1", "ds_jerarquia_nivel_1": "Food", "cd_jerarquia_nivel_2": "10"}),
    }


def fact(spark, masters, rows):
    product = conform.dim_product(masters["productos"], masters["jerarquia"])
    holidays = table(spark, "date date, localName string, name string", {"date": date(2026, 1, 1), "name": "New Year"})
    return conform.fact_sales(lines_frame(spark, rows), masters["clientes"], masters["destinatarios"], product, holidays)


def test_fact_has_the_attributes_of_known_keys_and_nulls_for_others(spark, masters):
    rows = [sale_line("F1", 1, "C1", "P1"), sale_line("F2", 1, "C9", "P9", recipient="D9"), sale_line("F3", 1, None, None, recipient=None)]
    found = {r.nu_factura: r for r in fact(spark, masters, rows).collect()}
    named = ["client_nm_nombre_1", "client_ds_ciudad", "recipient_nm_nombre_1", "recipient_cd_region",
             "product_nm_marca", "product_ds_jerarquia_nivel_1", "product_cd_jerarquia_nivel_2"]
    assert [found["F1"][c] for c in named] == ["Buyer", "Lima", "Gate", "15", "Brand", "Food", "10"]
    for invoice in ("F2", "F3"):
        assert not any(found[invoice][c] for c in found[invoice].asDict() if c.startswith(("client_", "recipient_", "product_")))
    assert found["F1"].holiday_name == "New Year" and found["F1"].client_cd_pais is None


def test_sales_years_and_recommendation_histogram(spark):
    lines = lines_frame(spark, [sale_line(f"F{n}", 1, "C", "P", day=day) for n, day in enumerate([date(2023, 12, 31), date(2025, 1, 1), date(2025, 6, 1), None])])
    assert sorted(r.year for r in calendar.sales_years(lines).collect()) == [2023, 2025]
    recs = spark.createDataFrame([("C1", "A"), ("C1", "B"), ("C2", "A"), ("C3", "B")], "customer_id string, recommended_product_id string")
    assert {tuple(r) for r in recommend.recommendation_histogram(recs).collect()} == {(2, 1), (1, 2)}


def test_publishing_reports_what_it_wrote(spark, masters, lake):
    rows = [sale_line(f"F{n}", line, f"C{n}", product) for n in range(3) for line, product in enumerate(["P1", "P2", "P3"][: n + 1])]
    report = publish_gold(fact(spark, masters, rows), lake, "run-1", GoldSettings(), AT)
    assert {name: info["rows"] for name, info in report.items()} == {
        "sales_summary": 6, "product_pairs": 3, "cross_sell_recommendations": spark.read.parquet(report["cross_sell_recommendations"]["location"]).count(),
        "customer_360": 3,
    }
    for name, info in report.items():
        assert spark.read.parquet(info["location"]).count() == info["rows"] == snapshots.read_current(spark, lake, "gold", name).count()


def test_audit_reports_one_planted_violation_of_each_rule(spark, masters):
    sound = fact(spark, masters, [sale_line("F1", 1, "C1", "P1"), sale_line("F2", 1, "C1", "P1")])
    broken = fact(spark, masters, [sale_line("F1", 1, "C9", "P9", recipient="D9")])
    silver = {
        "dim_client": masters["clientes"],
        "dim_recipient": masters["destinatarios"],
        "dim_product": conform.dim_product(masters["productos"], masters["jerarquia"]),
        "dim_calendar": table(spark, schemas.DIM_CALENDAR_DDL, {"date": None}),
        "fact_sales": sound,
    }
    rec = {"customer_id": "C1", "recommended_product_id": "P2", "recommendation_rank": 1, "score": 1.0, "supporting_product_id": "P1",
           "support": 0.5, "confidence": 0.5, "lift": 1.0, "generated_at": AT}
    gold = {
        "sales_summary": table(spark, schemas.SALES_SUMMARY_DDL, {"customer_id": "C1"}),
        "product_pairs": table(spark, schemas.PRODUCT_PAIRS_DDL, {"product_a": "P1", "product_b": "P2"}),
        "cross_sell_recommendations": table(spark, schemas.RECOMMENDATIONS_DDL, rec),
        "customer_360": table(spark, schemas.CUSTOMER_360_DDL, {"customer_id": "C1"}),
    }
    violations = lambda silver, gold: {(r.check, r.dataset, r.rule): r.violations for r in contracts.contract_audit(silver, gold).collect()}
    clean = violations(silver, gold)
    assert len(clean) == 15 and set(clean.values()) == {0}

    twice = lambda frames: {name: frame.unionByName(frame) for name, frame in frames.items()}
    repeated = violations({**twice(silver), "fact_sales": sound.unionByName(sound.where("nu_factura = 'F1'"))}, twice(gold))
    assert {key: n for key, n in repeated.items() if n} == {key: 1 for key in clean if key[0] == "unique_key"}

    odd = broken.withColumn("movement_type", contracts.F.lit("gift"))
    owned = table(spark, schemas.RECOMMENDATIONS_DDL, rec | {"recommended_product_id": "P1"}, rec | {"lift": None})
    found = violations({**silver, "fact_sales": sound.unionByName(odd.withColumn("nu_factura", contracts.F.lit("F3")))},
                       {**gold, "cross_sell_recommendations": owned.where("recommended_product_id = 'P1' or lift is null")})
    assert {key: n for key, n in found.items() if n} == {key: 1 for key in clean if key[0] != "unique_key"}


class CountedSources(Sources):
    """A sales source that counts the rows it hands out."""

    def __init__(self, spark, rows):
        self.read = spark.sparkContext.accumulator(0)
        self.lines = lines_frame(spark, rows).select(*schemas.VENTAS_COLUMNS)

    def sales_source(self, after=None):
        read = self.read

        def counted(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        return self.lines.mapInArrow(counted, self.lines.schema)


@pytest.mark.parametrize("full_refresh", [True, False])
def test_a_load_reads_its_source_once(spark, lake, full_refresh):
    sources = CountedSources(spark, [sale_line(f"F{n}", 1, "C1", "P1") for n in range(40)])
    run = LoadRun(spark, sources, lake)
    assert run.land_sales(full_refresh).rows == 40
    assert sources.read.value == 40
