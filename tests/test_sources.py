from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from basketlake import jobs, schemas
from basketlake.lake import bronze
from basketlake.operators.quality import DataQualityError
from basketlake.plans.cursor import cursor_candidate
from basketlake.sources.extract import extract_sales
from basketlake.sources.tables import RelationalSources, read_table, safe_identifier
from builders import lines_frame, sale_line


@pytest.fixture
def changed(spark, data_dir, tmp_path):
    """The sf0.001 sources with faults seeded into the columns of two tables."""
    for name in ("customer_master", "ship_to_points", "materials", "material_hierarchy", "invoice_lines"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "invoice_lines":
            table = table.drop("cd_solicitante").withColumn("extra", F.lit(1)).withColumn("cd_centro", F.lit(5))
        table.drop("cd_jerarquia_productos").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_checks_see_the_stored_columns(spark, changed):
    missing = {(r.dataset, r.missing_column) for r in jobs.check_required_columns(spark, changed).collect()}
    assert missing == {("ventas", "cd_solicitante"), ("productos", "cd_jerarquia_productos")}
    problems = {(r.column, r.problem) for r in jobs.contract_validate(spark, changed).collect()}
    assert problems == {("cd_solicitante", "missing"), ("extra", "unexpected"), ("cd_centro", "wrong_type")}
    report = {(r.check, r.dataset): r.violations for r in jobs.source_quality_report(spark, changed).collect() if r.check == "required_columns"}
    assert report[("required_columns", "ventas")] == 1 and report[("required_columns", "productos")] == 1
    with pytest.raises(DataQualityError, match="cd_solicitante"):
        read_table(spark, changed, "invoice_lines")


def times(frame):
    return sorted(str(r.ts_movimiento) for r in frame.collect())


def test_extract_takes_lines_strictly_after_the_cursor(spark):
    at = datetime(2025, 7, 1)
    lines = lines_frame(spark, [
        sale_line("F1", 1, "C", "P", ts=at), sale_line("F2", 1, "C", "P", ts=datetime(2025, 7, 1, 0, 0, 0, 1)),
        sale_line("F3", 1, "C", "P", ts=None), sale_line("F2", 1, "C", "P", ts=datetime(2025, 7, 1, 0, 0, 0, 1)),
    ])
    assert times(extract_sales(lines, at)) == ["2025-07-01 00:00:00.000001"] * 2
    assert len(times(extract_sales(lines, None))) == 4
    assert extract_sales(lines, at).columns == schemas.VENTAS_COLUMNS
    assert cursor_candidate(lines).first().candidate == datetime(2025, 7, 1, 0, 0, 0, 1)
    assert cursor_candidate(lines.where("nu_factura = 'F3'")).first().candidate is None


def test_lineage_leaves_the_table_as_it_is(spark):
    frame = spark.createDataFrame([("1", " Ä "), (None, None)], "a string, b string")
    landed = bronze.add_ingestion_metadata(
        frame, run_id="r", source_system="s", source_table="t", extract_type="full", watermark_value=None,
        ingested_at=datetime(2026, 1, 2, 2, tzinfo=timezone.utc),
    )
    assert landed.columns == ["a", "b", *schemas.LINEAGE_COLUMNS]
    assert sorted(map(str, landed.select("a", "b").collect())) == sorted(map(str, frame.collect()))
    assert [tuple(r) for r in landed.select("_pipeline_run_id", "_source_system", "_source_table", "_extract_type", "_watermark_value").distinct().collect()] == [("r", "s", "t", "full", None)]
    assert landed.select(F.unix_seconds("_ingested_at")).first()[0] == datetime(2026, 1, 2, 2, tzinfo=timezone.utc).timestamp()


def test_masters_are_read_whole(spark, data_dir):
    found = {r.dataset: (r.rows, r.columns_read) for r in jobs.source_full_extract(spark, f"{data_dir}/sf0.001").collect()}
    rows = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").count()
    assert found == {
        "clientes": (rows("customer_master"), 11), "destinatarios": (rows("ship_to_points"), 11),
        "productos": (rows("materials"), 10), "jerarquia": (rows("material_hierarchy"), 12),
    }


def test_relational_read_is_split_and_carries_the_cursor(spark):
    sources = RelationalSources(spark, "jdbc:x", "source", None, "2022-01-01", "2026-01-01", 8, {"user": "reader"})
    found = sources.options("ventas", datetime(2025, 7, 1, 3), ranges=True)
    assert found["dbtable"] == "(SELECT * FROM source.ventas WHERE ts_movimiento > TIMESTAMP '2025-07-01 03:00:00.000000') AS changed"
    assert (found["partitionColumn"], found["numPartitions"], found["user"]) == ("fc_movimiento", "8", "reader")
    assert sources.options("clientes") == {"url": "jdbc:x", "user": "reader", "dbtable": "source.clientes"}
    with pytest.raises(ValueError):
        safe_identifier("ventas; drop")
