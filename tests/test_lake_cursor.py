import os
from datetime import date, datetime, timedelta, timezone

import pytest

from basketlake import schemas
from basketlake.lake import bronze, snapshots
from basketlake.plans.cursor import ControlTable, cursor_advance, cursor_read
from builders import lines_frame, sale_line

LOG = schemas.CURSOR_LOG_DDL


def test_bronze_run_is_immutable_and_history_spans_layouts(spark, lake):
    frame = lines_frame(spark, [sale_line("F1", 1, "C", "A")])
    location, observed = bronze.write_run(frame, lake, "ventas", "run-1", date(2026, 8, 17))
    assert "/ventas/ingestion_date=2026-08-17/run_id=run-1/" in location and observed["rows"] == 1
    with pytest.raises(bronze.RunExistsError):
        bronze.write_run(frame, lake, "ventas", "run-1", date(2026, 8, 17))
    other = bronze.run_location(lake, "ventas", "legacy")
    lines_frame(spark, [sale_line("F2", 1, "C", "B")]).write.parquet(other)
    with pytest.raises(bronze.RunExistsError):
        bronze.write_run(frame, lake, "ventas", "legacy")
    history = bronze.history(spark, lake, "ventas")
    assert history.columns == schemas.BRONZE_VENTAS_COLUMNS
    assert sorted(r.nu_factura for r in history.collect()) == ["F1", "F2"]
    assert bronze.history(spark, lake, "feriados").count() == 0


def test_attempt_without_commit_is_invisible_until_a_replay_completes_it(spark, lake, monkeypatch):
    frame = lines_frame(spark, [sale_line("F1", 1, "C", "A")])
    write = bronze.write_observed

    def stops_after_writing(*args):
        write(*args)
        raise OSError("stopped by the test")

    monkeypatch.setattr(bronze, "write_observed", stops_after_writing)
    with pytest.raises(OSError):
        bronze.write_run(frame, lake, "ventas", "run-1")
    assert spark.read.option("recursiveFileLookup", "true").parquet(bronze.run_location(lake, "ventas", "run-1")).count() == 1
    assert bronze.history(spark, lake, "ventas").count() == 0
    monkeypatch.undo()
    bronze.write_run(frame, lake, "ventas", "run-1")
    assert bronze.history(spark, lake, "ventas").count() == 1


def test_empty_increment_lands_nothing(spark, lake):
    frame = lines_frame(spark, [sale_line("F1", 1, "C", "A")]).limit(0)
    location, observed = bronze.write_run(frame, lake, "ventas", "r")
    assert location is None and observed["rows"] == 0
    assert not any(files for _, _, files in os.walk(lake))


def test_snapshot_switches_whole_versions(spark, lake):
    pairs = "product_a string, product_b string, invoices_together bigint, support double, confidence_a_to_b double, confidence_b_to_a double, lift double"
    with pytest.raises(snapshots.SnapshotNotFoundError):
        snapshots.read_current(spark, lake, "gold", "product_pairs")
    snapshots.publish(spark.createDataFrame([("A", "B", 1, 1.0, 1.0, 1.0, 1.0)], pairs), lake, "gold", "product_pairs", "one")
    staged = snapshots.stage(spark.createDataFrame([("C", "D", 2, 1.0, 1.0, 1.0, 1.0)], pairs), lake, "gold", "product_pairs", "two")
    assert [r.product_a for r in snapshots.read_current(spark, lake, "gold", "product_pairs").collect()] == ["A"]
    snapshots.commit(spark, lake, "gold", "product_pairs", staged)
    assert [r.product_a for r in snapshots.read_current(spark, lake, "gold", "product_pairs").collect()] == ["C"]


def test_cursor_read_ignores_stale_commits(spark):
    log = spark.createDataFrame([
        ("sales_load", datetime(2026, 1, 3), datetime(2026, 1, 3, tzinfo=timezone.utc)),
        ("sales_load", datetime(2026, 1, 1), datetime(2026, 1, 4, tzinfo=timezone.utc)),
        ("sales_load", None, datetime(2026, 1, 5, tzinfo=timezone.utc)),
        ("other", None, datetime(2026, 1, 5, tzinfo=timezone.utc)),
    ], LOG)
    got = {r.pipeline_name: r.last_processed_at for r in cursor_read(log).collect()}
    assert got == {"sales_load": datetime(2026, 1, 3), "other": None}


def test_cursor_advance_forward_only(spark, tmp_path):
    log = spark.createDataFrame([("sales_load", datetime(2026, 1, 3, 12, 30), datetime(2026, 1, 3, tzinfo=timezone.utc))], LOG)
    zoned_equal = datetime(2026, 1, 3, 7, 30, tzinfo=timezone(timedelta(hours=-5)))
    candidate = spark.createDataFrame([(zoned_equal,)], "candidate timestamp")
    row = cursor_advance(log, "sales_load", candidate).first()
    assert row.advanced is False and row.last_processed_at == datetime(2026, 1, 3, 12, 30)
    missing = cursor_advance(log, "new_pipeline", candidate).first()
    assert missing.previous_cursor is None and missing.advanced is True
    control = ControlTable(spark, str(tmp_path / "control"), log)
    assert control.advance(zoned_equal) is False
    assert control.advance(datetime(2026, 1, 2)) is False
    assert control.advance(datetime(2026, 1, 4)) is True
    assert control.read() == datetime(2026, 1, 4)
    assert control.commits.newest() == 1
