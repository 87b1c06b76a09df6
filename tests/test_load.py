"""Whole load runs over the sf0.001 tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.lake import snapshots, storage
from basketlake.operators.contracts import DataContractError
from basketlake.plans.load import EmptyHistoryError, LoadRun
from basketlake.sources.tables import ParquetSources
from oracle import assert_same_rows


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


class LimitedSources(ParquetSources):
    """The sf0.001 sources with the sales source cut at a change time."""

    def __init__(self, spark, root, until):
        super().__init__(spark, root)
        self.until = until

    def sales_source(self, after=None):
        source = super().sales_source(after)
        return source if self.until is None else source.where(F.col("ts_movimiento") <= self.until)


def manifest(frame):
    return {(r.layer, r.dataset): r.rows for r in frame.collect()}


def test_first_run_then_rerun_changes_nothing(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    first = manifest(LoadRun(spark, ParquetSources(spark, root), lake).run())
    assert len(first) == 15
    assert first[("bronze", "ventas")] == spark.read.parquet(f"{root}/invoice_lines.parquet").count()
    assert first[("gold", "product_pairs")] == jobs.product_pairs(spark, root).count()
    assert first[("silver", "fact_sales")] == jobs.dedupe_latest(spark, root).count()
    before = sorted(storage.child_names(spark, f"{lake}/gold/product_pairs"))
    again = LoadRun(spark, ParquetSources(spark, root), lake).run()
    assert again.count() == 0 and again.columns == ["layer", "dataset", "rows"]
    assert sorted(storage.child_names(spark, f"{lake}/gold/product_pairs")) == before


def test_two_increments_equal_one_full_load(spark, root, tmp_path):
    split = datetime(2024, 1, 1)
    lake_two = str(tmp_path / "two")
    LoadRun(spark, LimitedSources(spark, root, split), lake_two).run()
    LoadRun(spark, LimitedSources(spark, root, None), lake_two).run()
    lake_one = str(tmp_path / "one")
    LoadRun(spark, LimitedSources(spark, root, None), lake_one).run()
    for name in ("product_pairs", "customer_360", "sales_summary"):
        two = snapshots.read_current(spark, lake_two, "gold", name).toPandas()
        one = snapshots.read_current(spark, lake_one, "gold", name).toPandas()
        assert_same_rows(two, one)


def test_rebuild_on_empty_lake_fails_clearly(spark, root, tmp_path):
    sources = LimitedSources(spark, root, datetime(1900, 1, 1))
    with pytest.raises(EmptyHistoryError):
        LoadRun(spark, sources, str(tmp_path / "empty")).run("rebuild")


class ChangedSources(ParquetSources):
    """The sources after the sales table lost a column, got a new one and changed the type of a third."""

    def sales_source(self, after=None):
        source = super().sales_source(after).drop("cd_solicitante")
        return source.withColumn("extra", F.lit(1)).withColumn("nu_item_factura", F.lit("ten"))


def test_changed_source_fails_the_load_and_leaves_the_lake(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    LoadRun(spark, LimitedSources(spark, root, datetime(2024, 1, 1)), lake).run()
    before = {n: snapshots.current_version(spark, lake, "gold", n)["version"] for n in ("product_pairs", "customer_360")}
    stopped = LoadRun(spark, ChangedSources(spark, root), lake)
    cursor = stopped.control.read()
    with pytest.raises(DataContractError, match="missing cd_solicitante.*unexpected extra.*wrong_type nu_item_factura"):
        stopped.run()
    assert stopped.control.read() == cursor
    assert {n: snapshots.current_version(spark, lake, "gold", n)["version"] for n in before} == before


def test_full_refresh_and_rebuild_publish_the_same_lake(spark, root, tmp_path):
    lake = str(tmp_path / "lake")
    first = LoadRun(spark, ParquetSources(spark, root), lake)
    counts = manifest(first.run())
    cursor = first.control.read()
    refreshed = manifest(LoadRun(spark, ParquetSources(spark, root), lake).run("full_refresh"))
    rebuilt = manifest(LoadRun(spark, ParquetSources(spark, root), lake).run("rebuild"))
    assert refreshed == counts
    assert rebuilt == {k: v for k, v in counts.items() if k[0] != "bronze"}
    assert first.control.read() == cursor
