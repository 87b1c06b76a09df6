"""The scheduled load run of the sales lake.

One run: read the cursor, extract the sales lines changed after it (or all
of them in a full refresh), check and land them and the masters in Bronze with lineage,
deduplicate the whole Bronze sales history, fetch the holidays of every
sales year, build and publish Silver and then Gold, and finally advance the
cursor. The increment is read from the source once, straight into Bronze;
its emptiness and the new cursor come from that same pass. All datasets of the
run are committed together. An empty increment leaves nothing behind and the
cursor where it is, unless a rebuild is forced.
The cursor moves only after every write has succeeded, so a failed run is
simply run again: replayed Bronze rows are absorbed by the deduplication.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake import bronze, snapshots, storage
from basketlake.operators.contracts import validate_frame, validate_frames
from basketlake.operators.dedupe import dedupe_latest
from basketlake.operators.calendar import sales_years
from basketlake.plans.cursor import DEFAULT_PIPELINE, ControlTable
from basketlake.plans.gold import GoldSettings, publish_gold
from basketlake.plans.silver import SILVER_DATASETS, build_silver
from basketlake.sources import holidays as holiday_source
from basketlake.sources.extract import extract_sales
from basketlake.sources.tables import Sources, as_declared

MANIFEST_DDL = "layer string, dataset string, rows bigint"
MASTER_SOURCE_TABLES = {
    "clientes": "source.clientes",
    "destinatarios": "source.destinatarios",
    "productos": "source.productos",
    "jerarquia": "source.jerarquia",
}


class EmptyHistoryError(RuntimeError):
    """A rebuild was asked for but Bronze holds no sales history."""


@dataclass(frozen=True)
class LoadSettings:
    pipeline: str = DEFAULT_PIPELINE
    country: str = "PE"
    source_system: str = "postgresql"
    sales_table: str = "source.ventas"
    gold: GoldSettings = field(default_factory=GoldSettings)


@dataclass
class LandedIncrement:
    rows: int
    candidate: datetime | None
    manifest: list[tuple[str, str, int]]


class LoadRun:
    """One run of the load job against a lake folder."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        lake: str,
        control: ControlTable | None = None,
        settings: LoadSettings = LoadSettings(),
        run_id: str | None = None,
        started_at: datetime | None = None,
        generated_at: datetime | None = None,
        fetcher=None,
    ):
        self.spark = spark
        self.sources = sources
        self.lake = lake.rstrip("/")
        self.control = control or ControlTable(spark, f"{self.lake}/_control/cursor")
        self.settings = settings
        self.run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
        self.started_at = started_at or datetime.now(timezone.utc)
        self.generated_at = generated_at or self.started_at
        self.fetcher = fetcher
        self.bronze = bronze.BronzeRun(spark, self.lake, self.run_id, self.started_at.date())

    # -- Bronze ---------------------------------------------------------------
    def _lineage(self, frame: DataFrame, table: str, extract_type: str, watermark: str | None) -> DataFrame:
        return bronze.add_ingestion_metadata(
            frame,
            run_id=self.run_id,
            source_system=self.settings.source_system,
            source_table=table,
            extract_type=extract_type,
            watermark_value=watermark,
            ingested_at=self.started_at,
        )

    def land_sales(self, full_refresh: bool = False, dates: tuple[date, date] | None = None) -> LandedIncrement:
        """Extract and land the sales increment; lands nothing when it is empty.

        With ``dates`` the increment is every line with a business date from the first to the last,
        whatever its change time.
        """
        cursor = None if dates else self.control.read(self.settings.pipeline)
        after = None if full_refresh else cursor
        source = self.sources.sales_source(after)
        extract_type = "full" if (full_refresh or cursor is None) else "incremental"
        watermark = None if cursor is None else str(cursor)
        stamped = lambda frame: self._lineage(frame, self.settings.sales_table, extract_type, watermark)
        validate_frame(stamped(source), "bronze", "ventas")
        increment = extract_sales(as_declared(source, schemas.VENTAS_DDL, "ventas"), after)
        if dates:
            increment = increment.where(F.col("fc_movimiento").between(*map(F.lit, dates)))
        observed = self.bronze.write({"ventas": stamped(increment)})["ventas"]
        rows = int(observed["rows"])
        if not rows:
            self.bronze.abandon()
        return LandedIncrement(rows, observed["latest"], [("bronze", "ventas", rows)] if rows else [])

    def land_masters(self) -> list[tuple[str, str, int]]:
        landed = {}
        for name, frame in self.sources.masters().items():
            stamped = lambda frame, name=name: self._lineage(frame, MASTER_SOURCE_TABLES[name], "full", None)
            validate_frame(stamped(frame), "bronze", name)
            landed[name] = stamped(as_declared(frame, schemas.SOURCE_DDL[name], name))
        return [("bronze", name, int(observed["rows"])) for name, observed in self.bronze.write(landed).items()]

    # -- Silver and Gold --------------------------------------------------------
    def current_lines(self) -> DataFrame:
        history = bronze.history(self.spark, self.lake, "ventas", self.bronze)
        if history.isEmpty():
            raise EmptyHistoryError(f"no Bronze sales history under {self.lake}")
        # Read by the gate, the holiday years, the calendar and the fact.
        return storage.written_once(dedupe_latest(history), "current-lines")

    def holidays(self, lines: DataFrame) -> DataFrame:
        chosen = holiday_source.choose_replies(
            sales_years(lines),
            self.sources.holiday_responses(),
            self.settings.country,
            self.fetcher,
            f"{self.lake}/_cache/holiday_responses",
        )
        return holiday_source.normalize_holidays(chosen)

    def land_holidays(self, holidays: DataFrame) -> list[tuple[str, str, int]]:
        landed = self._lineage(holidays, "holidays_api", "full", None)
        validate_frame(landed, "bronze", "feriados")
        return [("bronze", "feriados", int(self.bronze.write({"feriados": landed})["feriados"]["rows"]))]

    def publish_silver(self, lines: DataFrame, holidays: DataFrame) -> list[tuple[str, str, int]]:
        frames = build_silver(self.spark, self.sources.masters(), lines, holidays)
        validate_frames(frames, "silver")
        staged = {name: snapshots.stage(frames[name], self.lake, "silver", name, self.run_id) for name in SILVER_DATASETS}
        for name in SILVER_DATASETS:
            snapshots.commit(self.spark, self.lake, "silver", name, staged[name])
        return [("silver", name, int(staged[name]["rows"])) for name in SILVER_DATASETS]

    def publish_gold(self) -> list[tuple[str, str, int]]:
        fact = snapshots.read_current(self.spark, self.lake, "silver", "fact_sales")
        staged = publish_gold(fact, self.lake, self.run_id, self.settings.gold, self.generated_at)
        return [("gold", name, int(info["rows"])) for name, info in staged.items()]

    # -- The whole run ----------------------------------------------------------
    def run(self, mode: str = "incremental", dates: tuple[date, date] | None = None) -> DataFrame:
        """Run the job; ``mode`` is 'incremental', 'full_refresh', 'rebuild' or 'backfill'.

        A backfill lands the lines of a range of business dates again. Give it a pipeline name of its
        own in the settings, so that the cursor of the scheduled load stays where it is.

        Returns the manifest (layer, dataset, rows) of what was published.
        """
        if mode not in ("incremental", "full_refresh", "rebuild", "backfill"):
            raise ValueError(f"unknown load mode: {mode}")
        if (mode == "backfill") != (dates is not None):
            raise ValueError("a backfill, and only a backfill, takes a range of dates")
        increment = self.land_sales(mode == "full_refresh", dates)
        manifest = list(increment.manifest)
        if increment.rows == 0 and mode != "rebuild":
            return self.manifest(manifest)
        if increment.rows:
            manifest += self.land_masters()
        lines = self.current_lines()
        holidays = self.holidays(lines)
        if increment.rows:
            manifest += self.land_holidays(holidays)
            self.bronze.commit()
        manifest += self.publish_silver(lines, holidays)
        manifest += self.publish_gold()
        if increment.rows:
            self.control.advance(increment.candidate, self.settings.pipeline)
        return self.manifest(manifest)

    def manifest(self, rows: list[tuple[str, str, int]]) -> DataFrame:
        return self.spark.createDataFrame(rows, MANIFEST_DDL)
