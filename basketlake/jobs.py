"""Ready-to-run jobs over a folder of source tables.

Every function takes a ``SparkSession`` and the folder holding the source
tables as Parquet (``customer_master``, ``ship_to_points``, ``materials``,
``material_hierarchy``, ``invoice_lines``, ``holiday_responses``,
``load_cursor``) and returns a lazy DataFrame; jobs that publish write to a
fresh lake under the cluster's shared folder (``spark.checkpoint.dir``).

``invoice_lines`` is the landed Bronze history of the sales lines; the
current lines are its deduplicated latest versions. Gold jobs that need only
the line measures read the typed, classified current lines directly instead
of the full fact: the fact's dimension lookups are left joins on unique keys,
so they never change which lines exist or their measures.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake import bronze, snapshots, storage
from basketlake.lake.buckets import LineTable
from basketlake.operators import affinity, audit, calendar, conform, contracts, marts, quality, recommend, reconcile
from basketlake.operators.dedupe import LANDED_AT, LINE_KEY, VERSION_TIME
from basketlake.operators.dedupe import dedupe_latest as dedupe
from basketlake.plans import cursor as cursors
from basketlake.plans.gold import GoldSettings, candidates_from_pairs, publish_gold, recommendations_from_pairs
from basketlake.plans.load import LoadRun, LoadSettings
from basketlake.plans.replay import land_increments
from basketlake.plans.silver import SILVER_DATASETS, build_silver
from basketlake.session import job, new_work_folder
from basketlake.sources import holidays as holiday_source
from basketlake.sources.extract import extract_sales
from basketlake.sources.tables import MASTER_DATASETS, ParquetSources, read_stored, read_table


@dataclass(frozen=True)
class JobParameters:
    """Parameters of the standalone jobs.

    The times are fixed so that re-running a job reproduces its output.
    """

    cursor: datetime = datetime(2025, 7, 1, 0, 0, 0)
    run_id: str = "run-test-1"
    ingestion_date: datetime = datetime(2026, 1, 2)
    ingested_at: datetime = datetime(2026, 1, 2, 2, 0, 0, tzinfo=timezone.utc)
    generated_at: datetime = datetime(2026, 1, 2, 3, 0, 0, tzinfo=timezone.utc)
    known_at: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)
    source_kept_from: datetime = datetime(2025, 1, 1)
    compared_with: datetime = datetime(2025, 12, 1)
    today: date = date(2026, 1, 1)
    country: str = "PE"
    pipeline: str = "sales_load"
    gold: GoldSettings = field(default_factory=GoldSettings)


DEFAULTS = JobParameters()


# -- shared inputs ---------------------------------------------------------------
def masters(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {dataset: read_table(spark, root, name) for dataset, name in MASTER_DATASETS.items()}


def current_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The latest version of every invoice line, whole or with the line key and ``columns``.

    Columns are dropped before the deduplication, since its order covers every column it is given:
    that way the scan and the shuffle carry only what is asked for. Versions that tie on change
    time, landing time and run are then told apart by those columns alone.
    """
    history = read_table(spark, root, "invoice_lines")
    if not columns:
        return dedupe(history)
    lines = dedupe(history.select(*dict.fromkeys([*LINE_KEY, VERSION_TIME, LANDED_AT, "_pipeline_run_id", *columns])))
    return lines.select(*dict.fromkeys([*LINE_KEY, *columns]))


def classified_lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    lines = current_lines(spark, root, *(columns and (*columns, *conform.MEASURES)))
    return conform.classify_movements(conform.normalize_sales_types(lines))


GOLD_INPUT_COLUMNS = (
    "cd_solicitante",
    "cd_numero_material",
    "fc_movimiento",
    "ct_facturada_signo",
    "vr_venta_soles_sin_flete",
)


def gold_input(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines narrowed to the columns the Gold marts read, written once.

    Pairs, rules, candidates and profiles each read the sale lines; otherwise
    every branch would repeat the deduplication shuffle of the whole history
    (column pruning makes the branches differ, so Spark cannot reuse one
    exchange for all of them).
    """
    lines = classified_lines(spark, root, *GOLD_INPUT_COLUMNS).where(F.col("movement_type") == "sale")
    return storage.written_once(lines.select("nu_factura", *GOLD_INPUT_COLUMNS, "movement_type"), "sale-lines")


def holidays_for(spark: SparkSession, root: str, lines: DataFrame, p: JobParameters = DEFAULTS) -> DataFrame:
    chosen = holiday_source.choose_replies(
        calendar.sales_years(lines), read_table(spark, root, "holiday_responses"), p.country
    )
    return holiday_source.normalize_holidays(chosen)


def _publish_and_read(frame: DataFrame, layer: str, dataset: str, run_id: str) -> DataFrame:
    spark = frame.sparkSession
    lake = new_work_folder(spark, "lake")
    contracts.validate_frame(frame, layer, dataset)
    snapshots.publish(frame, lake, layer, dataset, run_id)
    return snapshots.read_current(spark, lake, layer, dataset)


def _silver(spark: SparkSession, root: str, p: JobParameters = DEFAULTS) -> dict[str, DataFrame]:
    """The Silver datasets; the gate, the calendar and the fact all read lines written once."""
    lines = storage.written_once(current_lines(spark, root), "current-lines")
    return build_silver(spark, masters(spark, root), lines, holidays_for(spark, root, lines, p))


def _gated_master(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A master table, once the source quality gate has passed."""
    quality.require_quality(source_quality_report(spark, root))
    return masters(spark, root)[dataset]


# -- market basket ------------------------------------------------------------------
@job
def basket_items(spark: SparkSession, root: str) -> DataFrame:
    return affinity.basket_items(classified_lines(spark, root, "cd_numero_material"))


def _items(spark: SparkSession, root: str) -> DataFrame:
    return affinity.basket_items(gold_input(spark, root))


@job
def product_invoice_counts(spark: SparkSession, root: str) -> DataFrame:
    return affinity.product_invoice_counts(_items(spark, root))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return affinity.product_pairs(_items(spark, root))


@job
def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _publish_and_read(_pairs(spark, root), "gold", "product_pairs", DEFAULTS.run_id)


@job
def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return affinity.association_rules(_pairs(spark, root), DEFAULTS.gold.thresholds)


@job
def top_pairs_by_lift(spark: SparkSession, root: str) -> DataFrame:
    return affinity.top_pairs_by_lift(_pairs(spark, root))


@job
def recommendation_candidates(spark: SparkSession, root: str) -> DataFrame:
    lines = gold_input(spark, root)
    return candidates_from_pairs(lines, _stored_pairs(lines), DEFAULTS.gold)


def _stored_pairs(lines: DataFrame) -> DataFrame:
    """The pairs of sale lines, written once: recommending reads their rules and the rules' numbers."""
    return storage.written_once(affinity.product_pairs(affinity.basket_items(lines)), "pairs")


def _recommendations(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    lines = gold_input(spark, root) if lines is None else lines
    return recommendations_from_pairs(lines, _stored_pairs(lines), DEFAULTS.gold, DEFAULTS.generated_at)


@job
def recommendations(spark: SparkSession, root: str) -> DataFrame:
    return _publish_and_read(
        _recommendations(spark, root), "gold", "cross_sell_recommendations", DEFAULTS.run_id
    )


@job
def recommendation_histogram(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommendation_histogram(_recommendations(spark, root))


@job
def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    lines = gold_input(spark, root)
    return recommend.recommendation_coverage(_recommendations(spark, root, lines), marts.customer_profiles(lines))


@job
def customer_360(spark: SparkSession, root: str) -> DataFrame:
    lines = gold_input(spark, root)
    profile = marts.customer_360(lines, _recommendations(spark, root, lines))
    return _publish_and_read(profile, "gold", "customer_360", DEFAULTS.run_id)


@job
def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    lines = conform.sale_lines_with_category(
        current_lines(spark, root, *GOLD_INPUT_COLUMNS, *conform.MEASURES), dim_product(spark, root)
    )
    return _publish_and_read(marts.sales_summary(lines), "gold", "sales_summary", DEFAULTS.run_id)


# -- current lines and Silver ----------------------------------------------------------
@job
def dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(spark, root)


@job
def normalize_sales_types(spark: SparkSession, root: str) -> DataFrame:
    return conform.normalize_sales_types(current_lines(spark, root))


@job
def classify_movements(spark: SparkSession, root: str) -> DataFrame:
    return classified_lines(spark, root, *conform.MEASURES).select(
        "nu_factura", "nu_item_factura", "ct_facturada_signo",
        "vr_neto_factura_posicion_signo", "vr_venta_soles_sin_flete", "movement_type",
    )


@job
def dim_client(spark: SparkSession, root: str) -> DataFrame:
    return _gated_master(spark, root, "clientes")


@job
def dim_recipient(spark: SparkSession, root: str) -> DataFrame:
    return _gated_master(spark, root, "destinatarios")


@job
def dim_product(spark: SparkSession, root: str) -> DataFrame:
    tables = masters(spark, root)
    return conform.dim_product(tables["productos"], tables["jerarquia"])


@job
def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _publish_and_read(_silver(spark, root)["fact_sales"], "silver", "fact_sales", DEFAULTS.run_id)


def dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Key and business date of the current lines, written once for the calendar's several passes."""
    return storage.written_once(current_lines(spark, root, "fc_movimiento"), "dated-lines")


@job
def calendar_enrich(spark: SparkSession, root: str) -> DataFrame:
    lines = dated_lines(spark, root).withColumn("fc_movimiento", F.col("fc_movimiento").cast("timestamp_ntz"))
    flagged = conform.calendar_flags(lines, holidays_for(spark, root, lines))
    return flagged.select(
        "nu_factura", "nu_item_factura", "fc_movimiento", "is_weekend", "is_holiday", "holiday_name"
    )


@job
def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    lines = dated_lines(spark, root)
    return calendar.dim_calendar(lines, holidays_for(spark, root, lines))


@job
def holiday_names_by_date(spark: SparkSession, root: str) -> DataFrame:
    return calendar.holiday_names_by_date(holidays_for(spark, root, sales_dates(spark, root)))


def sales_dates(spark: SparkSession, root: str) -> DataFrame:
    return current_lines(spark, root, "fc_movimiento")


@job
def sales_years(spark: SparkSession, root: str) -> DataFrame:
    return calendar.sales_years(sales_dates(spark, root))


def _manifest(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "layer string, dataset string, rows bigint")


@job
def silver_layer(spark: SparkSession, root: str) -> DataFrame:
    """Check the sources, publish the five Silver datasets, report their row counts."""
    frames = _silver(spark, root)
    contracts.validate_frames(frames, "silver")
    lake = new_work_folder(spark, "lake")
    staged = {n: snapshots.stage(frames[n], lake, "silver", n, DEFAULTS.run_id) for n in SILVER_DATASETS}
    for name in SILVER_DATASETS:
        snapshots.commit(spark, lake, "silver", name, staged[name])
    return _manifest(spark, [("silver", n, int(staged[n]["rows"])) for n in SILVER_DATASETS])


def _published_fact(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    lake = new_work_folder(spark, "lake")
    snapshots.publish(_silver(spark, root)["fact_sales"], lake, "silver", "fact_sales", DEFAULTS.run_id)
    return lake, snapshots.read_current(spark, lake, "silver", "fact_sales")


@job
def gold_layer(spark: SparkSession, root: str) -> DataFrame:
    """Publish the four Gold marts from one fact snapshot, report their row counts."""
    lake, fact = _published_fact(spark, root)
    staged = publish_gold(fact, lake, DEFAULTS.run_id, DEFAULTS.gold, DEFAULTS.generated_at)
    return _manifest(spark, [("gold", n, int(i["rows"])) for n, i in staged.items()])


# -- quality and contracts -----------------------------------------------------------------
def _quality_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The sources as stored, so that lost columns show; lines are the current ones if they have a key."""
    history = read_stored(spark, root, "invoice_lines")
    required = [c for c in quality.REQUIRED_COLUMNS["ventas"] if c in history.columns]
    lineage = [c for c in (LANDED_AT, "_pipeline_run_id") if c in history.columns]
    lines = history.select(*required, *lineage)
    return {
        **ParquetSources(spark, root).masters(),
        "ventas": dedupe(lines) if set(LINE_KEY) <= set(history.columns) else lines,
    }


@job
def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required_columns(spark, _quality_frames(spark, root))


@job
def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    frames = _quality_frames(spark, root)
    frames["ventas_history"] = read_table(spark, root, "invoice_lines")
    keys = {**quality.SOURCE_KEYS, "ventas_history": quality.SOURCE_KEYS["ventas"]}
    return quality.check_unique_key(frames, keys)


@job
def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(_quality_frames(spark, root))


@job
def check_hierarchy_consistency(spark: SparkSession, root: str) -> DataFrame:
    tables = masters(spark, root)
    return quality.check_hierarchy_consistency(tables["productos"], tables["jerarquia"])


@job
def source_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.source_quality_report(spark, _quality_frames(spark, root))


@job
def contract_validate(spark: SparkSession, root: str) -> DataFrame:
    return contracts.contract_validate(read_stored(spark, root, "invoice_lines"), "bronze", "ventas")


@job
def contract_audit(spark: SparkSession, root: str) -> DataFrame:
    silver = _silver(spark, root)
    lake = new_work_folder(spark, "lake")
    for name in SILVER_DATASETS:
        snapshots.publish(silver[name], lake, "silver", name, DEFAULTS.run_id)
    published = {n: snapshots.read_current(spark, lake, "silver", n) for n in SILVER_DATASETS}
    publish_gold(published["fact_sales"], lake, DEFAULTS.run_id, DEFAULTS.gold, DEFAULTS.generated_at)
    gold = {n: snapshots.read_current(spark, lake, "gold", n) for n in schemas.LAYOUTS["gold"]}
    return contracts.contract_audit(published, gold)


@job
def run_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.run_audit(read_table(spark, root, "invoice_lines"))


# -- cursor -----------------------------------------------------------------------------
def _increment(spark: SparkSession, root: str, cursor: datetime | None) -> DataFrame:
    return extract_sales(read_table(spark, root, "invoice_lines"), cursor)


@job
def cursor_candidate(spark: SparkSession, root: str) -> DataFrame:
    return cursors.cursor_candidate(_increment(spark, root, DEFAULTS.cursor))


@job
def cursor_read(spark: SparkSession, root: str) -> DataFrame:
    return cursors.cursor_read(read_table(spark, root, "load_cursor"))


@job
def cursor_advance(spark: SparkSession, root: str) -> DataFrame:
    """Advance the sales pipeline's cursor; commits go to a control log in the lake."""
    log = read_table(spark, root, "load_cursor")
    candidate = cursors.cursor_candidate(_increment(spark, root, DEFAULTS.cursor))
    result = cursors.cursor_advance(log, DEFAULTS.pipeline, candidate).first()
    control = cursors.ControlTable(spark, f"{new_work_folder(spark, 'lake')}/_control/cursor", log)
    control.advance(result["last_processed_at"], DEFAULTS.pipeline)
    return spark.createDataFrame(
        [tuple(result)], "pipeline_name string, previous_cursor timestamp_ntz, last_processed_at timestamp_ntz, advanced boolean"
    )


# -- sources --------------------------------------------------------------------------
@job
def source_full_extract(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        frame.agg(
            F.lit(name).alias("dataset"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(len(frame.columns)).cast("bigint").alias("columns_read"),
        )
        for name, frame in masters(spark, root).items()
    ]
    return reduce(DataFrame.unionByName, parts)


@job
def source_incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    return _increment(spark, root, DEFAULTS.cursor)


@job
def holiday_fetch(spark: SparkSession, root: str) -> DataFrame:
    return holiday_source.choose_replies(
        calendar.sales_years(sales_dates(spark, root)),
        read_table(spark, root, "holiday_responses"),
        DEFAULTS.country,
    ).select("year", "country_code", "fetched_at", "body")


@job
def holiday_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Land the holidays of all sales years as one Bronze run and read them back."""
    landed = bronze.add_ingestion_metadata(
        holidays_for(spark, root, sales_dates(spark, root)),
        run_id=DEFAULTS.run_id,
        source_system="postgresql",
        source_table="holidays_api",
        extract_type="full",
        watermark_value=None,
        ingested_at=DEFAULTS.ingested_at,
    )
    location, _ = bronze.write_run(landed, new_work_folder(spark, "lake"), "feriados", DEFAULTS.run_id)
    return bronze.read_run(spark, location, "feriados").drop(*schemas.LINEAGE_COLUMNS)


@job
def holiday_years_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    return holiday_source.years_to_fetch(
        calendar.sales_years(sales_dates(spark, root)),
        read_table(spark, root, "holiday_responses"),
        DEFAULTS.country,
    )


# -- lake -------------------------------------------------------------------------------
@job
def ingestion_metadata(spark: SparkSession, root: str) -> DataFrame:
    return bronze.add_ingestion_metadata(
        read_table(spark, root, "customer_master"),
        run_id=DEFAULTS.run_id,
        source_system="postgresql",
        source_table="source.clientes",
        extract_type="full",
        watermark_value=None,
        ingested_at=DEFAULTS.ingested_at,
    )


@job
def bronze_append(spark: SparkSession, root: str) -> DataFrame:
    """Land the increment after the cursor as one Bronze run and read it back."""
    landed = bronze.add_ingestion_metadata(
        _increment(spark, root, DEFAULTS.cursor),
        run_id=DEFAULTS.run_id,
        source_system="postgresql",
        source_table="source.ventas",
        extract_type="incremental",
        watermark_value=str(DEFAULTS.cursor),
        ingested_at=DEFAULTS.ingested_at,
    )
    lake = new_work_folder(spark, "lake")
    location, _ = bronze.write_run(landed, lake, "ventas", DEFAULTS.run_id, DEFAULTS.ingestion_date.date())
    return bronze.read_run(spark, location, "ventas")


@job
def snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish product_pairs twice (early fact, then whole fact); read the current one."""
    lines = gold_input(spark, root)
    lake = new_work_folder(spark, "lake")
    early = lines.where(F.col("fc_movimiento") < F.lit("2025-01-01").cast("timestamp_ntz"))
    snapshots.publish(affinity.product_pairs(affinity.basket_items(early)), lake, "gold", "product_pairs", "first")
    snapshots.publish(affinity.product_pairs(affinity.basket_items(lines)), lake, "gold", "product_pairs", "second")
    return snapshots.read_current(spark, lake, "gold", "product_pairs")


@job
def snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    lake, fact = _published_fact(spark, root)
    publish_gold(fact, lake, DEFAULTS.run_id, DEFAULTS.gold, DEFAULTS.generated_at)
    return snapshots.read_current(spark, lake, "gold", "customer_360")


@job
def layer_publish(spark: SparkSession, root: str) -> DataFrame:
    lake, fact = _published_fact(spark, root)
    staged = publish_gold(fact, lake, DEFAULTS.run_id, DEFAULTS.gold, DEFAULTS.generated_at)
    return spark.createDataFrame(
        [(n, i["location"], int(i["rows"])) for n, i in staged.items()],
        "dataset string, location string, rows bigint",
    )


# -- comparisons over time ------------------------------------------------------------------
@job
def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Source lines that incremental runs skip until a full refresh."""
    return reconcile.late_lines(
        read_table(spark, root, "sales_source"),
        read_table(spark, root, "invoice_lines"),
        read_table(spark, root, "load_cursor"),
        DEFAULTS.pipeline,
    )


@job
def source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Lines missing from the lake, deleted at the source or different in the two."""
    source = read_table(spark, root, "sales_source")
    return reconcile.reconcile(current_lines(spark, root), source, DEFAULTS.source_kept_from)


@job
def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's sales as known at a past date and as known now."""
    return reconcile.restatement(read_table(spark, root, "invoice_lines"), DEFAULTS.known_at)


@job
def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often recommendations made at a past date came true, for each rank."""

    def made(lines: DataFrame) -> DataFrame:
        return recommendations_from_pairs(lines, _stored_pairs(lines), DEFAULTS.gold, DEFAULTS.generated_at)

    return recommend.backtest(gold_input(spark, root), DEFAULTS.cursor, made)


@job
def bundle_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which third product completes two that are in the basket."""
    return affinity.bundle_rules(_items(spark, root), DEFAULTS.gold.thresholds)


@job
def reorder_due(spark: SparkSession, root: str) -> DataFrame:
    """Products that customers buy repeatedly, and when their next order is due."""
    lines = classified_lines(spark, root, "cd_solicitante", "cd_numero_material", "fc_movimiento")
    return recommend.reorder_due(lines, DEFAULTS.today)


@job
def recommendation_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in the recommendations since a version published from the sales before a date."""
    lines, lake = gold_input(spark, root), new_work_folder(spark, "lake")
    dataset = ("gold", "cross_sell_recommendations")
    known = lines.where(F.col("fc_movimiento") < F.lit(DEFAULTS.compared_with))
    snapshots.publish(_recommendations(spark, root, known), lake, *dataset, "earlier")
    earlier = snapshots.read_current(spark, lake, *dataset)
    snapshots.publish(_recommendations(spark, root, lines), lake, *dataset, "later")
    return recommend.changes(earlier, snapshots.read_current(spark, lake, *dataset), recommend.purchases(lines))


# -- load runs ------------------------------------------------------------------------------
def load_run(spark: SparkSession, root: str, lake: str | None = None) -> LoadRun:
    return LoadRun(
        spark,
        ParquetSources(spark, root),
        lake or new_work_folder(spark, "lake"),
        settings=LoadSettings(gold=DEFAULTS.gold),
        generated_at=DEFAULTS.generated_at,
    )


@job
def load_incremental(spark: SparkSession, root: str) -> DataFrame:
    return load_run(spark, root).run("incremental")


@job
def load_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return load_run(spark, root).run("full_refresh")


@job
def load_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole source once, then force a rebuild with nothing new."""
    lake = new_work_folder(spark, "lake")
    first = load_run(spark, root, lake)
    first.land_sales(full_refresh=True)
    first.bronze.commit()
    first.control.advance(
        read_table(spark, root, "invoice_lines").agg(F.max("ts_movimiento")).first()[0]
    )
    return load_run(spark, root, lake).run("rebuild")


@job
def load_rerun_no_new_data(spark: SparkSession, root: str) -> DataFrame:
    lake = new_work_folder(spark, "lake")
    load_run(spark, root, lake).run("incremental")
    return load_run(spark, root, lake).run("incremental")


@job
def replay_increments(spark: SparkSession, root: str) -> DataFrame:
    """Land one increment per committed cursor of the sales pipeline, then deduplicate.

    All increments come from one pass: each source row is assigned to the
    first cursor at or after its change time (a range lookup against the
    sorted cursors), and the increments are landed as separate runs of one
    partitioned write, so the number of runs costs no extra scans.
    """
    cursor_values = (
        read_table(spark, root, "load_cursor")
        .where((F.col("pipeline_name") == DEFAULTS.pipeline) & F.col("last_processed_at").isNotNull())
        .select("last_processed_at")
        .distinct()
    )
    source = read_table(spark, root, "invoice_lines").select(*schemas.VENTAS_COLUMNS)
    lake = new_work_folder(spark, "lake")
    land_increments(source, cursor_values, lake)
    landed = bronze.history(spark, lake, "ventas")
    return dedupe(landed).select(*schemas.VENTAS_COLUMNS)


@job
def merge_increment_into_current(spark: SparkSession, root: str) -> DataFrame:
    """Merge the lines landed from 2025-07-01 into the table current before then."""
    history = read_table(spark, root, "invoice_lines")
    split = F.lit(datetime(2025, 7, 1, tzinfo=timezone.utc)).cast("timestamp")
    table = LineTable(spark, f"{new_work_folder(spark, 'lake')}/silver/current_lines", history.schema)
    table.upsert(history.where(F.col("_ingested_at") < split), "stored")
    table.upsert(history.where(F.col("_ingested_at") >= split), "merged")
    return table.read()
