"""The load run as a command, with settings from options, the environment and a file.

``python -m basketlake --sources /data/sales --lake /data/lake --mode incremental``

Each setting comes from its own option if given, else from the environment, else from the settings
file (lines of NAME=value), else from its default. Everything is checked before the first read or
write. The exit code is 0 after a complete run, 1 if the run failed and 2 for wrong options or settings.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketlake.lake import snapshots
from basketlake.operators.affinity import RuleThresholds
from basketlake.plans.gold import GoldSettings
from basketlake.plans.load import LoadRun, LoadSettings
from basketlake.session import configure
from basketlake.sources.tables import ParquetSources

MODES = {"incremental": "incremental", "full-refresh": "full_refresh", "rebuild": "rebuild"}
PUBLISHED_DDL = "layer string, dataset string, location string, rows bigint"


class Setting(NamedTuple):
    read: Callable[[str], object]
    default: object
    least: float | None = None


SETTINGS = {
    "PIPELINE_NAME": Setting(str, LoadSettings().pipeline),
    "HOLIDAY_COUNTRY_CODE": Setting(str, LoadSettings().country),
    "MIN_PAIR_INVOICES": Setting(int, RuleThresholds().min_pair_invoices, 1),
    "MIN_SUPPORT": Setting(float, RuleThresholds().min_support, 0),
    "MIN_CONFIDENCE": Setting(float, RuleThresholds().min_confidence, 0),
    "MIN_LIFT": Setting(float, RuleThresholds().min_lift, 0),
    "MAX_RECOMMENDATIONS_PER_CUSTOMER": Setting(int, GoldSettings().max_recommendations_per_customer, 1),
}


def read_settings_file(path: str | None) -> dict[str, str]:
    """NAME=value lines; empty lines and those that start with # are skipped, and other programs' names stay unused."""
    lines = [line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()] if path else []
    pairs = [line.partition("=") for line in lines if line and not line.startswith("#")]
    return {name.strip(): value.strip() for name, _, value in pairs}


def resolve(given: Mapping[str, str | None], environment: Mapping[str, str], stored: Mapping[str, str]) -> dict[str, object]:
    """The value of every setting; an invalid one raises ``ValueError`` with its name, never its value."""
    found = {}
    for name, setting in SETTINGS.items():
        text = next((source[name] for source in (given, environment, stored) if source.get(name) is not None), None)
        try:
            value = setting.default if text is None else setting.read(text)
        except ValueError:
            raise ValueError(f"{name} must be a number of type {setting.read.__name__}") from None
        if value == "" or (setting.least is not None and not value >= setting.least):
            raise ValueError(f"{name} must not be empty" if value == "" else f"{name} must be at least {setting.least}")
        found[name] = value
    return found


def parse(arguments: Sequence[str], environment: Mapping[str, str]) -> tuple[argparse.Namespace, LoadSettings]:
    parser = argparse.ArgumentParser("basketlake", description="Load sales into the lake and publish Silver and Gold.", allow_abbrev=False)
    parser.add_argument("--sources", required=True, help="folder of the source tables as Parquet")
    parser.add_argument("--lake", required=True, help="folder of the lake")
    parser.add_argument("--mode", choices=MODES, default="incremental")
    parser.add_argument("--settings-file", help="file of NAME=value lines")
    for name, setting in SETTINGS.items():
        parser.add_argument(f"--{name.lower().replace('_', '-')}", dest=name, help=f"default {setting.default}; also ${name}")
    options = parser.parse_args(arguments)
    try:
        s = resolve(vars(options), environment, read_settings_file(options.settings_file))
    except (ValueError, OSError) as error:
        parser.error(str(error))
    thresholds = RuleThresholds(s["MIN_PAIR_INVOICES"], s["MIN_SUPPORT"], s["MIN_CONFIDENCE"], s["MIN_LIFT"])
    gold = GoldSettings(thresholds, s["MAX_RECOMMENDATIONS_PER_CUSTOMER"])
    return options, LoadSettings(pipeline=s["PIPELINE_NAME"], country=s["HOLIDAY_COUNTRY_CODE"], gold=gold)


def load(arguments: Sequence[str], environment: Mapping[str, str], spark: SparkSession | None = None) -> DataFrame:
    """Run the command; one row for each dataset that it published, with its place and row count."""
    options, settings = parse(arguments, environment)
    spark = configure(spark or SparkSession.builder.appName("basketlake").getOrCreate())
    run = LoadRun(spark, ParquetSources(spark, options.sources), options.lake, settings=settings)

    def location(layer: str, dataset: str) -> str:
        if layer == "bronze":
            return run.bronze.written[dataset]["location"]
        return snapshots.current_version(spark, run.lake, layer, dataset)["parts"]["all"]["location"]

    published = run.run(MODES[options.mode]).collect()
    return spark.createDataFrame([(r.layer, r.dataset, location(r.layer, r.dataset), r.rows) for r in published], PUBLISHED_DDL)


def main(arguments: Sequence[str] | None = None) -> int:
    try:
        for row in load(sys.argv[1:] if arguments is None else arguments, os.environ).collect():
            print(f"{row.layer}.{row.dataset}: {row.rows} rows in {row.location}")
    except Exception as error:  # the scheduler needs an exit code, whatever went wrong
        print(f"load failed: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0
