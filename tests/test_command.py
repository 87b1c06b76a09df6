import os

import pytest

from basketlake import command
from basketlake.plans.load import LoadRun

FOLDERS = ["--sources", "/no/such/sources", "--lake", "/no/such/lake"]


def test_an_option_beats_the_environment_the_file_and_the_default(tmp_path):
    file = tmp_path / "load.env"
    file.write_text("# thresholds\nMIN_PAIR_INVOICES=3\nMIN_LIFT = 1.5\n\nMIN_SUPPORT=0.5\nOTHER=x\n")
    options, settings = command.parse(
        [*FOLDERS, "--settings-file", str(file), "--min-support", "0.25"], {"MIN_LIFT": "2", "MIN_SUPPORT": "0.75"}
    )
    thresholds = settings.gold.thresholds
    assert options.mode == "incremental"
    assert (thresholds.min_pair_invoices, thresholds.min_lift, thresholds.min_support, thresholds.min_confidence) == (3, 2.0, 0.25, 0.01)


@pytest.mark.parametrize("arguments, environment", [
    (["--mod", "rebuild"], {}), (["--mode", "all"], {}), (["--min-lift", "high"], {}), (["--settings-file", "/no/such/file"], {}),
    ([], {"MIN_PAIR_INVOICES": "0"}), ([], {"MIN_CONFIDENCE": "nan"}), ([], {"PIPELINE_NAME": ""}),
])
def test_wrong_options_and_settings_stop_before_anything_is_read(monkeypatch, arguments, environment, capsys):
    monkeypatch.setattr(command, "ParquetSources", None)
    with pytest.raises(SystemExit) as stopped:
        command.load([*FOLDERS, *arguments], environment)
    assert stopped.value.code == 2


def test_the_command_reports_where_each_dataset_is_and_tells_of_failure(spark, data_dir, lake, monkeypatch, capsys):
    arguments = ["--sources", os.path.join(data_dir, "sf0.001"), "--lake", lake]
    for row in command.load(arguments, {}, spark).collect():
        assert spark.read.parquet(row.location).count() == row.rows
    assert command.load(arguments, {}, spark).count() == 0

    def fails(*args):
        raise OSError("stopped by the test")

    monkeypatch.setattr(LoadRun, "run", fails)
    assert command.main(arguments) == 1
    assert "stopped by the test" in capsys.readouterr().err
