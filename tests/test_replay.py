import os
from collections import Counter
from datetime import datetime

from basketlake.lake import bronze
from basketlake.lake.versions import Commits
from basketlake.plans import replay
from builders import lines_frame, sale_line


def test_increments_are_landed_before_their_cursors(spark, lake, monkeypatch):
    at = lambda day, hour=0: datetime(2026, 1, day, hour)
    times = [at(1), at(2), at(2, 5), at(2, 6), at(5), at(9), at(10), None, at(1)]
    source = lines_frame(spark, [sale_line(f"F{i}", 1, "C", "P", ts=t) for i, t in enumerate(times)]).repartition(4)
    cursors = spark.createDataFrame([(t,) for t in (at(2, 5), at(2), at(9), at(7), at(2), None)], "t timestamp_ntz")
    log, commits, write = Commits(spark, f"{lake}/_control/cursor"), [], replay.assign

    def watched(rows, runs):
        commits.append((log.newest(), runs.count()))
        return write(rows, runs)

    monkeypatch.setattr(replay, "assign", watched)
    assert replay.land_increments(source, cursors, lake, runs_at_once=2) == 4
    assert commits == [(0, 2), (2, 2)]
    assert log.newest() == 4 and log.last()["cursors"] == {"sales_load": at(9).isoformat()}
    landed = bronze.history(spark, lake, "ventas").collect()
    assert Counter(r._pipeline_run_id[-1] for r in landed) == {"1": 3, "2": 1, "3": 2, "4": 1}
    assert {(r._pipeline_run_id[-1], r._watermark_value) for r in landed} == {
        ("1", None), ("2", "2026-01-02 00:00:00"), ("3", "2026-01-02 05:00:00"), ("4", "2026-01-07 00:00:00"),
    }
    root = bronze.bronze_root(lake, "ventas")
    runs = [d for d in os.listdir(root) if d.startswith("run_id=")]
    assert all(len([f for f in os.listdir(f"{root}/{d}") if f.endswith(".parquet")]) == 1 for d in runs)
