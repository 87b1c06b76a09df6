"""Micro-batches stopped after any write and replayed give the uninterrupted result."""

import random
from datetime import date, datetime, timezone

import pytest

from basketlake.lake import bronze, storage
from basketlake.lake.versions import Commits
from basketlake.operators import affinity, conform, marts
from basketlake.operators.dedupe import dedupe_latest
from basketlake.plans.cursor import ControlTable
from basketlake.plans.gold import GoldSettings, recommendations_from_pairs
from basketlake.streaming.ingest import land_batch
from builders import lines_frame, sale_line


class StoppedByTest(RuntimeError):
    pass


def test_replayed_landing_still_moves_the_cursor(spark, lake, monkeypatch):
    control = ControlTable(spark, f"{lake}/_control/cursor")
    batch = lines_frame(spark, [sale_line("F1", 1, "C", "A", ts=datetime(2026, 1, 5)), sale_line("F1", 2, "C", "A")])

    def stop(*args):
        raise StoppedByTest

    monkeypatch.setattr(ControlTable, "advance", stop)
    with pytest.raises(StoppedByTest):
        land_batch(batch, 0, lake, control, None, "stream")
    monkeypatch.undo()
    land_batch(batch, 0, lake, control, None, "stream")
    assert control.read() == datetime(2026, 1, 5)
    assert bronze.history(spark, lake, "ventas").count() == 2


MARTS = ("sales_summary", "product_pairs", "cross_sell_recommendations", "customer_360")


def versions():
    """Made-up line versions: corrections of product, customer and amount, returns and exact copies."""
    draw = random.Random(3)
    rows = []
    for number in range(90):
        invoice, line = f"F{draw.randrange(14)}", 10 * draw.randrange(5)
        quantity = draw.choice([1.0, 2.0, 3.0, -1.0])
        rows.append(sale_line(
            invoice, line, draw.choice(["C1", "C2", "C3", None]), draw.choice([*"PQRST", None]), quantity=quantity,
            net=10 * quantity, revenue=9 * quantity, ts=datetime(2026, 1, 1 + draw.randrange(20)),
            ingested=datetime(2026, 2, 1, number // 60, number % 60), run=f"run-{number}",
        ))
    return rows + rows[:5]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([(p, f"cat {p}") for p in "PQR"], "cd_numero_material string, ds_jerarquia_nivel_1 string")


def batch_marts(spark, rows, products):
    """The marts computed in one go from all versions."""
    current = dedupe_latest(lines_frame(spark, rows))
    lines = conform.classify_movements(conform.normalize_sales_types(current))
    pairs = affinity.product_pairs(affinity.basket_items(lines))
    recs = recommendations_from_pairs(lines, pairs, GoldSettings(), datetime(2026, 3, 1, tzinfo=timezone.utc))
    return {
        "sales_summary": marts.sales_summary(conform.sale_lines_with_category(current, products)),
        "product_pairs": pairs,
        "cross_sell_recommendations": recs.drop("generated_at"),
        "customer_360": marts.customer_360(lines, recs),
    }


def test_the_newest_of_many_commits_is_found_by_opening_one(spark, tmp_path, monkeypatch):
    commits = Commits(spark, str(tmp_path / "log"))
    assert commits.last() is None
    for number in range(1, 301):
        commits.append(f"run-{number}", {"state": number}, number)
    opened, read = [], storage.read_small
    monkeypatch.setattr(storage, "read_small", lambda *args: opened.append(1) or read(*args))
    reader = Commits(spark, commits.folder)
    assert reader.last()["state"] == 300 and len(opened) == 1
    assert reader.last("run-300")["state"] == 299
    with pytest.raises(FileExistsError):
        commits.append("late", {}, 300)
