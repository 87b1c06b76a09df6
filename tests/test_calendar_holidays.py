import json
from datetime import date, datetime, timezone

import pytest

from basketlake.operators import calendar
from basketlake.sources import holidays
from builders import lines_frame, sale_line

REPLIES = "country_code string, year bigint, request_url string, fetched_at timestamp, http_status bigint, body string"


def body(*records):
    return json.dumps(list(records))


def test_names_are_distinct_sorted_and_fall_back_to_name(spark):
    frame = spark.createDataFrame(
        [(date(2026, 1, 1), "B", "b"), (date(2026, 1, 1), "A", "a"), (date(2026, 1, 1), "B", "c"),
         (date(2026, 1, 2), None, "English")],
        "date date, localName string, name string",
    )
    got = {r.date: r.holiday_name for r in calendar.holiday_names_by_date(frame).collect()}
    assert got == {date(2026, 1, 1): "A | B", date(2026, 1, 2): "English"}


def test_calendar_is_gap_free_with_day_names(spark):
    lines = lines_frame(spark, [
        sale_line("F1", 1, "C", "P", day=date(2026, 7, 27)),
        sale_line("F2", 1, "C", "P", quantity=-1.0, day=date(2026, 8, 2)),
        sale_line("F3", 1, "C", "P", day=None),
    ])
    hol = spark.createDataFrame([(date(2026, 7, 28), "Fiestas Patrias", "x")], "date date, localName string, name string")
    days = calendar.dim_calendar(lines, hol).orderBy("date").collect()
    assert len(days) == 7
    assert days[0].day_of_week == "Monday" and days[-1].day_of_week == "Sunday"
    assert [d.is_weekend for d in days] == [False] * 5 + [True] * 2
    assert days[1].is_holiday and days[1].holiday_name == "Fiestas Patrias"
    assert calendar.dim_calendar(lines.limit(0), hol).count() == 0


def replies(spark):
    at = lambda d: datetime(2026, 1, d, tzinfo=timezone.utc)
    good = body({"date": "2025-07-28", "localName": "Fiestas", "name": "Independence", "global": True},
                {"date": "2025-07-28", "localName": "Fiestas", "name": "Independence", "global": False})
    return spark.createDataFrame([
        ("PE", 2025, "u", at(1), 503, "Service Unavailable"),
        ("PE", 2025, "u", at(2), 200, '{"type": "error"}'),
        ("PE", 2025, "u", at(3), 200, good),
        ("PE", 2025, "u", at(4), 200, body({"date": "2025-01-01", "name": "Later"})),
        ("XB", 2024, "u", at(1), 404, ""),
    ], REPLIES)


def test_earliest_good_reply_is_used_and_normalised(spark):
    years = spark.createDataFrame([(2025,)], "year bigint")
    chosen = holidays.choose_replies(years, replies(spark), "pe")
    assert [r.fetched_at.day for r in chosen.collect()] == [3]
    rows = holidays.normalize_holidays(chosen).collect()
    assert [(r.name, r["global"], r.counties) for r in rows] == [
        ("Independence", True, None)
    ]


def test_missing_year_fails_without_a_fetcher(spark):
    years = spark.createDataFrame([(2024,), (2025,)], "year bigint")
    assert [r.year for r in holidays.years_to_fetch(years, replies(spark)).collect()] == [2024]
    with pytest.raises(holidays.HolidayDataError):
        holidays.choose_replies(years, replies(spark))


def test_fetcher_asks_once_and_stores(spark, tmp_path):
    def fake_service(year, country):  # stands in for the web service in this test
        import json as codec
        from datetime import datetime as clock, timezone as zone

        record = {"date": f"{year}-12-25", "localName": "Navidad", "name": "Christmas"}
        return {"country_code": country, "year": year, "request_url": f"fake/{year}/{country}",
                "fetched_at": clock(2026, 2, 1, tzinfo=zone.utc), "http_status": 200,
                "body": codec.dumps([record])}

    years = spark.createDataFrame([(2024,), (2025,)], "year bigint")
    store = str(tmp_path / "replies")
    chosen = holidays.choose_replies(years, replies(spark), "PE", fake_service, store)
    assert sorted(r.year for r in chosen.collect()) == [2024, 2025]
    assert spark.read.parquet(store).count() == 1

    def closed_service(year, country):
        raise AssertionError("a stored year was asked for again")

    again = holidays.choose_replies(years, replies(spark), "PE", closed_service, store)
    assert sorted(r.year for r in again.collect()) == [2024, 2025]


@pytest.mark.parametrize(
    "text, good",
    [("[]", True), (' \n[{"a": "]"}]', True), ("[1] junk", False), ("[1],[2]", False), ("{}", False), ("", False), ("7", False), ("[1", False)],
)
def test_only_a_whole_json_array_is_a_reply(spark, text, good):
    reply = spark.createDataFrame([("PE", 2025, "u", datetime(2026, 1, 1, tzinfo=timezone.utc), 200, text)], REPLIES)
    assert (holidays.usable_replies(reply).count() == 1) is good


def test_failed_connections_are_retried(monkeypatch):
    asked = []

    def refuse(url, timeout):
        asked.append(url)
        raise ConnectionRefusedError("refused")

    monkeypatch.setattr(holidays.urllib.request, "urlopen", refuse)
    reply = holidays.http_fetcher("http://service.invalid", retries=2, backoff=0)(2025, "pe")
    assert len(asked) == 3 and (reply["http_status"], reply["body"]) == (0, "refused")


def test_record_without_name_fails(spark):
    chosen = spark.createDataFrame([(2025, body({"date": "2025-01-01"}))], "year bigint, body string")
    with pytest.raises(Exception, match="without date or name"):
        holidays.normalize_holidays(chosen).collect()


def test_one_bad_element_fails_instead_of_emptying_the_year(spark):
    good = {"date": "2025-01-01", "name": "A"}
    for bad in (7, "text", None, [good], {"name": "B"}):
        chosen = spark.createDataFrame([(2025, body(good, bad))], "year bigint, body string")
        with pytest.raises(Exception, match="without date or name"):
            holidays.normalize_holidays(chosen).collect()
