"""Public-holiday replies: choosing stored replies, fetching missing years, normalising.

A load run needs the holidays of every year that has sales. Replies of the
holiday web service are stored as received (one row per request). A year is
asked for only when no usable reply is stored for it; a usable reply is an
HTTP 200 whose body is a JSON array, and the earliest such reply of a year is
the one used. New replies are fetched on the executors (``mapInPandas``) by an
injectable fetcher and appended to the store before use.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake import schemas
from basketlake.lake import storage

DEFAULT_COUNTRY = "PE"
RETRY_STATUSES = (429, 500, 502, 503, 504)

HOLIDAY_RECORD = (
    "date string, localName string, name string, countryCode string, global boolean, counties array<string>"
)


class HolidayDataError(ValueError):
    """A holiday reply is unusable or a needed year has no reply."""


def _is_json_array(body: F.Column) -> F.Column:
    # Parsers stop at the end of the first value, so text after the array only fails inside another one.
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    one_value = F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1)
    return one_value & F.ltrim(F.translate(body, "\r\n\t", "   ")).startswith("[")


def usable_replies(replies: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The reply used for each year of ``country``: the earliest good one.

    Columns: year, country_code, fetched_at, body.
    """
    code = country.upper()
    good = replies.where(
        (F.col("country_code") == F.lit(code))
        & (F.col("http_status") == 200)
        & _is_json_array(F.col("body"))
    )
    first = Window.partitionBy("year").orderBy(
        F.col("fetched_at").asc_nulls_last(), F.col("request_url"), F.col("body")
    )
    return (
        good.withColumn("_reply_rank", F.row_number().over(first))
        .where(F.col("_reply_rank") == 1)
        .select(
            F.col("year").cast("bigint").alias("year"),
            "country_code",
            "fetched_at",
            "body",
        )
    )


def years_to_fetch(
    needed_years: DataFrame, replies: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Needed years without a usable stored reply (column: year)."""
    stored = usable_replies(replies, country).select("year")
    return needed_years.select(F.col("year").cast("bigint")).join(stored, "year", "left_anti")


def http_fetcher(base_url: str, timeout: float = 20.0, retries: int = 3, backoff: float = 0.5):
    """A fetcher that asks ``{base_url}/{year}/{country}`` over HTTP.

    Retries on 429 and 5xx answers and on failed connections with exponential
    backoff. The last answer is returned as a reply row; without any answer the
    row has status 0 and the reason as its body.
    """

    def fetch(year: int, country: str) -> dict:
        url = f"{base_url.rstrip('/')}/{int(year)}/{country.upper()}"
        status, body = 0, ""
        for attempt in range(retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    status, body = response.status, response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                status, body = error.code, error.read().decode("utf-8", "replace")
            except OSError as error:  # refused, reset or timed out
                status, body = 0, str(error)
            if status not in (0, *RETRY_STATUSES) or attempt == retries:
                break
            time.sleep(backoff * (2**attempt))
        return {
            "country_code": country.upper(),
            "year": int(year),
            "request_url": url,
            "fetched_at": datetime.now(timezone.utc),
            "http_status": int(status),
            "body": body,
        }

    return fetch


def fetch_replies(
    years: DataFrame,
    fetcher: Callable[[int, str], dict],
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Ask the service for each year in ``years`` on the executors.

    ``fetcher(year, country)`` returns one reply row (the stored reply layout).
    """
    code = country.upper()
    columns = schemas.columns(schemas.HOLIDAY_RESPONSES_DDL)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fetcher(int(year), code) for year in batch["year"]]
            yield pd.DataFrame(rows, columns=columns)

    return years.select("year").mapInPandas(run, schema=schemas.HOLIDAY_RESPONSES_DDL)


def choose_replies(
    needed_years: DataFrame,
    replies: DataFrame,
    country: str = DEFAULT_COUNTRY,
    fetcher: Callable[[int, str], dict] | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """The reply used for each needed year, fetching and storing missing years.

    Replies stored at ``store_path`` by earlier calls are read first, so no year
    is asked for again; only good replies are stored. Fails when a needed year still has no usable reply. The list of missing
    years is at most the number of calendar years with sales, so it is
    brought to the driver to decide whether the service must be asked.
    """
    spark, layout = replies.sparkSession, schemas.struct(schemas.HOLIDAY_RESPONSES_DDL)
    given = replies
    if store_path is not None and storage.exists(spark, store_path):
        replies = given.unionByName(spark.read.schema(layout).parquet(store_path))
    missing = [row.year for row in years_to_fetch(needed_years, replies, country).collect()]
    if missing and fetcher is not None:
        asked = spark.createDataFrame([(y,) for y in missing], "year bigint")
        fetched = fetch_replies(asked, fetcher, country)
        if store_path is not None:
            good = (F.col("http_status") == 200) & _is_json_array(F.col("body"))
            fetched.where(good).write.mode("append").parquet(store_path)
            fetched = spark.read.schema(layout).parquet(store_path)
        replies = given.unionByName(fetched)
        missing = [row.year for row in years_to_fetch(needed_years, replies, country).collect()]
    if missing:
        raise HolidayDataError(f"no usable holiday reply for years {sorted(missing)}")
    chosen = usable_replies(replies, country)
    return chosen.join(needed_years.select(F.col("year").cast("bigint")), "year", "left_semi")


def normalize_holidays(chosen: DataFrame) -> DataFrame:
    """One row per distinct (date, name) across the chosen reply bodies.

    The first record in body order (earlier year first) supplies the other
    fields. Each element is parsed on its own, so that one that is no object, or
    lacks ``date`` or ``name``, fails the job instead of emptying the whole year;
    so does a date that is not ``yyyy-MM-dd``.
    """
    records = chosen.select(
        "year",
        F.posexplode(F.from_json("body", "array<string>")).alias("position", "element"),
    ).withColumn("record", F.from_json("element", HOLIDAY_RECORD))
    checked = records.select(
        "year",
        "position",
        F.when(
            F.col("record").isNull()
            | F.col("record.date").isNull()
            | F.col("record.name").isNull(),
            F.raise_error(F.lit("holiday record without date or name")),
        )
        .otherwise(F.to_date(F.col("record.date"), "yyyy-MM-dd"))
        .alias("date"),
        F.col("record.localName").alias("localName"),
        F.col("record.name").alias("name"),
        F.col("record.countryCode").alias("countryCode"),
        F.col("record.global").alias("global"),
        F.col("record.counties").alias("counties"),
    )
    first = Window.partitionBy("date", "name").orderBy("year", "position")
    return (
        checked.withColumn("_record_rank", F.row_number().over(first))
        .where(F.col("_record_rank") == 1)
        .select("date", "localName", "name", "countryCode", "global", "counties")
    )

