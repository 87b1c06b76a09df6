"""The daily calendar of the sales period and its holiday names.

The calendar spans every day from the first to the last business date of the
current sales lines (returns included), so its size is bounded by the length
of the sales period, not by the volume of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.columns import HOLIDAY_NAME_SEPARATOR, is_weekend, weekday_name
from basketlake.operators.joins import broadcast_if_small


def sales_years(lines: DataFrame, date_column: str = "fc_movimiento") -> DataFrame:
    """Distinct calendar years of non-null business dates (column: year bigint)."""
    return (
        lines.where(F.col(date_column).isNotNull())
        .select(F.year(date_column).cast("bigint").alias("year"))
        .distinct()
    )


def holiday_names_by_date(holidays: DataFrame) -> DataFrame:
    """One row per holiday date with the day's distinct names joined by ' | '.

    A name is ``localName``, or ``name`` where that is null (or absent); names
    are sorted by code point.
    """
    if "localName" in holidays.columns:
        label = F.coalesce(F.col("localName"), F.col("name"))
    else:
        label = F.col("name")
    return (
        holidays.where(F.col("date").isNotNull())
        .groupBy(F.col("date").cast("date").alias("date"))
        .agg(F.collect_set(label).alias("_names"))
        .select(
            "date",
            F.when(F.size("_names") > 0, F.array_join(F.array_sort("_names"), HOLIDAY_NAME_SEPARATOR))
            .alias("holiday_name"),
        )
    )


def dim_calendar(lines: DataFrame, holidays: DataFrame, date_column: str = "fc_movimiento") -> DataFrame:
    """Gap-free daily calendar over the span of the business dates.

    One global min/max aggregate gives the span; the days are generated with
    ``sequence`` and joined to the (small, size-checked) holiday names.
    """
    span = lines.agg(
        F.min(F.col(date_column).cast("date")).alias("first_day"),
        F.max(F.col(date_column).cast("date")).alias("last_day"),
    ).where(F.col("first_day").isNotNull())
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))
    names = broadcast_if_small(holiday_names_by_date(holidays))
    calendar = days.join(names, days["day"] == names["date"], "left")
    return calendar.select(
        F.col("day").cast("timestamp_ntz").alias("date"),
        F.year("day").cast("bigint").alias("year"),
        F.month("day").cast("bigint").alias("month"),
        F.dayofmonth("day").cast("bigint").alias("day"),
        weekday_name(F.col("day")).alias("day_of_week"),
        is_weekend(F.col("day")).alias("is_weekend"),
        F.col("holiday_name"),
        F.col("holiday_name").isNotNull().alias("is_holiday"),
    )
