"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runsheet.schema import (
    BOOLEAN,
    DATE,
    INCIDENT_DATE,
    INT,
    SMALLINT,
    STRING,
    TINYINT,
    columns,
)

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)
SUNDAY, SATURDAY = 1, 7

CALENDAR_SCHEMA = columns(
    date_key=INT,
    full_date=DATE,
    year=SMALLINT,
    quarter=TINYINT,
    month=TINYINT,
    month_name=STRING,
    month_short=STRING,
    day=TINYINT,
    day_of_week=TINYINT,
    day_name=STRING,
    day_short=STRING,
    week_of_year=TINYINT,
    is_weekend=BOOLEAN,
    is_weekday=BOOLEAN,
    is_leap_year=BOOLEAN,
    first_day_of_month=DATE,
    last_day_of_month=DATE,
    first_day_of_quarter=DATE,
    last_day_of_quarter=DATE,
    first_day_of_year=DATE,
    last_day_of_year=DATE,
)


def is_weekend(day_of_week: Column) -> Column:
    return day_of_week.isin(SUNDAY, SATURDAY)


def day_attributes(day: Column) -> dict[str, Column]:
    """Return the calendar columns for a date. Weeks are ISO weeks; ``year`` is the calendar year."""
    year_start = F.trunc(day, "year")
    quarter_start = F.trunc(day, "quarter")
    year_end = F.last_day(F.add_months(year_start, 11))
    return {
        "date_key": F.date_format(day, "yyyyMMdd").cast(INT),
        "full_date": day,
        "year": F.year(day).cast(SMALLINT),
        "quarter": F.quarter(day).cast(TINYINT),
        "month": F.month(day).cast(TINYINT),
        "month_name": F.date_format(day, "MMMM"),
        "month_short": F.monthname(day),
        "day": F.dayofmonth(day).cast(TINYINT),
        "day_of_week": F.dayofweek(day).cast(TINYINT),
        "day_name": F.date_format(day, "EEEE"),
        "day_short": F.dayname(day),
        "week_of_year": F.weekofyear(day).cast(TINYINT),
        "is_weekend": is_weekend(F.dayofweek(day)),
        "is_weekday": ~is_weekend(F.dayofweek(day)),
        "is_leap_year": F.dayofyear(year_end) == 366,
        "first_day_of_month": F.trunc(day, "month"),
        "last_day_of_month": F.last_day(day),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": F.last_day(F.add_months(quarter_start, 2)),
        "first_day_of_year": year_start,
        "last_day_of_year": year_end,
    }


def build_calendar(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build the calendar with one row per day from ``first_day`` to ``last_day``, inclusive."""
    days_df = spark.range((last_day - first_day).days + 1, numPartitions=1)
    attributes = day_attributes(F.date_add(F.lit(first_day), F.col("id").cast(INT)))
    return days_df.select(*(value.alias(name) for name, value in attributes.items()))


def with_calendar(facts_df: DataFrame, date_col: str = INCIDENT_DATE) -> DataFrame:
    """Add the calendar columns for ``date_col``. They are null for dates outside the calendar."""
    # Safe to broadcast: the calendar holds eleven years of days regardless of the fact table's size.
    calendar_df = F.broadcast(build_calendar(facts_df.sparkSession))
    return facts_df.join(calendar_df, F.col(date_col) == F.col("full_date"), "left")


def in_calendar(date_col: str = INCIDENT_DATE) -> Column:
    return F.col(date_col).between(FIRST_DAY, LAST_DAY)


def calendar_year(date_col: str = INCIDENT_DATE) -> Column:
    """Return the ``year`` column that ``with_calendar`` would add, without the join."""
    return F.when(in_calendar(date_col), F.year(date_col).cast(SMALLINT)).alias("year")
