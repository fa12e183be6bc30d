"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    month,
    quarter,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

SECONDS_PER_DAY = 86_400


def now() -> datetime:
    """Return the current UTC time. Call once per run so that all tables and task retries share one timestamp."""
    return datetime.now(timezone.utc)


def month_start(date_col: str = "arrival_date") -> Column:
    """Truncate a date to the first day of its month, aliased as `month_start`."""
    return trunc(date_col, "month").alias("month_start")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Derive the date dimension's columns from a date column.

    `week_of_year` is the ISO week but `year_num` is the calendar year: 2024-12-30 has year 2024 and
    week 1, so do not group by the two together.
    """
    return {
        "date_id": (
            year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
        ).cast("bigint"),
        "day_num": dayofmonth(date_col).cast("smallint"),
        "month_num": month(date_col).cast("smallint"),
        "month_name": date_format(date_col, "MMMM"),
        "quarter_num": quarter(date_col).cast("smallint"),
        "year_num": year(date_col).cast("smallint"),
        "day_of_week": (weekday(date_col) + 1).cast("smallint"),
        "day_name": date_format(date_col, "EEEE"),
        "is_weekend": weekday(date_col) >= 5,
        "week_of_year": weekofyear(date_col).cast("smallint"),
    }
