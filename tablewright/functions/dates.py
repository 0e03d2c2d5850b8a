"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC calendar month."""
    return trunc(utc_date(timestamp), "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, for range windows over calendar months rather than rows."""
    return year(day) * 12 + month(day)


def utc_midnight(day: date) -> Column:
    """Return the day's UTC midnight as a literal. Comparing a bare column with it preserves Parquet filter pushdown."""
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))
