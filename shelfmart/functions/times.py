"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_KEY = ("collect_year", "collect_month")


def wall_clock(moment: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null for invalid input."""
    is_well_formed = text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(is_well_formed, text.try_cast("timestamp_ntz"))


def month_columns() -> dict[str, Column]:
    """Derive `collect_year` and `collect_month` from `time_collect`."""
    return {
        "collect_year": F.year("time_collect"),
        "collect_month": F.month("time_collect"),
    }


def month_index() -> Column:
    """Convert `collect_year` and `collect_month` to a sequential month index."""
    return F.expr("collect_year * 12 + collect_month - 1")


def month_of_index(index: Column) -> dict[str, Column]:
    """Convert a month index back to `collect_year` and `collect_month`."""
    return {
        "collect_year": F.floor(index / 12).cast("int"),
        "collect_month": F.pmod(index, F.lit(12)) + 1,
    }


def in_months(months: Sequence[tuple[int, int]]) -> Column:
    """Check whether `collect_year` and `collect_month` match one of the given months.

    The lower bound is logically redundant, but enables file skipping for earlier months.
    """
    first_year, first_month = min(months)
    year, month = map(F.col, MONTH_KEY)
    meets_lower_bound = (year > first_year) | (
        (year == first_year) & (month >= first_month)
    )
    return meets_lower_bound & (year * 100 + month).isin(
        [y * 100 + m for y, m in months]
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(moment),
        F.month(moment),
        F.dayofmonth(moment),
        F.hour(moment),
        F.lit(0),
        F.lit(0),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from start to end."""
    return (end - start).cast("bigint")


def watermark_time(moment: Column) -> Column:
    """Convert a `timestamp_ntz` to an event time for watermarks. Only differences are meaningful.

    Watermarks start at the Unix epoch and drop older rows, so year 1 is shifted to just after it.
    """
    seconds = (moment - wall_clock(datetime.min)).cast("decimal(19,6)")
    return F.timestamp_seconds(seconds + 1)
