"""The daily calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.times import date_key

# From Monday to Sunday.
VIETNAMESE_DAYS = [
    "Thứ Hai",
    "Thứ Ba",
    "Thứ Tư",
    "Thứ Năm",
    "Thứ Sáu",
    "Thứ Bảy",
    "Chủ Nhật",
]


def collected_years(listings: DataFrame) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of the years the listings span."""
    return listings.selectExpr(
        "make_date(year(min(time_collect)), 1, 1) AS first_day",
        "make_date(year(max(time_collect)), 12, 31) AS last_day",
    )


def calendar_dim(date_range: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one row per day from `first_day` to `last_day`, with ISO weeks and workday flags.

    Duplicate holiday dates are resolved by keeping the name that sorts first.
    """
    day = F.col("full_date")
    unique_holidays = holidays.groupBy("holiday_date").agg(
        F.min("holiday_name").alias("holiday_name")
    )
    week_start = F.date_sub(day, F.weekday(day))
    is_weekend = F.weekday(day) >= 5
    is_holiday = F.isnotnull("holiday_date")
    return (
        date_range.select(
            F.explode(F.sequence("first_day", "last_day")).alias("full_date")
        )
        .join(unique_holidays, day == F.col("holiday_date"), "left")
        .select(
            date_key(day).alias("date_key"),
            day,
            F.date_format(day, "EEEE").alias("day_of_week"),
            F.get(F.lit(VIETNAMESE_DAYS), F.weekday(day)).alias("day_of_week_vn"),
            F.dayofmonth(day).alias("day_of_month"),
            F.dayofyear(day).alias("day_of_year"),
            week_start.alias("week_start_date"),
            F.date_add(week_start, 6).alias("week_end_date"),
            F.weekofyear(day).alias("week_of_year"),
            F.month(day).alias("month"),
            F.date_format(day, "MMMM").alias("month_name"),
            F.date_format(day, "yyyy-MM").alias("month_year"),
            F.quarter(day).alias("quarter"),
            F.date_format(day, "QQQ").alias("quarter_name"),
            F.year(day).alias("year"),
            (F.dayofmonth(day) == 1).alias("is_first_day_of_month"),
            (F.last_day(day) == day).alias("is_last_day_of_month"),
            is_weekend.alias("is_weekend"),
            is_holiday.alias("is_holiday"),
            (~is_weekend & ~is_holiday).alias("is_workday"),
            "holiday_name",
        )
    )
