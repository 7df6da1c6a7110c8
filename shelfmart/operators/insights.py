"""Business metrics computed directly from listings rather than from the data mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.numbers import (
    exact_mean,
    pearson,
    total,
    sum_money,
    has_variation,
)
from shelfmart.functions.text import trim_to_null
from shelfmart.functions.times import MONTH_KEY, month_columns
from shelfmart.operators.keyed import union_with_label, top_n


def top_authors_by_units(listings: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` authors by units sold across all listings, breaking ties by name."""
    author_sales = (
        listings.groupBy(trim_to_null("author").alias("author_name"))
        .agg(total("sold_count_numeric").alias("total_sold"))
        .filter("author_name IS NOT NULL")
    )
    return top_n(author_sales, [F.desc("total_sold"), "author_name"], n)


def avg_price_by_category(listings: DataFrame) -> DataFrame:
    """Compute the mean selling price per top-level category, including zero prices."""
    return (
        listings.filter("category_1 IS NOT NULL")
        .groupBy("category_1")
        .agg(exact_mean("discount_price").alias("avg_price"))
    )


def compute_discount_sales_correlation(listings: DataFrame) -> DataFrame:
    """Return the 2 x 2 correlation matrix of discount and units; null for constant measures."""
    discount_percent = F.col("discount_percent")
    units_sold = F.col("sold_count_numeric")
    return listings.agg(
        F.when(has_variation(discount_percent), 1.0).alias("percent"),
        F.when(has_variation(units_sold), 1.0).alias("units"),
        pearson(discount_percent, units_sold).alias("mixed"),
    ).selectExpr(
        """
        stack(2, 'discount_percent', percent, mixed, 'sold_count_numeric', mixed, units)
        AS (measure, discount_percent, sold_count_numeric)
    """
    )


def build_insights_report(listings: DataFrame) -> DataFrame:
    """Report top authors, mean prices and discount correlation as `section`, `label`, `metric`."""
    correlation = compute_discount_sales_correlation(listings).filter(
        "measure = 'discount_percent'"
    )
    return union_with_label(
        "section",
        top_authors=top_authors_by_units(listings).selectExpr(
            "author_name AS label", "double(total_sold) AS metric"
        ),
        avg_price=avg_price_by_category(listings).toDF("label", "metric"),
        correlation=correlation.selectExpr(
            "'discount_vs_units' AS label", "sold_count_numeric AS metric"
        ),
    )


def discount_performance(listings: DataFrame) -> DataFrame:
    """Aggregate units sold, revenue and discount amount by month and 10-point discount bucket.

    The discount is derived from the two prices because the scraped percentage is unreliable.
    """
    unit_discount = F.expr("original_price - discount_price")
    discount_bucket = F.expr(
        "int(10 * (original_price - discount_price) DIV original_price) * 10"
    )
    units_sold = F.greatest("sold_count_numeric", F.lit(0))
    return (
        listings.filter("time_collect IS NOT NULL")
        .filter("discount_price > 0 AND discount_price <= original_price")
        .withColumns(month_columns())
        .groupBy(*MONTH_KEY, discount_bucket.alias("depth_from"))
        .agg(
            F.count("*").alias("listings"),
            total(units_sold).alias("total_sold"),
            sum_money(units_sold * F.col("discount_price")).alias("total_revenue"),
            sum_money(units_sold * unit_discount).alias("discount_given"),
        )
        .withColumn("avg_sold", F.expr("total_sold / listings"))
    )
