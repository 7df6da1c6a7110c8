"""Reconcile staged rows against the fact table and the sales mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.listings import revenue
from shelfmart.functions.numbers import total, sum_money
from shelfmart.functions.text import is_blank
from shelfmart.operators.keyed import union_with_label

_METRIC_COLUMNS = ["listings", "total_sold", "total_revenue"]


def _metric_aggregates() -> list[Column]:
    return [
        F.count("*").alias("listings"),
        total("sold_count_numeric").alias("total_sold"),
        sum_money(revenue()).alias("total_revenue"),
    ]


def listing_fates(listings: DataFrame) -> DataFrame:
    """Aggregate listings by batch and outcome: included in the mart, or the exclusion reason."""
    outcome = (
        F.when(F.isnull("time_collect"), "no_time")
        .when(F.isnull("title"), "no_product")
        .when(is_blank("author"), "no_author")
        .when(F.isnull("category_1"), "no_category")
        .when(F.col("sold_count_numeric") > 0, "in_mart")
        .otherwise("no_sales")
    )
    return listings.groupBy("batch_id", outcome.alias("fate")).agg(
        *_metric_aggregates()
    )


def find_metric_mismatches(
    outcomes: DataFrame, fact: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return metrics whose `staged` and `loaded` values differ, per fact batch and for the mart."""
    mart_metrics = mart.withColumnRenamed("record_count", "listings")
    all_batches = F.lit(None).cast("bigint").alias("batch_id")
    staged = union_with_label(
        "table_name",
        fact_book_sales=outcomes.select("batch_id", *_METRIC_COLUMNS),
        sales_mart=outcomes.filter("fate = 'in_mart'").select(
            all_batches, *_METRIC_COLUMNS
        ),
    )
    loaded = union_with_label(
        "table_name",
        fact_book_sales=fact.groupBy("batch_id").agg(*_metric_aggregates()),
        sales_mart=mart_metrics.select(all_batches, *_METRIC_COLUMNS),
    )
    return (
        union_with_label("side", staged=staged, loaded=loaded)
        .unpivot(
            ["side", "table_name", "batch_id"], _METRIC_COLUMNS, "figure", "amount"
        )
        .groupBy("table_name", "batch_id", "figure")
        .pivot("side", ["staged", "loaded"])
        .sum("amount")
        .fillna(0, ["staged", "loaded"])
        .filter("staged != loaded")
    )
