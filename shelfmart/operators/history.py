"""Sales, price and assortment history. Books are identified by URL slug."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.numbers import safe_divide, total, sum_money
from shelfmart.functions.text import coalesce_empty
from shelfmart.functions.times import (
    MONTH_KEY,
    month_columns,
    month_index,
    month_of_index,
)
from shelfmart.functions.urls import has_slug, url_slug
from shelfmart.operators.ordered import slice_hot_keys, with_running_aggregates

# Order by event time to handle late-arriving rows; break ties by ingestion order.
EVENT_TIME_ORDER = ["time_collect", "ingest_seq"]


def collected_since(listings: DataFrame, start_time: Column) -> Column:
    """Build a predicate for listings collected at or after `start_time` that allows data skipping.

    Spark doesn't use Parquet statistics for TIMESTAMP_NTZ columns, but it does for `ingest_seq`.
    Finding the first matching listing reads only these two columns.
    """
    is_recent = F.col("time_collect") >= start_time
    min_ingest_seq = listings.filter(is_recent).select(F.min("ingest_seq")).scalar()
    return is_recent & (F.col("ingest_seq") >= min_ingest_seq)


def observations(listings: DataFrame, *columns: str) -> DataFrame:
    """Select the slug, ordering columns and `columns` from listings with a slug and timestamp."""
    valid_listings = listings.filter(F.isnotnull("time_collect") & has_slug())
    # Make the slug non-nullable, or every join on it would recompute it for a null check.
    return valid_listings.select(
        coalesce_empty(url_slug()).alias("slug"), *EVENT_TIME_ORDER, *columns
    )


def get_price_observations(listings: DataFrame) -> DataFrame:
    """Return observations with a positive selling price."""
    return observations(listings.filter("discount_price > 0"), "discount_price")


def sales_from_counters(listings: DataFrame) -> DataFrame:
    """Compute monthly sales per book as cumulative counter increases over the previous maximum.

    The first reading, duplicates and misreads below the maximum contribute no sales, so the result
    doesn't depend on crawl frequency.
    """
    listings_with_sales = listings.filter("sold_count_numeric > 0")
    readings = observations(listings_with_sales, "sold_count_numeric", "discount_price")
    sliced_readings = slice_hot_keys(readings, "slug", EVENT_TIME_ORDER)
    units_delta = F.expr("greatest(sold_count_numeric - earlier_high, 0)")
    return (
        with_running_aggregates(
            sliced_readings,
            "slug",
            EVENT_TIME_ORDER,
            earlier_high=(F.max, "sold_count_numeric"),
        )
        .withColumns(month_columns())
        .groupBy("slug", *MONTH_KEY)
        .agg(
            F.count("*").alias("readings"),
            total(units_delta).alias("units_gained"),
            sum_money(units_delta * F.col("discount_price")).alias("revenue_gained"),
            F.max(F.greatest("sold_count_numeric", "earlier_high")).alias(
                "counter_high"
            ),
        )
    )


def price_history(listings: DataFrame) -> DataFrame:
    """Return each book's periods of constant selling price and the change from the previous one."""
    sliced_prices = slice_hot_keys(
        get_price_observations(listings), "slug", EVENT_TIME_ORDER
    )
    with_change_flags = with_running_aggregates(
        sliced_prices,
        "slug",
        EVENT_TIME_ORDER,
        previous=(F.max, F.struct(*EVENT_TIME_ORDER, "discount_price")),
        earlier_low=(F.min, "discount_price"),
    ).withColumn(
        "starts_spell", F.expr("NOT (discount_price <=> previous.discount_price)")
    )
    with_period_numbers = with_running_aggregates(
        with_change_flags,
        "slug",
        EVENT_TIME_ORDER,
        inclusive=True,
        spell_no=(F.sum, F.expr("int(starts_spell)")),
    )
    price = F.col("discount_price")
    previous_price = F.expr("max(previous.discount_price) FILTER (WHERE starts_spell)")
    is_lowest = F.expr(
        "bool_or(starts_spell AND coalesce(discount_price < earlier_low, true))"
    )
    return with_period_numbers.groupBy(
        "slug", F.expr("int(spell_no) AS spell_no"), price
    ).agg(
        F.min("time_collect").alias("first_seen"),
        F.max("time_collect").alias("last_seen"),
        F.count("*").alias("observations"),
        previous_price.alias("previous_price"),
        safe_divide(price - previous_price, previous_price).alias("change_ratio"),
        is_lowest.alias("is_lowest_yet"),
    )


def assortment_churn(listings: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned books from each crawled month to the next."""
    # Deduplicate to one row per book and month, regardless of crawl frequency.
    book_months = (
        observations(listings)
        .withColumns(month_columns())
        .select("slug", month_index().alias("month"))
        .distinct()
    )
    last_seen = F.lag("month").over(Window.partitionBy("slug").orderBy("month"))
    transitions = (
        book_months.withColumn("last_seen", last_seen)
        .groupBy("month", "last_seen")
        .count()
    )
    monthly_counts = transitions.groupBy("month").agg(
        total("count").alias("seen_books"),
        total(F.expr("IF(last_seen IS NULL, count, 0)")).alias("new_books"),
        F.max(F.struct("last_seen", "count")).alias("most_recent"),
    )
    monthly_counts_window = Window.orderBy("month")
    seen_in_previous_month = F.col("most_recent.last_seen") == F.lag("month").over(
        monthly_counts_window
    )
    return monthly_counts.withColumns(
        {
            **month_of_index(F.col("month")),
            "kept_books": F.when(
                seen_in_previous_month, F.col("most_recent.count")
            ).otherwise(0),
            "seen_before": F.lag("seen_books", default=0).over(monthly_counts_window),
        }
    ).selectExpr(
        *MONTH_KEY,
        "seen_books",
        "new_books",
        "kept_books",
        "seen_books - new_books - kept_books AS returned_books",
        "seen_before - kept_books AS vanished_books",
    )
